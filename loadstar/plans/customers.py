"""Customer reports from the export: retention, value scores and double registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.functions.numeric import round_div
from loadstar.operators.links import linked_groups
from loadstar.operators.scores import add_rank_scores
from loadstar.plans.logistics import MISSING_EMAIL, split_tables
from loadstar.session import ensure_checkpoint_dir
from loadstar.sources.tables import stage


def retention(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in a month order again in each later month.

    Orders without a customer or date are left out; any status counts. Months in which
    nobody of a cohort ordered have no row. Orders are reduced to one row per
    customer and month before any window.
    """
    months = orders.dropna(subset=["customer_id", "order_date"]).select(
        "customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    active = first.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        round_div(F.col("active_customers"), F.col("cohort_size"), 100).alias("retention_pct"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of the customers in ``export_lines`` by the month of their first order."""
    return retention(split_tables(spark, data_dir, names=["orders"])["orders"])


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ordering customer with their last order, orders and spend, each scored from 1 to 5
    among all customers. Lines are added up per order before they meet the orders."""
    ensure_checkpoint_dir(spark)
    tables = split_tables(spark, data_dir, names=["orders", "order_items"])
    totals = tables["order_items"].dropna(subset=["order_id"]).groupBy("order_id").agg(F.sum("line_total").alias("total"))
    customers = tables["orders"].dropna(subset=["customer_id", "order_id"]).join(totals, "order_id", "left").groupBy(
        "customer_id").agg(
            F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(22,2)").alias("spend"))
    return add_rank_scores(stage(customers, "customer-values"), {
        "recency_score": "last_order_date", "frequency_score": "orders", "value_score": "spend"})


def double_registrations(customers: DataFrame) -> DataFrame:
    """Customers who share an email, or name and city, with another one, directly or
    through others, and the size of their group. Case is ignored; missing or
    empty values and the placeholder for a missing email match nothing."""
    email, name, city = (F.lower(c) for c in ("email", "customer_name", "customer_city"))
    links = customers.select("customer_id", F.explode(F.array(
        F.when((email != "") & (email != MISSING_EMAIL.lower()), F.array(email)),
        F.when((name != "") & (city != ""), F.array(name, city)))).alias("same"))
    groups = linked_groups(links, "customer_id", "same")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select("customer_id", "group_id", "group_size")


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of ``export_lines`` who are registered under several ids."""
    return double_registrations(split_tables(spark, data_dir, names=["customers"])["customers"])
