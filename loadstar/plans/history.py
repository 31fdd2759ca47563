"""Values of the export over time: price periods and corrected city names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.functions.keys import row_digest
from loadstar.operators.spelling import corrected
from loadstar.plans.logistics import clean_rows, split_tables, typed_export
from loadstar.sources.export import EXPORT_NAMES
from loadstar.sources.tables import stage


def price_periods(lines: DataFrame) -> DataFrame:
    """A price list with validity periods from order lines (``product_id``, ``order_date``, ``unit_price``).

    A product's price on a day is the one most of its lines have, among equals
    the lowest. Days in a row with the same price, however far apart, form one
    period, which lasts until the day before the next one; the last is open.
    Lines that lack one of the three values or have a negative price are left
    out. ``order_lines`` counts all others in the period, whatever their own price.

    Lines are counted per product, day and price before any window, which then
    holds one row for each day of a product.
    """
    priced = lines.dropna(subset=["product_id", "order_date", "unit_price"]).where("unit_price >= 0")
    counted = priced.groupBy("product_id", "order_date", "unit_price").agg(F.count("*").alias("n"))
    days = counted.groupBy("product_id", "order_date").agg(
        F.min_by("unit_price", F.struct(-F.col("n"), "unit_price")).alias("unit_price"), F.sum("n").alias("n"))
    product = Window.partitionBy("product_id").orderBy("order_date")
    changed = (~F.lag("unit_price").over(product).eqNullSafe(F.col("unit_price"))).cast("int")
    periods = days.withColumn("changed", changed).withColumn("period", F.sum("changed").over(product)).groupBy(
        "product_id", "period").agg(F.min("order_date").alias("valid_from"), F.first("unit_price").alias("unit_price"),
                                    F.sum("n").alias("order_lines"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from")), 1)
    return periods.select("product_id", "valid_from", until.alias("valid_to"), "unit_price", "order_lines")


def price_on(periods: DataFrame, rows: DataFrame, day: str) -> DataFrame:
    """``rows`` (with ``product_id``) and the ``listed_price`` that was valid on their ``day``; before a product's
    first period that period's price, and null without a day or period. A product's periods travel as one sorted
    list, so each row meets one row."""
    lists = periods.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "unit_price"))).alias("_prices"))
    valid = F.filter("_prices", lambda p: p.valid_from <= F.col(day))
    return rows.join(lists, "product_id", "left").withColumn(
        "listed_price", F.when(F.col(day).isNotNull(), F.get("_prices", F.greatest(F.size(valid) - 1, F.lit(0))).unit_price)).drop("_prices")


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price list that the order lines of ``export_lines`` imply."""
    return price_periods(split_tables(spark, data_dir, names=["order_items"])["order_items"])


def city_counts(typed: DataFrame) -> DataFrame:
    """Cleaned customer cities of the typed export and their rows. Copies of a row count once; a digest
    stands for the row, so that tasks keep and move no other cell."""
    rows = clean_rows(typed.withColumn("digest", row_digest(EXPORT_NAMES))).where("customer_city is not null")
    return rows.select("digest", "customer_city").distinct().groupBy("customer_city").agg(F.count("*").alias("row_count"))


def correct_city_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer city with the city that was meant: casing and trimming do not mend letters that are
    missing, doubled, wrong or swapped."""
    cities = city_counts(typed_export(spark, data_dir))
    meant = stage(corrected(stage(cities, "cities"), "customer_city", "row_count"), "corrected-cities")
    rows = meant.groupBy("corrected").agg(F.sum("row_count").alias("corrected_rows"))
    return meant.join(rows, "corrected").select(
        "customer_city", "row_count", F.col("corrected").alias("corrected_city"), "corrected_rows")
