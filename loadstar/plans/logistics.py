"""Logistics: from a flat order-line export to seven validated warehouse tables.

The export (``export_lines``; a later one is ``export_updates``) has one row
per order line and 29 text columns plus ``source_row``, the row's position in
the file. Steps, in order: type the cells, drop exact copies, strip text,
title-case cities, fill missing emails, then split the seven entities, each
row of an entity taken whole from its first line in file order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.keys import key_text, value_text
from loadstar.functions.numeric import round_div
from loadstar.functions.text import strip, title_case
from loadstar.operators import integrity
from loadstar.operators.analytics import top_n
from loadstar.operators.cleaning import (drop_duplicate_rows, fill_missing, first_per_key,
                                         strip_text as strip_columns, title_case_columns)
from loadstar.operators.profiling import (count_duplicates, first_distinct, missing_share, null_counts, shape,
                                          value_conflicts)
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.session import new_output_dir
from loadstar.sources.export import (EXPORT_NAMES, POSITION, TEXT_COLUMNS, read_export,
                                     read_export_raw, type_problems)
from loadstar.sources.tables import stage, write_once

MISSING_EMAIL = "Not Given"


# ---------------------------------------------------------------- typed and cleaned export

def typed_export(spark: SparkSession, data_dir: str, table: str = "export_lines") -> DataFrame:
    return read_export(spark, f"{data_dir}/{table}.parquet")


def clean_rows(typed: DataFrame) -> DataFrame:
    """The row-local cleaning steps for the columns at hand: strip text, title-case cities, fill missing emails."""
    present = set(typed.columns)
    stripped = strip_columns(typed, [c for c in TEXT_COLUMNS if c in present])
    cased = title_case_columns(stripped, [c for c in ["customer_city"] if c in present])
    return fill_missing(cased, {c: value for c, value in {"email": MISSING_EMAIL}.items() if c in present})


def clean(typed: DataFrame) -> DataFrame:
    """Drop exact copies (judged before any stripping), then the row-local steps."""
    return clean_rows(drop_duplicate_rows(typed, POSITION, EXPORT_NAMES))


def cleaned_export(spark: SparkSession, data_dir: str, table: str = "export_lines") -> DataFrame:
    return clean(typed_export(spark, data_dir, table))


def split(cleaned: DataFrame, specs=WAREHOUSE_SPECS) -> dict[str, DataFrame]:
    """The seven entity tables: one row per split key, from its first line.

    ``cleaned`` may still hold exact copies: a key's first line is the first
    of its own group of copies, so removing copies never changes which line
    wins, and the split can skip that shuffle."""
    return {name: first_per_key(cleaned, spec.entity_key, POSITION, spec.columns)
            for name, spec in specs.items()}


def split_and_clean(typed: DataFrame, specs=WAREHOUSE_SPECS) -> dict[str, DataFrame]:
    """The cleaned entity tables of a typed export. Split keys are ids, which cleaning
    leaves as they are, so only the line that is kept of each key needs cleaning."""
    return {name: clean_rows(rows) for name, rows in split(typed, specs).items()}


def split_tables(spark: SparkSession, data_dir: str, table: str = "export_lines",
                 materialize: bool = False, names=None) -> dict[str, DataFrame]:
    """The split tables of an export (all seven, or those in ``names``).

    ``materialize``: stage the typed columns that the tables need and each split table as
    Parquet in the shared work folder. Jobs that read several tables, or
    one table in several ways, then compute each split once; without it every
    branch of such a plan re-reads and re-splits the export, because each
    branch prunes different columns and Spark cannot share the work.
    """
    specs = WAREHOUSE_SPECS if names is None else {n: WAREHOUSE_SPECS[n] for n in names}
    typed = typed_export(spark, data_dir, table)
    if not materialize:
        return split_and_clean(typed, specs)
    needed = {c for spec in specs.values() for c in (*spec.entity_key, *spec.columns)}
    return stage_all(split_and_clean(stage(typed.select(POSITION, *[c for c in EXPORT_NAMES if c in needed]), "export"), specs))


def stage_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Stage independent tables as concurrent Spark jobs, so their stages
    share the cluster instead of running one after another."""
    return run_concurrently({name: (lambda df=df, name=name: stage(df, name)) for name, df in tables.items()})


def run_concurrently(actions: dict[str, object]) -> dict[str, object]:
    """Run independent Spark actions (callables) from a thread pool; results by name."""
    if not actions:
        return {}
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}


def _extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = WAREHOUSE_SPECS[name]
    return split_and_clean(typed_export(spark, data_dir), {name: spec})[name].orderBy(*spec.entity_key)


# ---------------------------------------------------------------- profiling and cleaning jobs

def read_export_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_export(spark, data_dir)


def export_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return shape(read_export_raw(spark, f"{data_dir}/export_lines.parquet"), EXPORT_NAMES)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_duplicates(typed_export(spark, data_dir), EXPORT_NAMES)


def export_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(typed_export(spark, data_dir), EXPORT_NAMES)


def missing_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_share(typed_export(spark, data_dir), EXPORT_NAMES)


def first_distinct_cities(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return first_distinct(typed_export(spark, data_dir), "customer_city", POSITION, n) \
        .orderBy("position")


def drop_duplicate_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_duplicate_rows(typed_export(spark, data_dir), POSITION, EXPORT_NAMES)


def strip_export_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return strip_columns(typed_export(spark, data_dir), TEXT_COLUMNS)


def title_case_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_export(spark, data_dir).select(
        POSITION, title_case(strip(F.col("customer_city"))).alias("customer_city"))


def fill_missing_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_export(spark, data_dir).select(
        POSITION, F.coalesce(strip(F.col("email")), F.lit(MISSING_EMAIL)).alias("email"))


def clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_export(spark, data_dir)


def extract_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "warehouses")


def extract_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "carriers")


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "products")


def extract_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "customers")


def extract_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "orders")


def extract_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "order_items")


def extract_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extract(spark, data_dir, "shipments")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each table."""
    return integrity.union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_counts(split_tables(spark, data_dir))


def split_value_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each split table and column: keys whose lines in the cleaned export
    disagree on the column, i.e. values the first-row split discards. Exact
    copies agree, so they may stay in."""
    cleaned = clean_rows(typed_export(spark, data_dir))
    return integrity.union_all([value_conflicts(cleaned, spec.entity_key,
                                   [c for c in spec.columns if c not in spec.entity_key], name)
                   for name, spec in WAREHOUSE_SPECS.items()])


# ---------------------------------------------------------------- integrity jobs

def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_problems(read_export_raw(spark, f"{data_dir}/export_lines.parquet"))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = split_tables(spark, data_dir)
    return integrity.union_all([integrity.not_null_violations(tables[n], s) for n, s in WAREHOUSE_SPECS.items()])


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = split_tables(spark, data_dir)
    return integrity.union_all([integrity.duplicate_keys(tables[n], s) for n, s in WAREHOUSE_SPECS.items()])


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = [n for n, s in WAREHOUSE_SPECS.items() if s.checks]
    tables = split_tables(spark, data_dir, names=checked)
    return integrity.union_all([integrity.rule_violations(tables[n], WAREHOUSE_SPECS[n]) for n in checked])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = split_tables(spark, data_dir, materialize=True)
    return integrity.union_all([integrity.orphan_rows(tables[n], s, tables) for n, s in WAREHOUSE_SPECS.items()
                   if s.foreign_keys])


def quarantine_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rejected rows of the split tables with every rule they break, foreign
    keys checked against all split parents. They are written to ``_quarantine``
    and the valid rows to one folder per table under ``target``."""
    target = target or new_output_dir(spark, "quarantine")
    judged = stage_all(integrity.quarantine(
        split_tables(spark, data_dir, materialize=True), WAREHOUSE_SPECS))
    writes = {name: (lambda df=df, name=name: write_once(
        df.filter(F.size("reasons") == 0).drop("reasons"), f"{target}/{name}")) for name, df in judged.items()}
    writes["_quarantine"] = lambda: write_once(
        integrity.rejected_rows(judged, WAREHOUSE_SPECS), f"{target}/_quarantine")
    run_concurrently(writes)
    return spark.read.parquet(f"{target}/_quarantine")


def cascade_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows when a rejected parent also rejects its children."""
    judged = integrity.cascade(split_tables(spark, data_dir, materialize=True), WAREHOUSE_SPECS)
    return integrity.rejected_rows(judged, WAREHOUSE_SPECS)


def quarantine_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected = cascade_quarantine(spark, data_dir)
    return (rejected.select("table_name", F.explode("reasons").alias("reason"))
            .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected_rows")))


def integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.integrity_report(spark, split_tables(spark, data_dir, materialize=True), WAREHOUSE_SPECS)


def reload_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of a later export whose primary key is already stored, and whether
    the stored row is identical."""
    stored, batch = (split(stage(clean_rows(typed_export(spark, data_dir, table)), table))
                     for table in ("export_lines", "export_updates"))
    parts = []
    for name, spec in WAREHOUSE_SPECS.items():
        key = list(spec.key)
        rest = [c for c in spec.columns if c not in key]
        old = stored[name].select(*key, *[F.col(c).alias(f"_old_{c}") for c in rest])
        new = batch[name].dropna(subset=key)
        same = F.lit(True)
        for c in rest:
            same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        parts.append(new.join(old, key, "inner").select(
            F.lit(name).alias("table_name"), key_text(key).alias("key_value"),
            same.alias("same_values")))
    return integrity.union_all(parts)


def export_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The read-by-eye checks of the cleaning as one row.

    Everything is derived from one aggregate of the typed export into groups
    of exact copies: rows are the sum of group sizes, kept rows the number of
    groups (each keeps its first row), missing cells are weighted by group
    size, and city spellings before and after cleaning are the same sets
    whether taken over rows or over groups. One scan, one shuffle.
    """
    groups = typed_export(spark, data_dir).groupBy(*EXPORT_NAMES).agg(F.count(F.lit(1)).alias("_n"))
    missing = sum((F.col(c).isNull().cast("bigint") for c in EXPORT_NAMES), F.lit(0).cast("bigint"))
    raw = groups.withColumns({"_missing": missing, "_raw_city": F.col("customer_city")})
    combined = clean_rows(raw).agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("rows_after_dedup"),
        F.sum(F.col("_n") * F.col("_missing")).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("email").isNull()).alias("missing_emails_after_fill"),
        F.count_distinct("_raw_city").alias("cities_before"),
        F.count_distinct("customer_city").alias("cities_after"))
    return combined.select(
        "rows", F.lit(len(EXPORT_NAMES)).alias("column_count"),
        (F.col("rows") - F.col("rows_after_dedup")).alias("duplicate_rows"), "rows_after_dedup",
        round_div(F.coalesce("missing_cells", F.lit(0)), F.col("rows"), 100, precision=20)
        .alias("missing_pct"),
        "missing_emails_after_fill", "cities_before", "cities_after")


# ---------------------------------------------------------------- reports

def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ship year and carrier: shipments, arrivals, on-time arrivals, the
    on-time share and total shipping cost."""
    tables = split_tables(spark, data_dir, names=["shipments", "carriers"])
    shipments = tables["shipments"]
    carriers = tables["carriers"].dropna(subset=["carrier_id"])
    arrived = F.col("actual_delivery_date").isNotNull()
    on_time = arrived & (F.col("actual_delivery_date") <= F.col("expected_delivery_date"))
    per_group = shipments.withColumn("ship_year", F.year("ship_date")).groupBy("ship_year", "carrier_id").agg(
        F.count(F.lit(1)).alias("shipments"), F.count_if(arrived).alias("arrived"),
        F.count_if(on_time).alias("on_time"),
        F.sum("shipping_cost").cast("decimal(22,2)").alias("total_cost"))
    named = per_group.join(carriers, "carrier_id", "left")
    return named.select(
        "ship_year", "carrier_id", "carrier_name", "shipments", "arrived", "on_time",
        round_div(F.col("on_time"), F.col("arrived"), 100).alias("on_time_pct"), "total_cost")


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile delivery delay per carrier (mergeable
    quantile sketches, relative rank error 1/accuracy)."""
    shipments = split_tables(spark, data_dir, names=["shipments"])["shipments"].filter(
        F.col("actual_delivery_date").isNotNull() & F.col("expected_delivery_date").isNotNull())
    delays = shipments.withColumn("delay", F.datediff("actual_delivery_date", "expected_delivery_date"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return delays.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("arrived"), q.alias("_q")).select(
        "carrier_id", "arrived", F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def approx_distinct_customers_per_warehouse_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and distinct ordering customers per warehouse and month.

    A warehouse-month holds few customers, where a HyperLogLog sketch without
    a sparse mode can miss a customer to a register collision and exceed a 5%
    error. Counting distinct (warehouse, month, customer) triples first, with
    the de-duplication combined map-side, is exact and moves no more data than
    the orders themselves.
    """
    orders = split_tables(spark, data_dir, names=["orders"])["orders"].withColumn("order_month", F.trunc("order_date", "month"))
    per_customer = orders.groupBy("warehouse_id", "order_month", "customer_id") \
        .agg(F.count(F.lit(1)).alias("_orders"))
    return per_customer.groupBy("warehouse_id", "order_month").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count("customer_id").alias("approx_customers"))


def monthly_warehouse_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = split_tables(spark, data_dir, names=["orders", "order_items"])
    orders = tables["orders"].select("order_id", "order_date", "warehouse_id")
    lines = tables["order_items"].join(orders, ["order_id", "order_date"])
    return (lines.withColumn("order_month", F.trunc("order_date", "month"))
            .groupBy("warehouse_id", "order_month")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("order_lines"),
                 F.sum("line_total").cast("decimal(22,2)").alias("revenue")))


def carrier_service_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    shipments = split_tables(spark, data_dir, names=["shipments"])["shipments"]
    transit = F.datediff("actual_delivery_date", "ship_date")
    per_group = shipments.groupBy("carrier_id", "service_level").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("shipping_cost").cast("decimal(22,2)").alias("total_cost"),
        F.count("shipping_cost").alias("_costs"),
        F.avg(transit).alias("avg_transit_days"))
    return per_group.select(
        "carrier_id", "service_level", "shipments", "total_cost",
        round_div(F.col("total_cost"), F.col("_costs"), precision=14).alias("avg_cost"),
        "avg_transit_days")


def orders_with_split_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose lines ship in more than one shipment (why a shipment's
    order_id is not a key): order_id, shipments, order_lines, counted over the
    cleaned export's distinct order lines."""
    lines = clean_rows(typed_export(spark, data_dir)).dropna(subset=["order_id"]) \
        .select("order_id", "order_item_id", "shipment_id").distinct()
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("shipment_id").alias("shipments"),
        F.count_distinct("order_item_id").alias("order_lines"))
    return per_order.filter(F.col("shipments") > 1)


def late_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    shipments = split_tables(spark, data_dir, names=["shipments"])["shipments"]
    late = shipments.filter(F.col("actual_delivery_date") > F.col("expected_delivery_date"))
    return late.select("shipment_id", "order_id", "carrier_id", "delivery_status",
                       F.datediff("actual_delivery_date", "expected_delivery_date").alias("days_late"))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = split_tables(spark, data_dir, names=["order_items", "products"])
    lines = tables["order_items"].dropna(subset=["product_id", "unit_price"])
    changed = (lines.groupBy("product_id")
               .agg(F.count_distinct("unit_price").alias("distinct_prices"),
                    F.min("unit_price").alias("min_price"), F.max("unit_price").alias("max_price"))
               .filter(F.col("distinct_prices") >= 2))
    catalog = tables["products"].select("product_id", F.col("unit_price").alias("catalog_price"))
    return changed.join(catalog, "product_id", "left")


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = typed_export(spark, data_dir).select("customer_city").dropna()
    standard = raw.withColumn("_std", title_case(strip(F.col("customer_city"))))
    return standard.groupBy("_std").agg(
        F.count_distinct("customer_city").alias("raw_variants"),
        F.count(F.lit(1)).alias("row_count")).withColumnRenamed("_std", "customer_city")


def top_customers_by_spend(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    tables = split_tables(spark, data_dir, names=["orders", "order_items", "customers"])
    orders = tables["orders"].select("order_id", "customer_id").dropna(subset=["order_id"])
    lines = tables["order_items"].select("order_id", "line_total").join(orders, "order_id")
    spend = (lines.filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.count_distinct("order_id").alias("orders"),
                  F.sum("line_total").cast("decimal(22,2)").alias("spend")))
    ranked = top_n(spend, [F.col("spend").desc_nulls_last(), F.col("customer_id").asc()], n)
    names = tables["customers"].select("customer_id", "customer_name").dropna(subset=["customer_id"])
    return ranked.join(names, "customer_id", "left").select(
        "rank", "customer_id", "customer_name", "orders", "spend").orderBy("rank")


def order_line_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose date disagrees with their order, or whose total is not
    quantity times price; reported, not rejected."""
    tables = split_tables(spark, data_dir, names=["orders", "order_items"])
    orders = tables["orders"].select("order_id", F.col("order_date").alias("_order_date")) \
        .dropna(subset=["order_id"])
    lines = tables["order_items"]
    dated = lines.join(orders, "order_id").filter(
        F.col("order_date").isNotNull() & F.col("_order_date").isNotNull()
        & (F.col("order_date") != F.col("_order_date")))
    date_issues = dated.select("order_item_id", F.lit("date_mismatch").alias("issue"),
                               value_text(F.col("order_date")).alias("line_value"),
                               value_text(F.col("_order_date")).alias("expected_value"))
    product = F.col("quantity") * F.col("unit_price")
    totals = lines.filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
                          & F.col("line_total").isNotNull() & (F.col("line_total") != product))
    total_issues = totals.select("order_item_id", F.lit("total_mismatch").alias("issue"),
                                 value_text(F.col("line_total")).alias("line_value"),
                                 value_text(product).alias("expected_value"))
    return date_issues.unionByName(total_issues)
