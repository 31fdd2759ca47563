"""Load the seven logistics tables into a warehouse folder.

Steps: read the export with a declared schema, record profile figures, clean,
split, judge every table (parents first, children against accepted parents
only), then write parents before children, orders and shipments partitioned
by year with a default partition, and rejected rows with their reasons to a
quarantine table. All tables are judged before the first write. A stopped
run can be started again with the same target: tables already committed are
skipped, so rows are neither doubled nor lost. A different export is refused
by a target that already holds one; ``warehouse_append`` adds it. One writer per target is assumed.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstar.functions.keys import key_text
from loadstar.functions.numeric import round_div
from loadstar.operators import integrity
from loadstar.operators.cleaning import first_per_key
from loadstar.operators.profiling import add_profiles, column_profiles, count_duplicates
from loadstar.plans.logistics import clean_rows, run_concurrently, split_and_clean, split_tables, stage_all
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.session import ensure_checkpoint_dir, new_output_dir
from loadstar.sources.export import EXPORT_NAMES, POSITION, TYPED_SCHEMA, read_export_raw, type_export
from loadstar.sources.tables import (DEFAULT_YEARS, YEAR_PARTITION, committed_folders, is_committed,
                                     partition_counts, read_by_year,
                                     read_date_range, read_table, stage, upsert_year_partitions, write_by_year,
                                     write_once)
from loadstar.specs import load_levels

QUARANTINE = "_quarantine"
PROFILE = "_profile"
IDENTITY = "_export"


class LoadRefused(RuntimeError):
    """A strict load found rule violations and wrote nothing."""

    def __init__(self, violations: dict[str, int]):
        super().__init__(f"load refused, rejected rows per table: {violations}")
        self.violations = violations


def table_schema(name: str) -> T.StructType:
    """Declared Spark schema of a warehouse table."""
    fields = {f.name: f for f in TYPED_SCHEMA.fields}
    return T.StructType([T.StructField(c, fields[c].dataType, True) for c in WAREHOUSE_SPECS[name].columns])


def export_totals(typed: DataFrame) -> DataFrame:
    """One row: what ``export_identity`` returns and the nulls of each column, from one scan."""
    return typed.agg(*_identity_columns(typed), *[F.count_if(F.col(c).isNull()).alias(c) for c in EXPORT_NAMES])


def profile_figures(typed: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Shape, copies, missing share and nulls per column of the typed export
    as (figure, value) rows: one aggregate for counts and nulls (or the ``totals``
    at hand), one for copies."""
    counted = export_totals(typed) if totals is None else totals
    missing = sum((F.col(c) for c in EXPORT_NAMES), F.lit(0).cast("bigint"))

    def figure(name: str, value) -> object:
        return F.struct(F.lit(name).alias("figure"), value.cast("string").alias("value"))

    figures = counted.select(F.inline(F.array(
        figure("rows", F.col("rows")), figure("columns", F.lit(len(EXPORT_NAMES))),
        figure("missing_cells", missing),
        figure("missing_pct", round_div(missing, F.col("rows"), 100, precision=20)),
        *[figure(f"nulls:{c}", F.col(c)) for c in EXPORT_NAMES])))
    copies = count_duplicates(typed, EXPORT_NAMES).select(
        F.lit("duplicate_rows").alias("figure"), F.col("duplicate_rows").cast("string").alias("value"))
    return figures.unionByName(copies)


def export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile the load records for ``export_lines``: row and column
    counts, copies, missing cells and share, and nulls per column, as
    (figure, value) rows."""
    return profile_figures(type_export(read_export_raw(spark, f"{data_dir}/export_lines.parquet")))


def combine_export_profiles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store a small profile of each export and add the stored ones up as ``all``.

    A new export costs one scan of its own; earlier ones are not read again.
    """
    target = target or new_output_dir(spark, "profiles")
    exports = ("export_lines", "export_updates")
    for name in exports:
        if not is_committed(spark, f"{target}/{name}"):
            write_once(column_profiles(type_export(read_export_raw(spark, f"{data_dir}/{name}.parquet")), EXPORT_NAMES), f"{target}/{name}")
    stored = {name: read_table(spark, f"{target}/{name}") for name in exports}
    stored["all"] = add_profiles(integrity.union_all(list(stored.values())))
    return integrity.union_all([profile.select(
        F.lit(name).alias("export_name"), "column_name", "row_count", "null_count", "min_length", "max_length",
        F.hll_sketch_estimate("distinct_sketch").alias("approx_distinct")) for name, profile in stored.items()])


class OtherExportLoaded(RuntimeError):
    """The target already holds the load of another export."""


def _identity_columns(rows: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")), F.lit(0)).cast("string").alias("fingerprint")]


def export_identity(rows: DataFrame) -> DataFrame:
    """One row that tells one set of rows from another: their number and the sum of their hashes."""
    return rows.agg(*_identity_columns(rows))


def _check_identity(spark: SparkSession, target: str, identity: DataFrame) -> None:
    path = _table_path(target, IDENTITY)
    if is_committed(spark, path) and read_table(spark, path).first() != identity.first():
        raise OtherExportLoaded(f"{target} holds the load of another export; load this one into a target of its own")


def _table_path(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/{name}"


def judge_export(spark: SparkSession, typed: DataFrame, specs=WAREHOUSE_SPECS) -> dict[str, DataFrame]:
    """Split and clean the typed export and judge every table; each level of
    judged tables is staged (concurrently) so later steps read it
    instead of recomputing."""
    tables = split_and_clean(typed, specs)
    return integrity.cascade(tables, specs, materialize=stage_all)


def load_warehouse(spark: SparkSession, export_path: str, target: str, strict: bool = False,
                   specs=WAREHOUSE_SPECS, years=DEFAULT_YEARS, fmt: str = "parquet") -> DataFrame:
    """Run the whole load into ``target``; returns per table extracted,
    loaded (read back from the written table) and rejected row counts.

    ``strict``: raise ``LoadRefused`` before writing anything if any row
    breaks a rule; otherwise bad rows go to the quarantine table.
    """
    # Typed once: the profile and the split both read this copy.
    typed = stage(type_export(read_export_raw(spark, export_path, fmt)), "typed-export")
    _check_identity(spark, target, export_identity(typed))
    judged = judge_export(spark, typed, specs)
    rejected_counts = integrity.union_all([df.filter(F.size("reasons") > 0).agg(F.count(F.lit(1)).alias("n"))
                              .select(F.lit(name).alias("table_name"), "n") for name, df in judged.items()])
    if strict:
        violations = {r["table_name"]: r["n"] for r in rejected_counts.collect()}
        if any(violations.values()):
            raise LoadRefused(violations)
    totals = stage(export_totals(typed), "export-totals")
    write_once(totals.select("rows", "fingerprint"), _table_path(target, IDENTITY))
    run_concurrently({
        PROFILE: lambda: write_once(profile_figures(typed, totals), _table_path(target, PROFILE)),
        "tables": lambda: write_judged(judged, quarantine_content(judged, specs), target, specs, years)})
    return load_report(spark, target, judged, specs)


def quarantine_content(judged: dict[str, DataFrame], specs=WAREHOUSE_SPECS) -> DataFrame:
    """Rows with reasons against them: table, key, reasons and the whole row as JSON."""
    return integrity.union_all([
        df.filter(F.size("reasons") > 0).select(
            F.lit(name).alias("table_name"), key_text(specs[name].key).alias("key_value"), "reasons",
            F.to_json(F.struct(*specs[name].columns)).alias("row"))
        for name, df in judged.items()])


def write_judged(judged: dict[str, DataFrame], quarantined: DataFrame, target: str, specs=WAREHOUSE_SPECS,
                 years=DEFAULT_YEARS) -> None:
    """Write the accepted rows of every table, parents before children: one level
    of the foreign-key DAG at a time. The quarantine table goes with the first."""
    def write(name: str):
        spec = specs[name]
        accepted = judged[name].filter(F.size("reasons") == 0).drop("reasons")
        if spec.partition_date:
            return lambda: write_by_year(accepted, _table_path(target, name), spec.partition_date, years)
        return lambda: write_once(accepted, _table_path(target, name))

    for depth, level in enumerate(load_levels(dict(specs))):
        writes = {name: write(name) for name in level}
        if depth == 0:
            writes[QUARANTINE] = lambda: write_once(quarantined, _table_path(target, QUARANTINE))
        run_concurrently(writes)


def load_report(spark: SparkSession, target: str, judged: dict[str, DataFrame], specs=WAREHOUSE_SPECS) -> DataFrame:
    rejected = read_table(spark, _table_path(target, QUARANTINE)).groupBy("table_name") \
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
    parts = []
    for name in specs:
        extracted = judged[name].agg(F.count(F.lit(1)).alias("extracted_rows"))
        # A partitioned table without rows has no file to take a schema from.
        loaded = read_table(spark, _table_path(target, name), table_schema(name)).agg(F.count(F.lit(1)).alias("loaded_rows"))
        parts.append(extracted.withColumn("table_name", F.lit(name)).join(
            loaded.withColumn("table_name", F.lit(name)), "table_name"))
    report = integrity.union_all(parts).join(rejected, "table_name", "left")
    return report.select("table_name", "extracted_rows", "loaded_rows",
                         F.coalesce("rejected_rows", F.lit(0)).cast("bigint").alias("rejected_rows"))


def resume_load(spark: SparkSession, export_path: str, target: str, specs=WAREHOUSE_SPECS, years=DEFAULT_YEARS,
                fmt: str = "parquet") -> DataFrame:
    """Load an export into a target that an earlier start of the same load may have left half-way.

    Returns per table whether it was found finished and left as it was
    (``skipped``), and its rows read back.
    """
    finished = [name for name in specs if is_committed(spark, _table_path(target, name))]
    report = load_warehouse(spark, export_path, target, specs=specs, years=years, fmt=fmt)
    return report.select("table_name", F.col("table_name").isin(finished).alias("skipped"), "loaded_rows")


# ---------------------------------------------------------------- jobs over one data folder

def load_logistics_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Whole logistics load of ``export_lines`` into a fresh (or given) warehouse folder."""
    target = target or new_output_dir(spark, "warehouse")
    return load_warehouse(spark, f"{data_dir}/export_lines.parquet", target)


def strict_load_logistics_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """All-or-nothing load: per table, rejected rows and whether the table was written."""
    target = target or new_output_dir(spark, "warehouse")
    try:
        report = load_warehouse(spark, f"{data_dir}/export_lines.parquet", target, strict=True)
        return report.select("table_name", F.col("rejected_rows").alias("violations"),
                             F.lit(True).alias("written"))
    except LoadRefused as refused:
        rows = [(name, int(n), False) for name, n in refused.violations.items()]
        return spark.createDataFrame(rows, "table_name string, violations bigint, written boolean")


def write_orders_by_year(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write orders (by order year) and shipments (by ship year) with a default
    partition; returns the orders written per partition."""
    target = target or new_output_dir(spark, "by-year")
    tables = split_tables(spark, data_dir)
    write_by_year(tables["orders"], _table_path(target, "orders"), "order_date")
    write_by_year(tables["shipments"], _table_path(target, "shipments"), "ship_date")
    return partition_counts(spark, _table_path(target, "orders"), table_schema("orders"))


def read_orders_date_range(spark: SparkSession, data_dir: str, target: str | None = None,
                           start: datetime.date = datetime.date(2025, 1, 1),
                           end: datetime.date = datetime.date(2026, 1, 1)) -> DataFrame:
    """Orders placed in [start, end), read from the year-partitioned table
    touching only partitions that can hold the range."""
    target = target or new_output_dir(spark, "by-year")
    path = _table_path(target, "orders")
    write_by_year(split_tables(spark, data_dir)["orders"], path, "order_date")
    found = read_date_range(spark, path, table_schema("orders"), "order_date", start, end)
    return found.drop(YEAR_PARTITION).orderBy("order_id")


def _latest(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    spec = WAREHOUSE_SPECS[name]
    cleaned = clean_rows(type_export(read_export_raw(spark, f"{data_dir}/export_updates.parquet")))
    return first_per_key(cleaned, spec.entity_key, POSITION, spec.columns)


def _merge_partitioned(spark: SparkSession, data_dir: str, name: str, target: str | None) -> DataFrame:
    spec = WAREHOUSE_SPECS[name]
    target = target or new_output_dir(spark, f"merge-{name}")
    path = _table_path(target, name)
    write_by_year(split_tables(spark, data_dir)[name], path, spec.partition_date)
    ensure_checkpoint_dir(spark)
    upsert_year_partitions(spark, path, table_schema(name), _latest(spark, data_dir, name),
                           spec.entity_key, spec.partition_date)
    return read_by_year(spark, path, table_schema(name)).drop(YEAR_PARTITION).orderBy(*spec.entity_key)


def merge_order_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the later export's orders into the year-partitioned orders table."""
    return _merge_partitioned(spark, data_dir, "orders", target)


def merge_shipment_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the later export's shipments into the year-partitioned shipments table."""
    return _merge_partitioned(spark, data_dir, "shipments", target)


def merge_by_key(stored: DataFrame, latest: DataFrame, key) -> DataFrame:
    """Rows of ``latest`` replace stored rows with the same key (null-safe);
    other stored rows stay."""
    keys = latest.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    kept = stored.join(keys, [stored[k].eqNullSafe(keys[f"_k_{k}"]) for k in key], "left_anti")
    return kept.unionByName(latest.select(*stored.columns))


def merge_versions(spark: SparkSession, target: str, base: str, latest: DataFrame,
                   schema: T.StructType, key) -> str:
    """Merge ``latest`` into the newest version of a table and write the result
    as the next one. Returns its path; if the newest version already holds this
    very update, that is the path and nothing is written."""
    update = export_identity(latest).first()
    mark = f"{update['rows']}-{update['fingerprint']}"
    versions = committed_folders(spark, target)
    if versions and versions[-1].endswith(f"-{mark}"):
        return versions[-1]
    path = f"{target}/{len(versions) + 1:06d}-{mark}"
    write_once(merge_by_key(read_table(spark, versions[-1] if versions else base, schema), latest, key), path)
    return path


def merge_order_item_updates(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Add order lines of the later export that are not stored yet and refresh
    those it re-sends; the merged table is written as a new version."""
    target = target or new_output_dir(spark, "merge-order_items")
    stored_path = _table_path(target, "order_items")
    write_once(split_tables(spark, data_dir)["order_items"], stored_path)
    schema = table_schema("order_items")
    merged = merge_versions(spark, _table_path(target, "order_items_merged"), stored_path,
                            _latest(spark, data_dir, "order_items"), schema, ["order_item_id"])
    return read_table(spark, merged, schema).orderBy("order_item_id")


# Rows per multi-row insert when loading into a database.
JDBC_BATCH_ROWS = {"orders": 5000, "shipments": 5000, "order_items": 10000}


def load_warehouse_jdbc(spark: SparkSession, accepted: dict[str, DataFrame], url: str,
                        properties: dict[str, str] | None = None, specs=WAREHOUSE_SPECS) -> None:
    """Append accepted tables to a relational database, parents first.

    Tables are created with their keys, checks and foreign keys when absent;
    rows already stored (by primary key) are skipped, so a stopped load can be
    resumed. Inserts go in batches of 5,000 rows for orders and shipments and
    10,000 for order lines.
    """
    from loadstar.sources.jdbc import append_new_rows, create_table_statement, ensure_tables
    order = [name for level in load_levels(dict(specs)) for name in level]
    ensure_tables(spark, url, {name: create_table_statement(specs[name], table_schema(name))
                               for name in order}, properties)
    for name in order:
        append_new_rows(accepted[name].select(*specs[name].columns), url, name, specs[name].key,
                        JDBC_BATCH_ROWS.get(name, 5000), properties)
