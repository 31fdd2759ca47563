"""Bring a loaded warehouse up to a later export.

Valid changes and new rows are taken over; where an update is bad, the good row
stays. Rows that were set aside before enter once they fit. Each refresh is a
version of the warehouse, a folder of its own below ``_versions``. Its list of
changes is written last and makes it the current one, so a refresh that stops at
any point changes nothing, and starting it again finishes it. One writer per
warehouse is assumed. Exports that were appended before the first refresh are taken
over with what they set aside.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.keys import key_text
from loadstar.operators import integrity
from loadstar.plans.logistics import clean_rows, split, stage_all
from loadstar.plans.warehouse_append import appended_loads, warehouse_table
from loadstar.plans.warehouse_load import QUARANTINE, export_identity, load_warehouse, table_schema, write_judged
from loadstar.plans.warehouse_release import FIRST_LOAD, SET_ASIDE, set_aside_rows
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.session import new_output_dir
from loadstar.sources.export import read_export_raw, type_export
from loadstar.sources.tables import committed_folders, read_table, stage, write_once
from loadstar.specs import TableSpec, load_levels

VERSIONS = "_versions"
CHANGES = "_changes"
FROM_EXPORT, STORED, ASIDE = 0, 1, 2  # which version of a row is preferred; of rows set aside, the latest


def current_version(spark: SparkSession, target: str) -> str:
    """The folder that holds the warehouse as the last finished refresh left it."""
    finished = committed_folders(spark, f"{target}/{CHANGES}")
    return f"{target}/{VERSIONS}/{finished[-1].rpartition('/')[2]}" if finished else target


def _set_aside(spark: SparkSession, target: str, folder: str) -> DataFrame:
    """``table_name``, ``row`` (as JSON) and ``_rank`` of the rows set aside so far."""
    if folder != target:
        return read_table(spark, f"{folder}/{QUARANTINE}", f"{SET_ASIDE}, age int").select(
            "table_name", "row", (F.col("age") + ASIDE).alias("_rank"))
    number = F.when(F.col("load") == FIRST_LOAD, 0).otherwise(F.substring("load", 1, 6).cast("int"))
    return set_aside_rows(spark, target).select(
        "table_name", "row", (F.lit(ASIDE + len(appended_loads(spark, target))) - number).alias("_rank"))


def _changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids whose row was added, changed or removed, and the columns that differ."""
    key = spec.entity_key[0]
    rest = sorted(c for c in spec.columns if c != key)
    was, now = (rows.select(F.col(key).alias("id"), F.struct(*rest).alias(side)) for rows, side in ((old, "was"), (new, "now")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"was.{c}").eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in rest]))
    none = F.array().cast("array<string>")
    return was.join(now, "id", "full").select(
        F.lit(spec.name).alias("table_name"), "id",
        F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed").alias("action"),
        F.when(F.col("was").isNull() | F.col("now").isNull(), none).otherwise(differing).alias("changed_columns")).where(
            (F.col("action") != "changed") | (F.size("changed_columns") > 0))


def refresh(spark: SparkSession, target: str, export_path: str, fmt: str = "parquet") -> DataFrame:
    """Refresh the warehouse in ``target`` from an export; returns the changes.

    Of an id's versions, each taken whole, the one in the export is stored if it is
    valid, else the stored one, else the latest that was set aside. A version is valid if
    it breaks no value rule and its parents are in the refreshed warehouse, so tables are
    settled parents first, all of them before the first write. Of rows that then
    share a unique value, the one with the smallest id stays. All versions that are
    not valid go to the quarantine table. Refreshing again with the same
    export writes nothing and returns the same changes.
    """
    cleaned = stage(clean_rows(type_export(read_export_raw(spark, export_path, fmt))), "later-export")
    identity = export_identity(cleaned).first()
    mark = f"-{identity['rows']}-{identity['fingerprint']}"
    finished = committed_folders(spark, f"{target}/{CHANGES}")
    if finished and finished[-1].endswith(mark):
        return read_table(spark, finished[-1])
    version, folder = f"{len(finished) + 1:06d}{mark}", current_version(spark, target)
    incoming, aside = split(cleaned), stage(_set_aside(spark, target, folder), "set-aside")
    stored = {name: warehouse_table(spark, folder, name) for name in WAREHOUSE_SPECS}
    judged: dict[str, DataFrame] = {}
    settled: dict[str, DataFrame] = {}

    def judge_versions(name: str) -> DataFrame:
        spec = WAREHOUSE_SPECS[name]
        waiting = aside.where(F.col("table_name") == name).select(F.from_json("row", table_schema(name)).alias("_row"), "_rank")
        ranks = [(incoming[name], F.lit(FROM_EXPORT)), (stored[name], F.lit(STORED)), (waiting.select("_row.*", "_rank"), F.col("_rank"))]
        rows = integrity.union_all([rows.select(*spec.columns, rank.alias("_rank")) for rows, rank in ranks])
        return integrity.judge(rows, replace(spec, unique=(), columns=(*spec.columns, "_rank"), nullable=(*spec.nullable, "_rank")), settled)

    def settle(name: str) -> DataFrame:
        spec = WAREHOUSE_SPECS[name]
        best = judged[name].where(F.size("reasons") == 0).groupBy(*spec.entity_key).agg(
            F.min_by(F.struct(*spec.columns), "_rank").alias("_row")).select("_row.*")
        return integrity.judge(best, spec, settled) if spec.unique else best.withColumn("reasons", F.array().cast("array<string>"))

    chosen: dict[str, DataFrame] = {}
    for level in load_levels(WAREHOUSE_SPECS):
        judged |= stage_all({name: judge_versions(name) for name in level})
        chosen |= stage_all({name: settle(name) for name in level})
        settled |= {name: chosen[name].where(F.size("reasons") == 0).drop("reasons") for name in level}

    quarantined = integrity.union_all([rows.where(F.size("reasons") > 0).select(
        F.lit(name).alias("table_name"), key_text(WAREHOUSE_SPECS[name].key).alias("key_value"), "reasons",
        F.to_json(F.struct(*WAREHOUSE_SPECS[name].columns)).alias("row"), F.col("_rank").alias("age"))
        for name in WAREHOUSE_SPECS for rows in (judged[name], chosen[name].withColumn("_rank", F.lit(FROM_EXPORT)))])
    write_judged(chosen, quarantined, f"{target}/{VERSIONS}/{version}")
    changes = integrity.union_all([_changes(stored[name], settled[name], spec) for name, spec in WAREHOUSE_SPECS.items()])
    write_once(changes, f"{target}/{CHANGES}/{version}")
    return read_table(spark, f"{target}/{CHANGES}/{version}")


def refresh_warehouse(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load ``export_lines`` into a warehouse, then refresh it from ``export_updates``."""
    target = target or new_output_dir(spark, "warehouse")
    load_warehouse(spark, f"{data_dir}/export_lines.parquet", target)
    return refresh(spark, target, f"{data_dir}/export_updates.parquet")
