"""Rows that were set aside enter the warehouse once they fit.

A rejected row may only have lacked its parent, or a price. When a later export
brings the parent, or the price history the price, the row is judged again and added
as a load of its own, like an appended export: its report is written last and makes
it visible, so a stopped run adds nothing and can be started again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.functions.keys import key_text
from loadstar.operators import integrity
from loadstar.plans.history import price_on, price_periods
from loadstar.plans.logistics import stage_all
from loadstar.plans.warehouse_append import LOADS, REPORTS, append_later_export, appended_loads, warehouse_table
from loadstar.plans.warehouse_load import QUARANTINE, load_warehouse, table_schema, write_judged
from loadstar.plans.warehouse_specs import ORDER_ITEMS, WAREHOUSE_SPECS
from loadstar.session import new_output_dir
from loadstar.sources.tables import read_table, stage, write_once
from loadstar.specs import load_levels

FIRST_LOAD = "first"
RELEASED = "released"
SET_ASIDE = "table_name string, key_value string, reasons array<string>, row string"
IDENTITY = ["load", "table_name", "key_value"]


def set_aside_rows(spark: SparkSession, target: str) -> DataFrame:
    """The quarantine of the first load and of all later ones, without the rows released since:
    ``load``, ``table_name``, ``key_value``, ``reasons`` and the ``row`` as JSON."""
    loads = appended_loads(spark, target)
    folders = {FIRST_LOAD: target} | {load: f"{target}/{LOADS}/{load}" for load in loads}
    rows = integrity.union_all([read_table(spark, f"{folder}/{QUARANTINE}", SET_ASIDE).withColumn("load", F.lit(load))
                                for load, folder in folders.items()])
    for load in loads:
        if load.endswith(RELEASED):
            rows = rows.join(read_table(spark, f"{target}/{REPORTS}/{load}").select(*IDENTITY), IDENTITY, "left_anti")
    return rows


def extracted_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Every row of a table that the first load took from its export: the stored ones and those set aside.
    The export need not be typed and split again."""
    aside = read_table(spark, f"{target}/{QUARANTINE}", SET_ASIDE).where(F.col("table_name") == name)
    return warehouse_table(spark, target, name, loads=[]).unionByName(
        aside.select(F.from_json("row", table_schema(name)).alias("_row")).select("_row.*"))


def _add_load(spark: SparkSession, target: str, kind: str, tables: Mapping[str, DataFrame], report: DataFrame) -> DataFrame:
    """Add rows to the stored tables, parents first, then the report that makes them visible."""
    load = f"{len(appended_loads(spark, target)) + 1:06d}-{kind}"
    rows = {name: tables.get(name, spark.createDataFrame([], table_schema(name))).select(*spec.columns).withColumn(
        "reasons", F.array().cast("array<string>")) for name, spec in WAREHOUSE_SPECS.items()}
    write_judged(rows, spark.createDataFrame([], SET_ASIDE), f"{target}/{LOADS}/{load}")
    write_once(report, f"{target}/{REPORTS}/{load}")
    return read_table(spark, f"{target}/{REPORTS}/{load}")


def release_rows(spark: SparkSession, target: str) -> DataFrame:
    """Judge the rows again that were set aside for missing parents only, and add those that fit.

    A row fits if its primary key is not stored and each foreign key finds a row that is stored or released
    with it. If several loads set a row aside under one key, that of the latest is
    released and the others stay. Tables are judged parents first, so one pass
    releases all that can be; a second run releases nothing. Returns the released rows:
    ``load`` (that set them aside), ``table_name``, ``key_value`` and ``reasons``.
    """
    waiting = stage(set_aside_rows(spark, target).where(F.forall("reasons", lambda r: r.startswith("fk:"))), "set-aside")
    stored = {name: warehouse_table(spark, target, name) for name in WAREHOUSE_SPECS}
    released: dict[str, DataFrame] = {}

    def fitting(name: str) -> DataFrame:
        spec = WAREHOUSE_SPECS[name]
        rows = waiting.where(F.col("table_name") == name).select(
            F.from_json("row", table_schema(name)).alias("_row"), "load", "reasons").select("_row.*", "load", "reasons")
        free = rows.join(stored[name].select(*spec.key), list(spec.key), "left_anti")
        parents = {fk.parent: stored[fk.parent].unionByName(released[fk.parent].select(*WAREHOUSE_SPECS[fk.parent].columns))
                   if fk.parent in released else stored[fk.parent] for fk in spec.foreign_keys}
        judged = integrity.foreign_key_hits(free, spec, parents, ("error",))
        for k, fk in enumerate(spec.foreign_keys):
            if fk.severity == "error":
                judged = judged.where(~F.col(f"_fk{k}"))
        # The first load sorts before later ones, whose names start with their number.
        latest = Window.partitionBy(*spec.key).orderBy((F.col("load") == FIRST_LOAD).asc(), F.col("load").desc())
        return judged.withColumn("_place", F.row_number().over(latest)).where("_place = 1").select(*spec.columns, "load", "reasons")

    for level in load_levels(WAREHOUSE_SPECS):
        released |= stage_all({name: fitting(name) for name in level if WAREHOUSE_SPECS[name].foreign_keys})
    report = stage(integrity.union_all([rows.select("load", F.lit(name).alias("table_name"), key_text(
        WAREHOUSE_SPECS[name].key).alias("key_value"), "reasons") for name, rows in released.items()]), "released")
    return _add_load(spark, target, RELEASED, released, report) if report.limit(1).count() else report


def release_quarantined_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load ``export_lines``, append ``export_updates``, then release the rows whose parents have come."""
    target = target or new_output_dir(spark, "warehouse")
    append_later_export(spark, data_dir, target)
    return release_rows(spark, target).select(
        "table_name", "key_value",
        F.when(F.col("load") == FIRST_LOAD, "export_lines").otherwise("export_updates").alias("export_name"), "reasons")


def repair_missing_prices(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Give order lines of ``export_lines`` without a price the one their product had on the order date.

    Returns every such line with its price, if one is found, and whether it is
    ``loadable``: with this price it breaks no rule and its parents are stored.
    Loadable lines are added to the warehouse unless they are stored already.
    """
    target = target or new_output_dir(spark, "warehouse")
    load_warehouse(spark, f"{data_dir}/export_lines.parquet", target)
    lines = extracted_rows(spark, target, "order_items")
    repaired = price_on(price_periods(lines), lines.where("unit_price is null"), "order_date").withColumn(
        "unit_price", F.col("listed_price")).select(*ORDER_ITEMS.columns)
    parents = {fk.parent: warehouse_table(spark, target, fk.parent) for fk in ORDER_ITEMS.foreign_keys}
    judged = stage(integrity.judge(repaired, ORDER_ITEMS, parents).select(
        *ORDER_ITEMS.columns, (F.size("reasons") == 0).alias("loadable")), "repaired")
    new = stage(judged.where("loadable").join(warehouse_table(spark, target, "order_items").select("order_item_id"),
                                              "order_item_id", "left_anti").select(*ORDER_ITEMS.columns), "repaired-lines")
    if new.limit(1).count():
        _add_load(spark, target, "repaired", {"order_items": new}, new.select("order_item_id"))
    return judged.select("order_item_id", "order_id", "order_date", "product_id", "quantity", "unit_price", "line_total", "loadable")
