"""Append later exports to a loaded warehouse.

Every append is a load of its own below ``_loads`` in the warehouse folder, one
table per entity. Its report is written last and makes its rows visible, so an
append that stops half-way adds nothing, and starting it again finishes it.
An export that was appended before adds no row. One writer per warehouse is
assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import integrity
from loadstar.plans.logistics import clean_rows, row_counts, split, stage_all
from loadstar.plans.warehouse_load import (export_identity, load_warehouse, quarantine_content, table_schema,
                                           write_judged)
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.session import new_output_dir
from loadstar.sources.export import read_export_raw, type_export
from loadstar.sources.tables import YEAR_PARTITION, committed_folders, read_by_year, read_table, stage, write_once

LOADS = "_loads"
REPORTS = "_load_reports"
STORED_KEY = "stored_key"


def appended_loads(spark: SparkSession, target: str) -> list[str]:
    """Names of the finished appends, oldest first."""
    return [path.rpartition("/")[2] for path in committed_folders(spark, f"{target}/{REPORTS}")]


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    if WAREHOUSE_SPECS[name].partition_date:
        return read_by_year(spark, f"{folder}/{name}", table_schema(name)).drop(YEAR_PARTITION)
    return read_table(spark, f"{folder}/{name}", table_schema(name))


def warehouse_table(spark: SparkSession, target: str, name: str, loads: list[str] | None = None) -> DataFrame:
    """All rows of a warehouse table: those of the first load and of the appends
    (all finished ones, or ``loads``)."""
    loads = appended_loads(spark, target) if loads is None else loads
    return integrity.union_all([_read(spark, folder, name) for folder in (
        target, *(f"{target}/{LOADS}/{load}" for load in loads))])


def append_export(spark: SparkSession, export_path: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Add the new and valid rows of an export to the warehouse in ``target``.

    Rows whose primary key is stored leave the stored row as it is; they and
    rows that break a rule go to the load's quarantine table. Parents may be
    stored rows or accepted rows of the same export. Everything is judged
    before the first write. Returns per table the extracted, conflicting,
    rejected, loaded and afterwards stored rows.
    """
    cleaned = stage(clean_rows(type_export(read_export_raw(spark, export_path, fmt))), "later-export")
    identity = export_identity(cleaned).first()
    mark = f"-{identity['rows']}-{identity['fingerprint']}"
    loads = appended_loads(spark, target)
    for load in loads:
        if load.endswith(mark):
            return read_table(spark, f"{target}/{REPORTS}/{load}")
    load = f"{len(loads) + 1:06d}{mark}"
    folder = f"{target}/{LOADS}/{load}"

    stored = {name: warehouse_table(spark, target, name, loads) for name in WAREHOUSE_SPECS}
    extracted = stage_all(split(cleaned))

    def against_stored(how: str) -> dict[str, DataFrame]:
        return {name: extracted[name].join(stored[name].select(*spec.key), list(spec.key), how).select(*spec.columns)
                for name, spec in WAREHOUSE_SPECS.items()}

    conflicting = stage_all(against_stored("left_semi"))
    judged = integrity.cascade(against_stored("left_anti"), WAREHOUSE_SPECS, materialize=stage_all, stored=stored)
    set_aside = {name: judged[name].unionByName(rows.withColumn("reasons", F.array(F.lit(STORED_KEY))))
                 for name, rows in conflicting.items()}
    write_judged(judged, quarantine_content(set_aside), folder)

    figures = {
        "extracted_rows": extracted,
        "conflicting_rows": conflicting,
        "rejected_rows": {name: rows.filter(F.size("reasons") > 0) for name, rows in judged.items()},
        "loaded_rows": {name: _read(spark, folder, name) for name in WAREHOUSE_SPECS},
        "stored_rows": {name: warehouse_table(spark, target, name, [*loads, load]) for name in WAREHOUSE_SPECS},
    }
    counts = integrity.union_all([row_counts(tables).withColumn("figure", F.lit(figure))
                                  for figure, tables in figures.items()])
    report = counts.groupBy("table_name").agg(
        *[F.sum(F.when(F.col("figure") == figure, F.col("row_count"))).alias(figure) for figure in figures])
    write_once(report, f"{target}/{REPORTS}/{load}")
    return read_table(spark, f"{target}/{REPORTS}/{load}")


def append_later_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load ``export_lines`` into a warehouse, then append ``export_updates``."""
    target = target or new_output_dir(spark, "warehouse")
    load_warehouse(spark, f"{data_dir}/export_lines.parquet", target)
    return append_export(spark, f"{data_dir}/export_updates.parquet", target)
