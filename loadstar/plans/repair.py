"""Rejected warehouse rows with their content, so that they can be repaired and sent again."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.functions.keys import key_text, value_text
from loadstar.operators import integrity
from loadstar.plans.logistics import run_concurrently, split_and_clean, stage_all
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.session import new_output_dir
from loadstar.sources.export import POSITION, read_export_raw, type_export
from loadstar.sources.tables import read_table, stage, write_once

#: The warehouse tables, each row with the position of the export line it was taken from.
TRACED_SPECS = {name: replace(spec, columns=(*spec.columns, POSITION), nullable=(*spec.nullable, POSITION))
                for name, spec in WAREHOUSE_SPECS.items()}


def quarantine_row_content(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every value of every rejected row beside the export cell it came from.

    The rejected rows are also written to one folder per table under ``target``,
    in the table's own columns with ``reasons`` and the export line's position.
    Only export lines that a rejected row was taken from are joined.
    """
    target = target or new_output_dir(spark, "rejected")
    raw = read_export_raw(spark, f"{data_dir}/export_lines.parquet")
    typed = stage(type_export(raw), "export")
    judged = integrity.cascade(stage_all(split_and_clean(typed, TRACED_SPECS)), TRACED_SPECS, materialize=stage_all)
    run_concurrently({name: (lambda name=name, rows=rows: write_once(
        rows.filter(F.size("reasons") > 0), f"{target}/{name}")) for name, rows in judged.items()})
    rejected = {name: read_table(spark, f"{target}/{name}", judged[name].schema) for name in judged}

    lines = integrity.union_all([rows.select(POSITION) for rows in rejected.values()]).distinct()
    cells = stage(raw.join(lines, POSITION, "left_semi").dropDuplicates([POSITION]), "rejected-lines")

    def content(name: str) -> DataFrame:
        spec = WAREHOUSE_SPECS[name]
        own = cells.select(POSITION, *[F.col(c).alias(f"_raw_{c}") for c in spec.columns])
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), value_text(F.col(c)).alias("column_value"),
                                    F.col(f"_raw_{c}").alias("raw_value")) for c in spec.columns])
        return rejected[name].join(own, POSITION).select(
            F.lit(name).alias("table_name"), key_text(spec.key).alias("key_value"), POSITION, "reasons",
            F.inline(values)).select("table_name", "key_value", "column_name", POSITION, "reasons",
                                     "column_value", "raw_value")

    return integrity.union_all([content(name) for name in WAREHOUSE_SPECS])
