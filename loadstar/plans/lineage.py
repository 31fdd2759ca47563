"""What became of every row of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.operators import integrity
from loadstar.plans.logistics import clean_rows, split, stage_all, typed_export
from loadstar.plans.warehouse_specs import WAREHOUSE_SPECS
from loadstar.sources.export import EXPORT_NAMES, POSITION
from loadstar.sources.tables import stage

# Order lines and the tables their foreign keys lead to.
TRACED = ("warehouses", "products", "customers", "orders", "order_items")


def trace_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``export_lines`` with its way to the order lines of the warehouse.

    A row is a ``copy`` of an earlier equal row, a ``repeat`` of an earlier row's order
    line, or it gives an order line, which is ``loaded`` or ``rejected`` for
    ``reasons``. ``kept_source_row`` is the row that stands for it.

    First rows are found by aggregation, so groups of copies and lines without
    an id shrink before they are shuffled, and rows are joined by digest
    instead of all their cells.
    """
    typed = typed_export(spark, data_dir)
    digest = F.sha2(F.to_json(F.struct(*EXPORT_NAMES)), 256)  # leaves nulls out, so they differ from empty text
    rows = stage(typed.select(POSITION, "order_item_id", digest.alias("digest")), "export-digests")
    firsts = rows.groupBy("digest").agg(F.min(POSITION).alias("first_copy"), F.count(F.lit(1)).alias("n")).where("n > 1")
    lines = rows.groupBy(F.col("order_item_id").alias("line")).agg(F.min(POSITION).alias("first_line"))

    specs = {name: WAREHOUSE_SPECS[name] for name in TRACED}
    judged = integrity.cascade(stage_all(split(stage(clean_rows(typed), "export"), specs)), specs)["order_items"]
    rejected = judged.where(F.size("reasons") > 0).select(F.col("order_item_id").alias("rejected_line"), "reasons")
    fates = lines.join(rejected, F.col("line").eqNullSafe(F.col("rejected_line")), "left")

    copied, repeated = F.col("first_copy") < F.col(POSITION), F.col("first_line") < F.col(POSITION)
    return rows.join(firsts, "digest", "left").join(fates, F.col("order_item_id").eqNullSafe(F.col("line"))).select(
        POSITION,
        F.when(copied, "copy").when(repeated, "repeat").when(F.col("reasons").isNotNull(), "rejected").otherwise("loaded").alias("outcome"),
        F.when(copied, F.col("first_copy")).otherwise(F.col("first_line")).alias("kept_source_row"),
        F.when(copied | repeated | F.col("reasons").isNull(), F.array().cast("array<string>")).otherwise(F.col("reasons")).alias("reasons"))
