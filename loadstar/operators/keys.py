"""Gap-free surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_surrogate_key(df: DataFrame, name: str = "surrogate_id") -> DataFrame:
    """Number the rows 1..n with no gaps, each number used once.

    The input is checkpointed first (to the session's reliable checkpoint
    folder) so its partitioning is fixed: a recomputed task after an executor
    loss sees the same rows in the same order and assigns the same numbers.
    Rows are counted per partition, the small table of per-partition counts
    (one row per partition) gives each partition its starting offset, and
    each row adds its position inside the partition. No row moves between
    tasks and nothing is collected.
    """
    stable = df.checkpoint(eager=True)
    tagged = stable.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper bits.
    tagged = tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, F.col("_offset") + F.col("_pos") + 1) \
        .drop("_pid", "_mid", "_pos", "_offset")
