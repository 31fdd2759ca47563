"""Small running results kept as one snapshot per micro-batch.

A running aggregate (one row per offer, or per day and type) is small and
bounded by its groups, not by the data. Each micro-batch writes the complete
current result under its batch id; replaying a batch after a restart finds
that snapshot committed and skips it. Readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadstar.sources.tables import is_committed, path_exists, write_once


def write_snapshots(result: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregate in complete mode, storing each batch's result."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{target}/batch={batch_id:012d}")

    return (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(store).trigger(availableNow=True).start())


def latest_snapshot(spark: SparkSession, target: str, schema, before: str | None = None) -> DataFrame:
    """The newest committed result, or the newest of a batch folder named ``before``
    the given one (empty when no batch ran yet). Only the
    folder listing is read to find it, so the cost does not grow with the
    number of stored snapshots."""
    newest = newest_committed(spark, target, before)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(newest)


def newest_committed(spark: SparkSession, target: str, before: str | None = None) -> str | None:
    if not path_exists(spark, target):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = sorted(str(status.getPath().toString()) for status in fs.listStatus(root)
                     if status.getPath().getName().startswith("batch=")
                     and (before is None or status.getPath().getName() < before))
    committed = [b for b in batches if is_committed(spark, b)]
    return committed[-1] if committed else None
