"""Stream order lines from arriving export files into the order-line table.

Each micro-batch is typed and cleaned row by row (removing exact copies
never changes which line is first per key), reduced to its first line
per order_item_id (smallest source_row in the batch) and appended to a change
log under its batch id. The order-line table is the first line per
order_item_id over the whole log, so a line arriving in a later batch with a
smaller source_row still wins. No streaming state grows with the data; a
replayed batch finds its change set already committed and skips it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loadstar.operators.cleaning import first_per_key
from loadstar.plans.logistics import clean_rows
from loadstar.plans.warehouse_specs import ORDER_ITEMS
from loadstar.session import new_output_dir
from loadstar.sources.export import POSITION, RAW_SCHEMA, type_export
from loadstar.sources.tables import write_once
from loadstar.streaming.events import table_source


def ingest_order_lines(spark: SparkSession, source: str, changes: str, checkpoint: str,
                       max_files_per_batch: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    lines = clean_rows(type_export(reader.parquet(source)))

    def store(batch: DataFrame, batch_id: int) -> None:
        firsts = first_per_key(batch, ORDER_ITEMS.key, POSITION, [POSITION, *ORDER_ITEMS.columns])
        write_once(firsts, f"{changes}/batch={batch_id:012d}")

    return (lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
            .trigger(availableNow=True).start())


def order_lines_table(spark: SparkSession, changes: str) -> DataFrame:
    """The order-line table: the first line per order_item_id over all batches."""
    log = spark.read.parquet(changes).drop("batch")
    return first_per_key(log, ORDER_ITEMS.key, POSITION, ORDER_ITEMS.columns)


def stream_export_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or new_output_dir(spark, "stream-export")
    ingest_order_lines(spark, table_source(data_dir, "export_lines"), f"{work}/changes",
                       f"{work}/checkpoint").awaitTermination()
    return order_lines_table(spark, f"{work}/changes")
