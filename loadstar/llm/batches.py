"""Arrow batches of documents, cut so that a task holds a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.session import new_output_dir

CHARS_AT_ONCE = 4_000_000
SLOTS = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the text operators read; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def narrowed(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` may be in ``ids``, or surely is not
    if ``keep`` is false.

    Ids are hashed to ``SLOTS`` numbers, so at most that many are broadcast
    (8 MB) whatever the size of ``ids``, and long texts are sorted out before a
    join has to move them.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS))
    slots = ids.select(slot.alias("slot")).distinct()
    return docs.join(F.broadcast(slots), slot == slots.slot, "left_semi" if keep else "left_anti")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; only rows
    that may be dropped are moved. ``dropped`` is read three times."""
    return narrowed(docs, dropped, keep=False).union(
        narrowed(docs, dropped).join(dropped, "doc_id", "left_anti").select(*docs.columns))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read from there, so that
    later steps neither repeat the work nor depend on the executors that did it."""
    path = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHARS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Consecutive row ranges whose texts hold about ``limit`` characters; a
    longer single text is a range of its own, never cut."""
    for batch in batches:
        lengths = pc.fill_null(pc.utf8_length(batch[column]), 0).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + length > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length + 1
        if batch.num_rows > start:
            yield batch.slice(start)
