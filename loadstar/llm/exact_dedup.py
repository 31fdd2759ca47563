"""Exact duplicates found by merging runs of text digests up a tree.

Every task's documents form a run of digests. Runs are merged in rounds,
``FAN_IN`` at a time, and each round keeps one entry per digest: the document
that stays and the number of copies so far. The final entries then travel down
the same tree, so a group of copies that holds a large share of all rows meets
its answer spread over the runs and never in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import read_documents, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAN_IN_BITS = 4  # 16 runs are merged at a time


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def mark_copies(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``, the copy of its text that stays.

    Texts are equal when they agree in all characters but white space; a null
    text counts as empty, so null, empty and blank texts are copies of each
    other. The longest original text stays, then the smallest ``doc_id`` (a
    null id last). Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``, one row per input row. Rows that repeat the kept id
    in the same group are all marked as kept. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.char_length(text).alias("chars"), F.spark_partition_id().alias("run"),
                F.sha2(without_white_space(text).cast("binary"), 256).alias("text_sha256")), "digest-runs")

    best = F.struct((-F.col("chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    levels = [rows.groupBy("text_sha256", "run").agg(F.min(best).alias("best"), F.count("*").alias("copies"))]
    runs = (rows.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        levels.append(levels[-1].groupBy("text_sha256", F.shiftright("run", FAN_IN_BITS).alias("run")).agg(
            F.min("best").alias("best"), F.sum("copies").alias("copies")))
        runs = (runs + (1 << FAN_IN_BITS) - 1) >> FAN_IN_BITS

    winners = levels.pop().select("text_sha256", "run", F.col("best.doc_id").alias("keep_id"),
                                  F.col("copies").alias("group_size"))
    for level in reversed(levels):
        entries = level.select("text_sha256", F.col("run").alias("below"),
                               F.shiftright("run", FAN_IN_BITS).alias("run"))
        winners = entries.join(winners, ["text_sha256", "run"]).select(
            "text_sha256", F.col("below").alias("run"), "keep_id", "group_size")
    return rows.join(winners, ["text_sha256", "run"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return mark_copies(read_documents(spark, data_dir))
