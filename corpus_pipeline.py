"""Prepares a document corpus for training: quality, copies, near copies, personal data, packing.

Each stage takes the documents its predecessor kept and returns those it keeps
with the same columns; the last returns the packed sequences. ``run`` stores
every stage's result as Parquet in the shared work folder, so a lost executor
or a restart never repeats earlier stages.

Documents are told apart by ``doc_id``. Rows that share an id go together when one
of them is rejected or is a copy. Rows without an id are never dropped, as nothing
tells them apart; they are redacted and packed like others. Null texts count as
empty, which the quality rules reject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadstar.llm.batches import stored, without
from loadstar.llm.exact_dedup import mark_copies
from loadstar.llm.near_dedup import group_near_copies
from loadstar.llm.packing import pack_documents
from loadstar.llm.personal_data import redact_personal_data
from loadstar.llm.quality import judge_quality
from loadstar.session import new_output_dir


def _only_kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    return without(docs, stored(verdicts.where("not kept").select("doc_id"), "dropped"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return _only_kept(docs, judge_quality(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return _only_kept(docs, mark_copies(docs))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return _only_kept(docs, group_near_copies(docs))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind; ``n_chars`` follows the new text."""
    return redact_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into training sequences of 2048 tokens."""
    # Workers of the earlier stages still hold memory, so the encoder remembers less and takes less text at a time.
    return pack_documents(docs, pieces_kept=100_000, chars_at_once=250_000)


STAGES = [("quality_rules", quality_rules), ("exact_copies", exact_copies), ("near_copies", near_copies),
          ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
