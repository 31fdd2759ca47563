"""Documents drawn so that they resemble a target collection (importance resampling).

Each word falls into one of a fixed number of buckets, so the word statistics of a
collection are one array. A bucket gains as much as it is more frequent in the
target than in the documents, a document weighs the mean gain of its words, and a
random term (Gumbel noise) turns the highest scores into a draw in proportion to
the weights.

The lowest score drawn is found without sorting all documents: groups of remaining
documents name their medians, and the median of these, weighted by group size,
leaves at least a quarter of the remaining documents on either side. The side
without the sought place is discarded, until the exact cutoff is known. Only
documents above it are sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, read_documents, slices, stored
from loadstar.llm.words import LETTERS_AND_DIGITS, words_of
from loadstar.operators.keys import add_surrogate_key
from loadstar.session import ensure_checkpoint_dir

BUCKETS = 10_000
CHARS_AT_ONCE = 1_000_000
GROUP = 1_000_000  # rows whose median one task takes at a time
FEW = 10_000  # remaining rows that are sorted at last


def _buckets(texts: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and where each text's words start; one more entry than texts."""
    words = words_of(texts, LETTERS_AND_DIGITS)
    return np.array([zlib.crc32(word) % buckets for word in words.distinct], np.int64)[words.picks], words.bounds


def word_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket. Every task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, limit=CHARS_AT_ONCE):
            total += np.bincount(_buckets(part["text"].to_pylist(), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "words"])

    sums = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "bucket long, words long").groupBy(
        "bucket").agg(F.sum("words").alias("words")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["words"].to_numpy()
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in all documents."""
    s, t, size = counts.astype(float), target.astype(float), len(counts)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + size) / ((s + 1) * (t.sum() + size)))).astype(np.int64)


def weighted_texts(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight``, their mean gain rounded down (0 without words)."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=CHARS_AT_ONCE):
            bucket, bounds = _buckets(part["text"].to_pylist(), len(gains))
            total, size = np.diff(np.concatenate(([0], np.cumsum(gains[bucket])))[bounds]), np.diff(bounds)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(size, pa.int64()), pa.array(
                total // np.maximum(size, 1), pa.int64())], ["doc_id", "n_features", "weight"])

    return id_and_text(docs).mapInArrow(weigh, "doc_id long, n_features long, weight long")


def _noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def weighted_median(medians: list[tuple], sizes: list[int]) -> tuple:
    """The first of the ordered medians up to which half of all rows are counted."""
    order = sorted(range(len(medians)), key=medians.__getitem__)
    reached = np.cumsum([sizes[k] for k in order])
    return medians[order[int(np.searchsorted(reached, reached[-1] / 2))]]


def cutoff(keys: DataFrame, place: int) -> tuple[int, int]:
    """The ``place``-th smallest row (from 1) of two whole-number columns ``a``, ``b``, compared in this order.

    One median for each ``GROUP`` rows of a task and round reaches the driver. The
    last ``FEW`` rows are sorted.
    """
    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP:
                yield median(held)
                held = []
        if sum(b.num_rows for b in held):
            yield median(held)

    def median(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([batch[name].to_numpy() for batch in held]) for name in ("a", "b"))
        middle = np.lexsort((b, a))[(len(a) - 1) // 2]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (a[middle], b[middle], len(a))], ["a", "b", "n"])

    def below(pivot: tuple[int, int], itself: bool) -> Column:
        a, b = F.col("a"), F.col("b")
        return (a < pivot[0]) | (a == pivot[0]) & (b <= pivot[1] if itself else b < pivot[1])

    remaining, rows = keys, keys.count()
    while rows > FEW:
        found = remaining.mapInArrow(medians, "a long, b long, n long").collect()
        pivot = weighted_median([(row.a, row.b) for row in found], [row.n for row in found])
        before, upto = remaining.agg(F.count_if(below(pivot, False)), F.count_if(below(pivot, True))).first()
        if before < place <= upto:
            return pivot
        if place <= before:
            remaining, rows = remaining.where(below(pivot, False)), before
        else:
            remaining, rows, place = remaining.where(~below(pivot, True)), rows - upto, place - upto
    return tuple(remaining.orderBy("a", "b").offset(place - 1).first())


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
              buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words`` words so that they resemble ``target``.

    Words consist of letters, digits and characters beyond ASCII; A-Z count as
    a-z. Returns every document: ``doc_id``, ``n_features`` (its words),
    ``weight``, ``score`` (weight and noise) and ``rank`` from 1 for those
    drawn, by falling score, ties to the smaller id; null for the others. A null
    text has no words, a null id counts as the smallest. Rows with the same id
    get the same noise; if they tie at the last place, any of them are drawn,
    never more than the share. An empty target draws at random by the rarity of
    words. Only ``doc_id`` and ``text`` are read.
    """
    gains = bucket_gains(word_counts(docs, buckets), word_counts(target, buckets))
    scored = stored(weighted_texts(docs, gains).withColumn("score", F.col("weight") + _noise(seed)), "scores")
    order = [(-F.col("score")).alias("a"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("b")]
    usable = scored.where(F.col("n_features") >= least_words)
    places = math.floor(percent * usable.count() / 100)
    none = F.lit(None).cast("long").alias("rank")
    if not places:
        return scored.select("*", none)
    a, b = cutoff(usable.select(*order), places)
    key = F.col("score"), F.coalesce("doc_id", F.lit(-(1 << 63)))
    wins = (F.col("n_features") >= least_words) & ((key[0] > -a) | (key[0] == -a) & (key[1] <= b))
    ensure_checkpoint_dir(docs.sparkSession)
    winners = add_surrogate_key(scored.where(wins).orderBy(F.desc("score"), F.asc_nulls_first("doc_id")), "rank")
    return scored.where(~wins).select("*", none).unionByName(
        winners.withColumn("rank", F.when(F.col("rank") <= places, F.col("rank"))))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the texts of the ``benchmark`` table."""
    return draw_like(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
