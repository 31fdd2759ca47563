"""A training mixture that takes a given number of words from each source.

Every source first gives all its documents as often as its budget allows. What is
left of the budget is filled from a count of documents by exact length: first the
same share of all lengths, then the rest by dynamic programming over the sums that
the remaining documents can reach (a bounded knapsack), so that the budget is met to
the word wherever lengths allow it. Which documents of a length are taken again is
decided by a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.batches import read_documents, stored
from loadstar.operators.analytics import join_null_safe

ROOM = 4096   # words of each budget that are left to the exact fit
SLOTS = 4096  # parts of a group of equally long documents, so that none has to be ranked as a whole


def shared_budget(sizes: np.ndarray, weights: np.ndarray, budget: float, most_times: int) -> np.ndarray:
    """``budget`` shared by weight; no share is above ``most_times`` its size, and what is
    cut off goes to the others by weight."""
    limits, shares = most_times * sizes.astype(float), np.zeros(len(sizes))
    full = np.zeros(len(sizes), bool)
    while not full.all():
        shares = np.where(full, limits, weights * (max(budget - limits[full].sum(), 0) / weights[~full].sum()))
        above = ~full & (shares > limits)
        if not above.any():
            break
        full |= above
    return np.where(full, limits, shares)


def exact_fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum up as close to ``budget`` as can be.

    Lengths are distinct and above 0, and at most ``counts`` documents of each are taken.
    """
    taken = np.zeros(len(lengths), np.int64)
    reach = min(int((lengths * counts).sum()), budget + ROOM)
    # Taking 1, 2, 4, ... documents at once reaches every number of them.
    last = np.full(reach + 1, -1, np.int32)  # what was added last to reach a sum
    reached = np.zeros(reach + 1, bool)
    reached[0] = True
    added: list[tuple[int, int]] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        left, size, many = int(counts[k]), int(lengths[k]), 1
        while left and not (budget <= reach and reached[budget]):
            many = min(many, left)
            step = many * size
            if step > reach:
                break
            new = reached[:reach + 1 - step] & ~reached[step:]
            last[step:][new] = len(added)
            reached[step:] |= new
            added.append((k, many))
            left, many = left - many, 2 * many
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(abs(sums - budget))])
    while at:
        k, many = added[last[at]]
        taken[k] += many
        at -= many * int(lengths[k])
    return taken


def taken_by_length(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take for ``budget`` words in all, spread over all lengths."""
    taken = np.zeros(len(lengths), np.int64)
    words = int((lengths * counts).sum())
    if budget >= words:
        return np.where(lengths > 0, counts, 0)
    share, wanted, held = max(budget - ROOM, 0) / words, 0.0, 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        if lengths[k]:  # what one length falls short of its share goes to the next shorter ones
            wanted += share * int(lengths[k] * counts[k])
            taken[k] = min(int(counts[k]), max(0, int((wanted - held) // lengths[k])))
            held += int(taken[k] * lengths[k])
    some = lengths > 0
    taken[some] += exact_fit(lengths[some], (counts - taken)[some], budget - held)
    return taken


def mix_sources(docs: DataFrame, weights: Sequence[float], percent: int = 100, most_times: int = 2, seed: int = 1) -> DataFrame:
    """Take documents so that each source gives its share of ``percent`` per cent of all words.

    ``weights`` holds for the sources in order of their names (by code point, null
    last) and is repeated as needed. A source gives at most ``most_times`` its
    words; what it cannot give is shared by the others. Returns ``doc_id``,
    ``size`` (words), ``source_size``, ``target`` (words wanted of the source) and
    ``taken`` (words taken: the document's size times the times it is used). A
    null, empty or blank text has size 0 and is never taken. Rows with the same id
    are documents of their own. Only ``doc_id``, ``source`` and ``text`` are read;
    the same rows give the same mixture however they are partitioned.

    One task holds the sources' names and sizes, and one for each source its
    distinct document lengths; no task holds all documents of a source or length.
    """
    draw = F.xxhash64("doc_id", F.lit(seed))
    rows = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long").alias("size")), "sizes").withColumn("draw", draw).withColumn("slot", F.pmod(draw, F.lit(SLOTS)))
    slots = stored(rows.groupBy("source", "size", "slot").agg(F.count("*").alias("n")), "lengths")
    lengths = slots.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sources = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))

    def share(table: pa.Table) -> pa.Table:
        names, sizes = table["source"].to_pylist(), table["source_size"].to_numpy()
        order = sorted(range(len(names)), key=lambda k: (names[k] is None, names[k] or ""))
        each = np.empty(len(names))
        each[order] = np.resize(np.asarray(weights, float), len(names))
        return table.append_column("target", pa.array(shared_budget(sizes, each, percent * int(sizes.sum()) / 100, most_times)))

    def fit(table: pa.Table) -> pa.Table:
        sizes, counts = table["size"].to_numpy(), table["n"].to_numpy()
        words, target = table["source_size"][0].as_py(), table["target"][0].as_py()
        times = min(int(target // words), most_times) if words else 0
        again = taken_by_length(sizes, counts, round(target - times * words)) if times < most_times else np.zeros(len(sizes), np.int64)
        return table.select(["source", "size", "source_size", "target"]).append_column(
            "times", pa.array([times] * len(sizes), pa.int64())).append_column("again", pa.array(again, pa.int64()))

    targets = sources.groupBy().applyInArrow(share, "source string, source_size long, target double")
    plan = join_null_safe(lengths, targets, ["source"]).groupBy("source").applyInArrow(
        fit, "source string, size long, source_size long, target double, times long, again long")
    # Slots are used up in order: whole ones, then part of one.
    earlier = Window.partitionBy("source", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quota = join_null_safe(slots, plan, ["source", "size"]).withColumn(
        "quota", F.col("again") - F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    drawn = join_null_safe(rows, quota, ["source", "size", "slot"])
    place = F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("draw", "doc_id"))
    more = F.when(F.col("quota") <= 0, 0).when(F.col("quota") >= F.col("n"), 1).otherwise((place <= F.col("quota")).cast("int"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * (F.col("times") + more)).alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mixture one and a half times as large as all documents; sources weigh 3, 1, 2, repeating."""
    return mix_sources(read_documents(spark, data_dir), (3, 1, 2), percent=150)
