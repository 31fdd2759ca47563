"""Near-duplicate documents from bottom-k sketches.

One hash function maps each word shingle to a number, and a document's sketch is
its smallest numbers. Inverted lists of retained values bring similar documents
together, the sketch of the union of two documents estimates their similarity,
and full shingle sets confirm it:

1. Documents with equal shingle sets form a class; one of them stands for it.
2. Each three neighbouring values of a sketch are a key (fewer for thresholds
   below 80 per cent). Two sets that reach the
   threshold share such a run with near certainty (a miss is rarer than one in a
   million at a similarity of 0.85), while sets that only share a common passage
   seldom do.
3. In each key's list, every document is compared by sketch with one leader, never
   with all others. Loosely similar documents form families. The leader is first the
   same document in as many lists as possible, so a large group of copies meets one or two of them.
   Lists that still hold several families then draw leaders of their own, and second
   ones among those that also share the smallest value outside the run.
4. Within each family the full sets are compared, and connected documents form
   the groups. Large families are dealt out in blocks, every two of which meet in
   a task of their own, so no link inside a family is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, narrowed, read_documents, slices, stored
from loadstar.llm.words import words_of

CHARS_SKETCHED_AT_ONCE = 1_000_000
SKETCH_SIZE = 32
SHORT = 8  # sets of fewer shingles also have shorter runs as keys: one missing value can break all longer ones
LEAST_PERCENT = 30  # below it, similar documents may share no value of their sketches
BLOCK = 256  # documents


def _mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of splitmix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``words`` words; a
    shorter text is one shingle, an empty one has none."""
    cut = words_of(texts)
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in cut.distinct], np.uint64)[cut.picks]
    rows = len(hashes) - words + 1
    shingles = np.zeros(max(rows, 0), np.uint64)
    for k in range(words if rows > 0 else 0):
        shingles = _mix(shingles + hashes[k:k + rows] + np.uint64(k + 1))
    sets = []
    for start, end in zip(cut.bounds.tolist(), cut.bounds[1:].tolist(), strict=False):
        if end - start >= words:
            sets.append(np.unique(shingles[start:end - words + 1]))
        else:
            whole = np.uint64(xxhash.xxh3_64_intdigest(hashes[start:end].tobytes(), seed=end - start))
            sets.append(np.array([whole] if end > start else [], np.uint64))
    return sets


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=CHARS_SKETCHED_AT_ONCE):
            sets = shingle_sets(part["text"].to_pylist(), words)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                pa.array([s[:SKETCH_SIZE].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_digest", "sketch"])

    return id_and_text(docs).mapInArrow(sketch, "doc_id long, n_shingles long, set_digest binary, sketch array<long>")


def connected(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links (``a``, ``b``).

    Each round ties every node's neighbours to the smallest one seen, once for
    larger neighbours and once for smaller ones, until nothing changes. Returns
    ``node`` and ``component``, its smallest node.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m != a")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(low).where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")


def run_length(percent: int) -> int:
    """How many neighbouring values form a key: the more alike documents must be, the longer the runs they share."""
    return 3 if percent >= 80 else 2 if percent >= 65 else 1


def family_similarity(percent: int) -> float:
    """Least estimated similarity of documents in one family. It lies far below the
    threshold (four standard errors of the estimate at least), as two documents may be
    linked to each other and less to their leader."""
    share = percent / 100
    return min(0.5, share - 4 * (share * (1 - share) / SKETCH_SIZE) ** 0.5)


def _alike(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (``doc_id``, ``leader``) whose sketches suggest the similarity of a family, as links."""
    pairs = pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct()
    a = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("of_a"))
    b = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("of_b"))
    union = F.slice(F.array_sort(F.array_union("of_a", "of_b")), 1, F.least(
        F.lit(SKETCH_SIZE), F.greatest(F.size("of_a"), F.size("of_b"))))
    shared = F.size(F.array_intersect(union, F.array_intersect("of_a", "of_b")))
    return pairs.join(a, "a").join(b, "b").where(shared >= family_similarity(percent) * F.size(union)).select("a", "b")


def _families(sketches: DataFrame, percent: int) -> DataFrame:
    """Documents (``doc_id``, ``sketch``) that may have partners: ``node`` and ``component``."""
    run = run_length(percent)

    def runs(length: int, crowded: bool) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("sketch") - length, F.lit(0)))

        def keys(k: Column) -> Column:
            key = F.xxhash64(*(F.get(F.col("sketch"), k + i) for i in range(length)))
            # The smallest value outside the run parts a crowd that shares only a passage.
            return F.array(key, F.xxhash64(key, F.get(F.col("sketch"), F.when(k == 0, length).otherwise(0)))) if crowded else F.array(key)

        return F.flatten(F.transform(starts, keys))

    def postings(docs: DataFrame, crowded: bool) -> DataFrame:
        keys = F.when(F.size("sketch") < SHORT, F.array_union(runs(run, crowded), runs(max(run - 1, 1), crowded))).otherwise(
            runs(run, crowded))
        return docs.select("doc_id", *(c for c in docs.columns if c == "family"), F.explode(keys).alias("key"))

    lists = postings(sketches, False)
    leaders = lists.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id"), "doc_id")).alias("first"), F.count("*").alias("n"))
    pairs = lists.join(leaders.where("n > 1").select("key", F.col("first.doc_id").alias("leader")), "key").where("doc_id != leader")
    links = stored(_alike(pairs.select("doc_id", "leader"), sketches, percent), "alike")
    first = stored(connected(links), "families")

    known = sketches.join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "sketch", F.coalesce("component", "doc_id").alias("family"))
    lists = postings(known, True)
    # The leader is drawn anew in each list, so one document meets many others.
    leaders = lists.groupBy("key").agg(F.min(F.struct(F.xxhash64("doc_id", "key"), "doc_id", "family")).alias("first"),
                                       F.min("family").alias("one"), F.max("family").alias("other"))
    leaders = leaders.where("one != other").select("key", F.col("first.doc_id").alias("leader"), F.col("first.family").alias("its"))
    pairs = lists.join(leaders, "key").where("family != its").select("doc_id", "leader")
    more = _alike(pairs, sketches, percent)
    return connected(more.union(first.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all sets whose similarity reaches ``percent``, without
    pairs that are connected anyway."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    common = values[counts > 1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(common), 4096):  # so many columns at a time
        columns = common[start:start + 4096]
        has = np.zeros((len(sets), len(columns)), np.float32)
        for row, s in enumerate(sets):
            part = s[np.searchsorted(s, columns[0]):np.searchsorted(s, columns[-1], "right")]
            place = np.searchsorted(columns, part)
            has[row, place[columns[place] == part]] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = (100 * shared.astype(np.int64) >= percent * union.astype(np.int64)) & (sizes > 0)[:, None]
    found, waiting = [], np.ones(len(sets), bool)
    for root in range(len(sets)):
        todo = [root] if waiting[root] else []
        waiting[root] = False
        while todo:
            one = todo.pop()
            new = np.flatnonzero(linked[one] & waiting)
            waiting[new] = False
            found += [(one, int(k)) for k in new]
            todo += new.tolist()
    return found


def _links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the similar documents of each family."""
    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = families.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "blocks")
    texts = narrowed(id_and_text(docs), members)

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=CHARS_SKETCHED_AT_ONCE):
            sets = shingle_sets(part["text"].to_pylist(), words)
            yield part.select(["doc_id", "component", "blocks"]).append_column(
                "shingles", pa.array([s.tobytes() for s in sets], pa.binary()))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = table["doc_id"].to_pylist()
        found = linked_pairs([np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()], percent)
        return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.int64()),
                         "b": pa.array([ids[b] for _, b in found], pa.int64())})

    sets = texts.join(members, "doc_id").mapInArrow(
        full_sets, "doc_id long, component long, blocks int, shingles binary")
    # Each document goes to all tasks in which its block meets another one.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = sets.withColumn("own", own).withColumn("other", other)
    return dealt.select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        "doc_id", "shingles").groupBy("component", "i", "j").applyInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose sets of word shingles are similar.

    Words end at white space, A-Z count as a-z. Two documents are linked if
    their shared shingles are at least ``percent`` per cent of all their
    shingles. Returns ``doc_id``; ``n_shingles``; ``component_id``, the smallest
    id among all documents reachable over links; and ``kept``, true for that
    document. Null, empty and blank texts have no shingles and stay alone.
    ``doc_id`` must be unique and not null: it names the groups. Other columns
    are not read. ``percent`` must be at least ``LEAST_PERCENT``.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be at least {LEAST_PERCENT}, not {percent}")
    rows = stored(_sketches(docs, words), "sketches")
    classes = rows.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("stands_for"))
    unique = rows.join(classes.select(F.col("stands_for").alias("doc_id")), "doc_id", "left_semi")
    families = stored(_families(unique.select("doc_id", "sketch"), percent), "families")
    whole = families.union(families.select("component", "component")).distinct()
    groups = connected(stored(_links(docs, whole, words, percent), "similar"))
    named = classes.join(groups, classes.stands_for == groups.node, "left").select(
        "set_digest", F.coalesce("component", "stands_for").alias("component_id"))
    return rows.join(named, "set_digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def near_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: three-word shingles, similarity 0.85."""
    return group_near_copies(read_documents(spark, data_dir), words=3, percent=85)
