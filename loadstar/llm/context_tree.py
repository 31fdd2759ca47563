"""Code length of texts under a context-tree weighting model of their bytes.

A text is read as its words in lower case, each closed by a blank, and an end
mark. Every byte is predicted from the bytes before it, across the ends of words,
so the order of words counts. A byte is eight binary decisions, highest bit first.
For each decision, every context of zero to ``DEPTH`` bytes has a Krichevsky-Trofimov
estimate from all its occurrences in the training texts, and the estimates of all
lengths are mixed by how well each explained those texts.

The tree is as large as the corpus makes it. Each part of the corpus is reduced to
its distinct words and cells (a byte in its full context), packed in buckets. The
task of a bucket adds up the counts of all parts and weighs the subtrees below its
pairs of nearest bytes. The few shorter contexts are mixed at once; with their
result, a second pass over the buckets gives every part the chances of its own cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import read_documents, slices, stored
from loadstar.llm.words import words_of

DEPTH = 5  # bytes; at most 6, so that a cell fits a long
NEAR = 2   # subtrees below contexts of so many bytes are weighed in tasks, the rest of the tree at once
FAR_BITS = 8 * (DEPTH - NEAR + 1)
END = b"\n"  # no word holds a line feed
PART_CHARS = 16_000_000
WORDS_SPELLED_AT_ONCE = 500_000
BUCKETS = 251  # of cells, a prime that spreads pairs of bytes; as many of words, with negative numbers
CELLS_MERGED_AT_ONCE = 4_000_000
COUNTED = "part long, doc_id long, held_out boolean, picks binary, bucket long, entries binary, places binary, n_train binary"
LEARNED = "part long, bucket long, entries binary, places binary, learned binary"
WEIGHED = "near binary, n binary, weighted binary"


def text_cells(words: list[bytes], picks: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The cells of all texts, some texts at a time, and where each text starts and ends in them.

    A cell is a byte and the ``DEPTH`` bytes before it, the nearest one highest
    and the byte itself lowest. Line feeds stand before a text. Cells between an
    end and the next start belong to no text.
    """
    spelling = pa.array([word + b" " for word in words] + [END * (DEPTH + 1), END * 7], pa.large_binary())
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + WORDS_SPELLED_AT_ONCE, "right")) - 1)
        ends = bounds[first + 1:last + 1] - bounds[first]
        order = np.concatenate(([len(words) + 1], np.insert(picks[bounds[first]:bounds[last]], ends, len(words))))
        spelled = spelling.take(pa.array(order))
        stops = np.frombuffer(spelled.buffers()[1], np.int64)[:len(order) + 1][ends + np.arange(len(ends)) + 2] - 7
        windows = np.ndarray(int(stops[-1]), "<u8", spelled.buffers()[2], strides=(1,), offset=0)
        # Read as a number, a window has its last byte highest.
        before = windows << np.uint64(8) >> np.uint64(64 - 8 * DEPTH)
        cells = (before << np.uint64(8) | windows >> np.uint64(56)).astype(np.int64)
        yield cells, np.stack([np.concatenate(([0], stops[:-1])), stops - DEPTH], axis=1)
        first = last


def cell_counts(words: list[bytes], picks: np.ndarray, bounds: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of all texts in ascending order and how often each occurs in the ``train`` texts."""
    found, first = [], 0
    for cells, spans in text_cells(words, picks, bounds):
        inside = np.zeros((len(spans), 2), np.int64)
        inside[:, 0] = 1 + train[first:first + len(spans)]
        kind = np.repeat(inside.ravel(), np.diff(np.append(spans.ravel(), len(cells))))
        found.append(np.unique((cells << 1 | kind >> 1)[kind > 0], return_counts=True))
        first += len(spans)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    both, times = (np.concatenate(x) for x in zip(*found, strict=True))
    cells, place = np.unique(both >> 1, return_inverse=True)
    return cells, np.bincount(place, times * (both & 1), len(cells)).astype(np.int64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, seven steps further up."""
    y = x + 7
    rising = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - rising


def shortened(cells: np.ndarray, n: np.ndarray, steps: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The cells with full contexts and with up to ``steps`` bytes less, longest first: the
    distinct ones in ascending order, their counts, and the place there of each cell one byte longer."""
    levels = [(cells, n, np.arange(len(cells)))]
    for _ in range(steps):  # without the furthest byte
        cells, place = np.unique(cells >> 16 << 8 | cells & 255, return_inverse=True)
        n = np.bincount(place, n, len(cells))
        levels.append((cells, n, place))
    return levels


def mixed(levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]], bit: int,
          weighted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mixes the Krichevsky-Trofimov estimates of one binary decision over contexts of all lengths.

    Decision ``bit`` (0 is a byte's highest bit) is taken knowing the bits above it, so
    a node is a context with those bits. The chance that a cell's byte has its bit is the
    first result plus the second times its chance in contexts longer than those of
    ``levels``, whose log probability of the training texts is ``weighted`` (one entry a
    cell); without it there are none. The third result is that log probability for the
    shortest contexts, one entry a cell of the last level.
    """
    place, node, seen = np.arange(len(levels[0][0])), None, None
    for step, (cells, n, shorter) in enumerate(levels):
        longer = None if node is None else shorter[first]
        starts = np.diff(cells >> 8 - bit, prepend=-1) != 0
        first, node = np.flatnonzero(starts), np.cumsum(starts) - 1
        one = cells >> 7 - bit & 1
        size, ones = np.add.reduceat(n, first), np.add.reduceat(n * one, first)
        place = shorter[place]
        own = ((np.where(one, ones[node], (size - ones)[node]) + 0.5) / (size[node] + 1))[place]
        block = _log_gamma(ones + 0.5) + _log_gamma(size - ones + 0.5) - _log_gamma(size + 1.0) - np.log(np.pi)
        if step:
            weighted = np.logaddexp(block, np.bincount(node[longer], weighted, len(first))) - np.log(2)
            trust = np.exp(block - np.log(2) - weighted)[node][place]
            # A longer context without counts says nothing; the shorter one stands in.
            chance = np.where(seen, trust * own + (1 - trust) * chance, own)
            rest = np.where(seen, (1 - trust) * rest, 0)
        elif weighted is None:
            weighted, chance, rest = block, own, np.zeros(len(cells))
        else:
            weighted, chance, rest = weighted[first], np.zeros(len(cells)), np.ones(len(cells))
        seen = (size > 0)[node][place]
    return chance, rest, weighted[node]


def packed(numbers: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones and so on, compressed, after their size."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: str = "<i8") -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _words(entries: bytes) -> list[bytes]:
    return unpacked(entries, "u1").tobytes().split(b" ")[:-1]


def _cells(entries: bytes) -> np.ndarray:
    return np.cumsum(unpacked(entries))


def _dealt(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket in use and the places of its entries, in order."""
    order = np.argsort(bucket, kind="stable")
    used, first = np.unique(bucket[order], return_index=True)
    yield from zip(used.tolist(), np.split(order, first[1:]) if len(used) else [], strict=True)


def _counted(docs: DataFrame, held_out: Column) -> DataFrame:
    """Every text as word numbers, and the words and cells of each part of the corpus with
    their counts in rows that are not ``held_out``; stored in the shared work folder."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for rows in slices(batches, limit=PART_CHARS):
            words = words_of(rows["text"].to_pylist())
            train = ~np.array(rows["held_out"].to_pylist(), bool)
            yield _batch(COUNTED, part=[part] * rows.num_rows, doc_id=rows["doc_id"], held_out=rows["held_out"], picks=[
                packed(words.picks[a:b].astype("<u4")) for a, b in zip(words.bounds, words.bounds[1:], strict=False)])
            n_train = np.bincount(words.picks, np.repeat(train, np.diff(words.bounds)), len(words.distinct)).astype(np.int64)
            hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in words.distinct], np.uint64)
            for bucket, places in _dealt(-1 - (hashes % np.uint64(BUCKETS)).astype(np.int64)):
                spelled = b"".join(words.distinct[k] + b" " for k in places.tolist())
                yield _batch(COUNTED, part=[part], bucket=[bucket], entries=[packed(np.frombuffer(spelled, np.uint8))],
                             places=[packed(places)], n_train=[packed(n_train[places])])
            cells, n_train = cell_counts(*words, train)
            for bucket, places in _dealt((cells >> FAR_BITS) % BUCKETS):
                yield _batch(COUNTED, part=[part], bucket=[bucket], entries=[packed(np.diff(cells[places], prepend=0))],
                             n_train=[packed(n_train[places])])
            part += 1

    return stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(held_out, F.lit(False)).alias(
        "held_out")).mapInArrow(count, COUNTED), "word-numbers")


def _added_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of all rows, ascending, and their counts."""
    cells, n, waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), []
    for row in range(table.num_rows):
        waiting.append((_cells(table["entries"][row].as_py()), unpacked(table["n_train"][row].as_py())))
        if row == table.num_rows - 1 or sum(len(x) for x, _ in waiting) > CELLS_MERGED_AT_ONCE:
            cells, place = np.unique(np.concatenate([cells, *(x for x, _ in waiting)]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n, *(x for _, x in waiting)]), len(cells)).astype(np.int64)
            waiting = []
    return cells, n


def _weigh(table: pa.Table) -> pa.Table:
    """Sums a bucket of cells up: the nearest bytes with the byte itself, their counts, and for
    each of the eight decisions the log probability of the training texts from there on."""
    levels = shortened(*_added_up(table), DEPTH - NEAR)
    near, n, _ = levels[-1]
    weighted = np.concatenate([mixed(levels, bit)[2] for bit in range(8)])
    return pa.Table.from_batches([_batch(WEIGHED, near=[packed(near)], n=[packed(n.astype(np.int64))], weighted=[packed(weighted)])])


def _learn(table: pa.Table, near: np.ndarray, base: np.ndarray, rest: np.ndarray) -> pa.Table:
    """For the entries of each part, the training count of words or the log10 chance of cells,
    given the part that the shortest contexts have in it. A row without a part sums a
    bucket of words up: all their occurrences and the distinct ones."""
    bucket, summary = table["bucket"][0].as_py(), []
    if bucket < 0:
        lists = [_words(x.as_py()) for x in table["entries"]]
        place = pa.array([word for words in lists for word in words], pa.large_binary()).dictionary_encode().indices.to_numpy()
        n = np.bincount(place, np.concatenate([unpacked(x.as_py()) for x in table["n_train"]])).astype(np.int64)
        learned = [packed(x) for x in np.split(n[place], np.cumsum([len(x) for x in lists])[:-1])]
        summary = [_batch(LEARNED, bucket=[bucket], learned=[packed(np.array([n.sum(), np.count_nonzero(n)]))])]
    else:
        cells, n = _added_up(table)
        levels, place = shortened(cells, n, DEPTH - NEAR), np.searchsorted(near, _near(cells))
        chance = sum(np.log10(base[bit][place] + rest[bit][place] * mixed(levels, bit)[0]) for bit in range(8)).astype("<f4")
        learned = [packed(chance[np.searchsorted(cells, _cells(x.as_py()))]) for x in table["entries"]]
    return pa.Table.from_batches([*summary, *(
        _batch(LEARNED, part=[part], bucket=[bucket], entries=[entries], places=[places], learned=[values]) for part, entries, places, values in zip(
            *(table[name].to_pylist() for name in ("part", "entries", "places")), learned, strict=True))])


def _near(cells: np.ndarray) -> np.ndarray:
    """The cells without the bytes further away than ``NEAR``."""
    return cells >> FAR_BITS << 8 | cells & 255


def _top(buckets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Near cells and, for each of the eight decisions, the shortest contexts' part in
    their chance and the share left to longer ones."""
    none = np.zeros(0, np.int64)
    near, n = (np.concatenate([none, *(unpacked(x.as_py()) for x in buckets[name])]) for name in ("near", "n"))
    weighted = np.concatenate([np.zeros((8, 0)), *(unpacked(x.as_py(), "<f8").reshape(8, -1) for x in buckets["weighted"])], axis=1)
    order = np.argsort(near)
    levels = shortened(near[order], n[order], NEAR)
    base, rest = np.zeros((2, 8, len(near)))
    for bit in range(8):
        base[bit], rest[bit], _ = mixed(levels, bit, weighted[bit][order])
    return near[order], base, rest


def _batch(schema: str, **given: object) -> pa.RecordBatch:
    """Rows of ``schema``; columns not given are null."""
    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    size = len(next(iter(given.values())))
    return pa.RecordBatch.from_arrays([
        (given[name].cast(kinds[kind]) if isinstance(given[name], pa.Array) else pa.array(given[name], kinds[kind]))
        if name in given else pa.nulls(size, kinds[kind]) for name, kind in fields], [name for name, _ in fields])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """log10 probability of every row's whole text under models learned from the rows not ``held_out``.

    Returns ``doc_id``, ``held_out``; ``n_tokens``, the words and one end;
    ``n_known``, those seen in training; ``train_tokens``; ``base_score``, by
    word counts with add-one smoothing; ``score``, by the context-tree model;
    and ``bits_per_byte``, its code length. A null or empty text is its end
    alone. One row per input row, repeated or null ids included.
    """
    rows = _counted(docs, held_out)
    ends = rows.where("picks is not null and not held_out").count()
    entries = rows.where("entries is not null").select("part", "bucket", "entries", "places", "n_train")
    top = docs.sparkSession.sparkContext.broadcast(_top(
        entries.where("bucket >= 0").select("bucket", "entries", "n_train").groupBy("bucket").applyInArrow(_weigh, WEIGHED).toArrow()))
    learned = stored(entries.groupBy("bucket").applyInArrow(lambda table: _learn(table, *top.value), LEARNED), "chances")
    of_buckets = [unpacked(x.as_py()) for x in learned.where("part is null").select("learned").toArrow()["learned"]]
    total, distinct = (int(x) for x in np.sum([[ends, ends > 0], *of_buckets], axis=0))

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        known = known.to_pylist()
        of_words, of_cells = ([row for row in known if (row["bucket"] < 0) == words] for words in (True, False))
        none = np.zeros(0, np.int64)
        order = np.argsort(np.concatenate([none, *(unpacked(row["places"]) for row in of_words)]))
        words = [word for row in of_words for word in _words(row["entries"])]
        words = [words[k] for k in order.tolist()]
        seen = np.concatenate([none, *(unpacked(row["learned"]) for row in of_words)])[order]
        cells = np.concatenate([_cells(row["entries"]) for row in of_cells])
        chances = np.concatenate([unpacked(row["learned"], "<f4") for row in of_cells]).astype(float)
        picks = [unpacked(x, "<u4").astype(np.int64) for x in texts["picks"].to_pylist()]
        bounds = np.cumsum([0] + [len(x) for x in picks])
        each = np.stack([np.log10((seen + 1) / (total + distinct + 1)), seen > 0], axis=1)
        end = np.array([np.log10((ends + 1) / (total + distinct + 1)), ends > 0])
        result = np.array([each[x].sum(axis=0) + end for x in picks]).reshape(-1, 2)
        scores, sizes = [np.zeros(0)], [np.zeros(0)]
        cells = pa.array(cells)
        for found, spans in text_cells(words, np.concatenate([none, *picks]), bounds):
            inside = np.append(chances, 0)[pc.fill_null(pc.index_in(pa.array(found), cells), len(chances)).to_numpy()]
            scores.append(np.add.reduceat(np.append(inside, 0), spans.ravel())[::2])
            sizes.append(spans[:, 1] - spans[:, 0])
        scores = np.concatenate(scores)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": texts["held_out"], "n_tokens": pa.array([len(x) + 1 for x in picks], pa.int64()),
            "n_known": result[:, 1].astype(np.int64), "train_tokens": pa.array([total] * len(picks), pa.int64()),
            "base_score": result[:, 0], "score": scores, "bits_per_byte": -scores * np.log2(10) / np.concatenate(sizes)})

    texts = rows.where("picks is not null").select(
        F.col("part").alias("of_part"), "doc_id", "held_out", "picks")
    return texts.groupBy("of_part").cogroup(learned.where("part is not null").groupBy("part")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, bits_per_byte double")


def document_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document. A seventh of them, by checksum of the id, is
    held out from training and shows how well the model predicts new text."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_documents(spark, data_dir), held_out)
