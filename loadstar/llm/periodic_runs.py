"""Passages of a text that repeat periodically, found through recompression.

Words are letters here. A text is compressed in rounds: first each block of equal
letters becomes one letter, then letters are dealt at random to a left and a right
side and every left one followed by a right one becomes one letter. Equal stretches
of words are compressed alike but for their ends, so the rounds form a run-length
grammar in which the common extension of two places is found by climbing while the
letters agree and descending where they part.

A run of period q that is long enough holds a point of a grid whose spacing grows
with q. A grid point whose word recurs q words later is a candidate, and the
common extensions of both places, to the right and to the left, give the exact run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadstar.llm.batches import id_and_text, slices
from loadstar.llm.words import words_of

CHARS_AT_ONCE = 1_000_000
CANDIDATES_AT_ONCE = 1 << 22
RUNS = "array<struct<start:long,length:long,period:long>>"


class Level(NamedTuple):
    letters: np.ndarray
    parent: np.ndarray  # of each letter, its place on the next level
    first: np.ndarray   # of each place on the next level, its first letter here; one more entry at the end
    blocks: bool        # whether the next level joins blocks of equal letters, or else pairs


def recompressed(letters: np.ndarray, least: int) -> list[Level]:
    """The levels of the grammar, from the letters given to one of about ``least`` letters."""
    levels: list[Level] = []
    names = int(letters.max(initial=0)) + 1

    def join(joined: np.ndarray, keys: np.ndarray, starts: np.ndarray, blocks: bool) -> None:
        """Replace what starts at each of ``joined``, told apart by ``keys``, by a new letter."""
        nonlocal letters, names
        distinct, new = np.unique(keys, return_inverse=True)
        first = np.flatnonzero(starts)
        levels.append(Level(letters, (np.cumsum(starts) - 1).astype(np.int32), np.append(first, len(letters)).astype(np.int32), blocks))
        letters = letters.copy()
        letters[joined] = names + new
        letters = letters[first]
        names += len(distinct)

    turn = 1
    while len(letters) > max(least, 1):
        starts = np.concatenate(([True], letters[1:] != letters[:-1]))
        if not starts.all():
            first = np.flatnonzero(starts)
            size = np.diff(np.append(first, len(letters)))
            many = size > 1
            join(first[many], letters[first[many]] << 32 | size[many], starts, True)
        # The top bit of a product with an odd number deals the letters to two sides, anew in each round.
        odd = np.uint64(0x9E3779B97F4A7C15 * turn % 2 ** 64)
        turn += 2
        left = letters.astype(np.uint64) * odd >> np.uint64(63) == 1
        pairs = np.flatnonzero(left[:-1] & ~left[1:])
        if len(pairs):
            starts = np.ones(len(letters), bool)
            starts[pairs + 1] = False
            join(pairs, letters[pairs] << 32 | letters[pairs + 1], starts, False)
    levels.append(Level(letters, np.empty(0, np.int32), np.empty(0, np.int32), False))
    return levels


def parting(levels: list[Level], x: np.ndarray, y: np.ndarray, way: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where the letters from each ``x`` and ``y`` on first differ, to the right (``way`` 1) or left (-1)."""
    letters, parent, first, blocks = levels[depth]
    x, y = x.copy(), y.copy()

    def agreeing(rows: np.ndarray) -> np.ndarray:
        return rows[letters[x[rows]] == letters[y[rows]]]

    rows = agreeing(np.arange(len(x)))
    if depth == len(levels) - 1:
        while len(rows):
            x[rows] += way
            y[rows] += way
            rows = agreeing(rows)
        return x, y

    near, far = (first[:-1], first[1:] - 1)[::way]

    def advance(rows: np.ndarray) -> None:
        """Past the letters that agree for sure: one, or the shorter rest of two blocks."""
        a, b = x[rows], y[rows]
        step = np.minimum(abs(far[parent[a]] - a), abs(far[parent[b]] - b)) + 1 if blocks else 1
        x[rows], y[rows] = a + way * step, b + way * step

    # After one step from inside a parent, both places begin one or differ.
    inside = (near[parent[x[rows]]] != x[rows]) | (near[parent[y[rows]]] != y[rows])
    advance(rows[inside])
    rows = agreeing(rows)
    if len(rows):
        above = parting(levels, parent[x[rows]], parent[y[rows]], way, depth + 1)
        x[rows], y[rows] = near[above[0]], near[above[1]]
        # The parents differ, so one more step tells where.
        advance(agreeing(rows))
    return x, y


def candidates(letters: np.ndarray, longest: int, least_words: int, least_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and periods at which a word recurs; every run in a text of up to ``longest`` words has one."""
    low = 1
    while low * least_repeats <= longest:
        periods = np.arange(low, 2 * low)
        spacing = int(np.maximum(least_words - periods, (least_repeats - 1) * periods).min())
        padded = np.append(letters, np.full(2 * low, -1))
        windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * low)[:len(letters):spacing]
        rows = max(1, CANDIDATES_AT_ONCE // low)
        for k in range(0, len(windows), rows):
            point, period = np.nonzero(windows[k:k + rows, low:] == windows[k:k + rows, :1])
            yield (point + k) * spacing, period + low
        low *= 2


def runs_of(letters: np.ndarray, texts: int, longest: int, least_words: int, least_repeats: int) -> np.ndarray:
    """Start, end and smallest period of every run, by start, then period. Each text stands
    between letters that occur nowhere else, so no run leaves it."""
    levels = recompressed(letters, 4 * texts + 16)
    found = [np.empty((0, 3), np.int64)]
    for point, period in candidates(letters, longest, least_words, least_repeats):
        end = parting(levels, point, point + period, 1)[0] + period
        start = parting(levels, point, point + period, -1)[0] + 1
        long = end - start >= np.maximum(least_words, least_repeats * period)
        found.append(np.unique(np.stack([start, end, period], axis=1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also has the multiples of its period; the smallest comes first.
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """Periodic runs of every row's whole text, and the text with each run cut to one period.

    Words end at white space and are compared exactly. A run is a stretch of at
    least ``least_words`` words and ``least_repeats`` times its smallest period in
    which words one period apart are the same, and which no neighbouring word
    extends. Returns ``doc_id``; ``runs``: start (the number of its first word, from 0), length and
    period in words, ordered by start, then period; and ``collapsed``: the words
    that no run holds behind its first period, joined by blanks. A null, empty or
    blank text has no runs and collapses to an empty text. One row per input
    row, repeated or null ids included; other columns are not read.
    ``least_repeats`` must be at least 2.
    """
    if least_repeats < 2:
        raise ValueError(f"least_repeats must be at least 2, not {least_repeats}")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=CHARS_AT_ONCE):
            words = words_of(part["text"].to_pylist(), lower=False)
            sizes = np.diff(words.bounds)
            # A letter of its own before each text and behind the last one.
            marks = len(words.distinct) + np.arange(len(sizes) + 1)
            letters = np.insert(words.picks, words.bounds, marks)
            places = words.bounds + np.arange(len(words.bounds)) + 1  # of each text's first word
            runs = runs_of(letters, len(sizes), int(sizes.max(initial=0)), least_words, least_repeats)
            text = np.searchsorted(places, runs[:, 0], "right") - 1
            depth = np.zeros(len(letters) + 1, np.int64)
            np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
            np.add.at(depth, runs[:, 1], -1)
            kept = np.cumsum(depth)[:-1] == 0
            kept[places - 1] = False
            spelled = pa.array([word + b" " for word in words.distinct], pa.large_binary()).take(pa.array(letters[kept]))
            offsets = np.frombuffer(spelled.buffers()[1], np.int64)[:len(spelled) + 1] if len(spelled) else np.zeros(1, np.int64)
            data = memoryview(spelled.buffers()[2] or b"")
            ends = offsets[np.cumsum(kept)[places - 1]].tolist()
            collapsed = [str(data[a:max(a, b - 1)], "utf-8") for a, b in zip(ends, ends[1:], strict=False)]
            columns = runs[:, 0] - places[text], runs[:, 1] - runs[:, 0], runs[:, 2]
            structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32()), structs)
            yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    return id_and_text(docs).mapInArrow(search, f"doc_id long, runs {RUNS}, collapsed string")
