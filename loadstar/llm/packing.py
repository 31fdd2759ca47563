"""Packing of token sequences into training windows by the sum-of-squares rule.

Each document goes, as it comes, to the fill level that keeps the sum of
squared counts of partly filled windows smallest. Only the counts per level and
the open windows' ids are kept. Documents longer than a window first fill whole
windows. When a task's documents are through, the windows still open are topped
up from the emptiest of them, and what is left is written as sequences whose
lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, read_documents, slices
from loadstar.llm.tokens import PIECES_KEPT, library_encoder, read_tokenizer

PACKED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
SEQUENCES_PER_TASK = 1 << 40
# Open windows take memory too, so the encoder gets less than usual.
CHARS_ENCODED_AT_ONCE = 1_000_000


class Packer:
    """Places pieces of documents; finished pieces are handed out by ``take``."""

    def __init__(self, window: int, first_sequence: int = 0):
        self.window, self.next_sequence = window, first_sequence
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window)]  # windows by fill level, each a list of pieces
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while len(ids) - start >= self.window:
            self._close([(doc_id, start, ids[start:start + self.window], len(ids))])
            start += self.window
        if start < len(ids):
            self._place((doc_id, start, ids[start:], len(ids)))

    def _place(self, piece: tuple) -> None:
        size, window = len(piece[2]), self.window
        # The change of the sum when a window moves from fill h to h + size; a
        # new window leaves no level, and a full window counts nowhere.
        change = 2 * self.counts[size:] - 2 * self.counts[:window + 1 - size] + 2
        change[-1] = 1 - 2 * self.counts[window - size]
        change[0] = 1 + 2 * self.counts[size]
        change[1:][self.counts[1:window + 1 - size] == 0] = np.iinfo(np.int64).max
        # Among equal changes the fullest window is taken.
        level = len(change) - 1 - int(change[::-1].argmin())
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        if level + size == window:
            self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.done.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, self.next_sequence, offset))
            offset += len(ids)
        self.next_sequence += 1

    def finish(self) -> None:
        """Close the open windows: the emptiest ones' pieces, cut where needed, fill the fullest."""
        left = [pieces for level in self.open for pieces in level]
        self.open = [[] for _ in range(self.window)]
        self.counts[:] = 0
        spare: list[tuple] = []
        low = 0
        while low < len(left):
            pieces = left.pop()
            room = self.window - sum(len(p[2]) for p in pieces)
            while room and (spare or low < len(left)):
                if not spare:
                    spare, low = left[low], low + 1
                head, spare = _cut(spare, room)
                pieces += head
                room -= sum(len(p[2]) for p in head)
            if room:
                spare = pieces
            else:
                self._close(pieces)
        while size := sum(len(p[2]) for p in spare):
            head, spare = _cut(spare, min(self.window, 1 << (size.bit_length() - 1)))
            self._close(head)

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        names = [field.split()[0] for field in PACKED.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _cut(pieces: list[tuple], size: int) -> tuple[list[tuple], list[tuple]]:
    """The first ``size`` ids of the pieces, and the rest."""
    head = []
    for k, (doc_id, start, ids, total) in enumerate(pieces):
        if len(ids) > size:
            if size:
                head.append((doc_id, start, ids[:size], total))
            return head, [(doc_id, start + size, ids[size:], total), *pieces[k + 1:]]
        head.append(pieces[k])
        size -= len(ids)
    return head, []


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1,
                   tokenizer: str | None = None, pieces_kept: int = PIECES_KEPT,
                   chars_at_once: int = CHARS_ENCODED_AT_ONCE) -> DataFrame:
    """Pack all documents into sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``; ``start``, the document's ids before
    the piece; ``length``; ``ids``, little-endian unsigned 32-bit; the
    document's ``doc_tokens``; ``sequence_id``; and the piece's ``offset`` in
    its sequence. Sequences are full, or at the end of a task as long as a
    power of two. Each document ends with ``end_id``; a null or empty text is
    that id alone. Null and repeated ids of documents are packed like others;
    other columns are not read. Each task packs the rows it reads, so a task
    that runs again gives the same pieces. Fewer ``pieces_kept`` by the encoder and
    fewer ``chars_at_once`` take less memory and more time; the result is the same.
    """
    tokenizer_json = read_tokenizer(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer_json, pieces_kept)
        packer = Packer(window, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
        for part in slices(batches, limit=chars_at_once):
            ids, bounds = encoder.encode(part["text"].to_pylist(), end_id)
            for k, doc_id in enumerate(part["doc_id"].to_pylist()):
                packer.add(doc_id, ids[bounds[k]:bounds[k + 1]].copy())
            yield packer.take()
        packer.finish()
        yield packer.take()

    return id_and_text(docs).mapInArrow(pack, PACKED)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
