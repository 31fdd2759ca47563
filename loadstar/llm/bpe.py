"""Byte-pair encoding and decoding with a pair occurrence index.

All distinct pieces of a batch are merged together: an index maps each mergeable
pair to all its positions, the ranks present are applied in ascending order,
each at all its positions at once, and the lists of the pairs that a merge
makes are extended.
"""

from __future__ import annotations

import functools
import heapq
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, read_documents, slices
from loadstar.llm.tokens import BatchEncoder, read_tokenizer, special_tokens

END = -1


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return [chr(b) if b in printable else chr(256 + others.index(b)) for b in range(256)]


class PairIndexBpe:
    """Merges and tokens of one byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        vocabulary, letters = model["vocab"], byte_characters()
        self.special = special_tokens(tokenizer_json)
        self.of_byte = np.array([vocabulary[c] for c in letters], np.int64)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.rank = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(self.merges)))}
        back = {c: b for b, c in enumerate(letters)}
        self.bytes_of = {token: bytes(map(back.get, text)) for text, token in vocabulary.items()}
        self.bytes_of |= {token: text.encode() for text, token in self.special.items()}
        self.byte_pair_rank = np.full((256, 256), -1, np.int64)
        byte_of = {int(token): b for b, token in enumerate(self.of_byte)}
        for (a, b), rank in self.rank.items():
            if a in byte_of and b in byte_of:
                self.byte_pair_rank[byte_of[a], byte_of[b]] = rank

    def _first_positions(self, data: np.ndarray, ends: np.ndarray) -> dict[int, list[int]]:
        """Positions of each pair of bytes by its rank; ``ends`` are the places after each piece."""
        ranks = self.byte_pair_rank[data[:-1], data[1:]]
        ranks[ends[:-1]] = -1
        ranks[ends - 1] = -1
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        found, first = np.unique(ranks[at], return_index=True)
        return defaultdict(list, {int(r): part.tolist() for r, part in
                                  zip(found, np.split(at, first[1:]), strict=True)}) if len(at) else defaultdict(list)

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        if not pieces:
            return []
        raw = [piece.encode() for piece in pieces]
        data = np.frombuffer(b"\0".join(raw) + b"\0", np.uint8)
        ends = np.cumsum([len(x) + 1 for x in raw]) - 1
        where = self._first_positions(data, ends)
        tokens = self.of_byte[data]
        tokens[ends] = END
        token = tokens.tolist()
        after, before = list(range(1, len(token) + 1)), list(range(-1, len(token) - 1))
        rank_of, active = self.rank.get, list(where)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            places = where.pop(rank)
            if left == right:
                places.sort()  # of overlapping pairs, the first is merged
            for p in places:
                q = after[p]
                if token[p] != left or token[q] != right:
                    continue
                token[p], token[q] = merged, END
                after[p] = following = after[q]
                before[following] = p
                for at, pair in ((before[p], (token[before[p]], merged)), (p, (merged, token[following]))):
                    if (made := rank_of(pair)) is not None:
                        if made not in where:
                            heapq.heappush(active, made)
                        where[made].append(at)
        result = np.array(token, np.int64)
        kept = result != END
        counts = np.diff(np.concatenate(([0], np.cumsum(kept)[ends])))
        ids = result[kept].astype("<u4").tobytes()
        stops = (4 * np.cumsum(counts)).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def _codec(tokenizer_json: str) -> tuple[PairIndexBpe, BatchEncoder]:
    bpe = PairIndexBpe(tokenizer_json)
    return bpe, BatchEncoder(bpe.encode_pieces, bpe.special)


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document and the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)
    and ``decoded``, one row per input row, repeated or null ids included. A
    null or empty text has no ids. Other columns are not read.
    """
    tokenizer_json = read_tokenizer(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, encoder = _codec(tokenizer_json)
        for part in slices(batches):
            ids, bounds = encoder.encode(part["text"].to_pylist())
            each = [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(np.diff(bounds)),
                pa.array([x.astype("<u4").tobytes() for x in each], pa.binary()),
                pa.array([bpe.decode(x) for x in each], pa.string())], ["doc_id", "n_tokens", "ids", "decoded"])

    return id_and_text(docs).mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return encode_documents(read_documents(spark, data_dir)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
