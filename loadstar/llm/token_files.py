"""Token ids stored as directly addressable codes.

An id is split into chunks of 8 bits. The first level holds the low chunk of
every id, each further level the next chunk of the ids that need it, and a
bitmap per level tells which ids go on. Counts of set bits, kept for every 512
bits, turn a position on one level into the position on the next, so any single
token is read without decoding its neighbours.

The ids of a stretch of documents form a segment: one row of a Parquet dataset
with the levels, bitmaps and rank directories as binary columns, and the
documents' ids and lengths. Parquet carries the segments because every store
that Spark reaches can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, read_documents, slices
from loadstar.llm.tokens import library_encoder, read_tokenizer
from loadstar.session import new_output_dir

CHUNK_BITS, RANK_BLOCK = 8, 512
SEGMENT = ("part int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
           "levels array<binary>, bitmaps array<binary>, ranks array<binary>")


def encode_segment(ids: np.ndarray) -> dict[str, list[bytes]]:
    levels, bitmaps, ranks = [], [], []
    rest = np.asarray(ids, np.uint32)
    while True:
        levels.append((rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest >> CHUNK_BITS
        more = rest > 0
        if not more.any():
            return {"levels": levels, "bitmaps": bitmaps, "ranks": ranks}
        bits = np.packbits(more, bitorder="little")
        bitmaps.append(bits.tobytes())
        before = np.cumsum(np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64))
        ranks.append(np.concatenate(([0], before[:-1])).astype("<u4").tobytes())
        rest = rest[more]


def decode_segment(levels: list[bytes], bitmaps: list[bytes]) -> np.ndarray:
    """All ids of a segment in order."""
    ids = np.frombuffer(levels[-1], np.uint8).astype(np.uint32)
    for level, bitmap in zip(levels[-2::-1], bitmaps[::-1], strict=True):
        low = np.frombuffer(level, np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(low), bitorder="little").astype(bool)
        low[more] |= ids << CHUNK_BITS
        ids = low
    return ids


def token_at(levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes], position: int) -> int:
    """The id at a position, read with one byte and one rank per level."""
    if not 0 <= position < len(levels[0]):
        raise IndexError(position)
    token = levels[0][position]
    for k, (bitmap, rank) in enumerate(zip(bitmaps, ranks, strict=True), 1):
        if not bitmap[position >> 3] >> (position & 7) & 1:
            break
        block = position // RANK_BLOCK
        bits = int.from_bytes(bitmap[block * RANK_BLOCK // 8:position // 8 + 1], "little")
        bits &= (1 << (position - block * RANK_BLOCK)) - 1
        position = int.from_bytes(rank[4 * block:4 * block + 4], "little") + bits.bit_count()
        token |= levels[k][position] << (CHUNK_BITS * k)
    return token


def write_tokens(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Encode every document, append ``end_id`` to each, and write the ids to
    ``path`` in ascending ``doc_id`` order.

    A null or empty text is the end id alone. Null ids of documents come first;
    rows with the same id are all kept, ordered by text. Other columns are not read.
    """
    tokenizer_json = read_tokenizer(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = library_encoder(tokenizer_json), TaskContext.get().partitionId()
        first = 0
        for rows in slices(batches):
            ids, bounds = encoder.encode(rows["text"].to_pylist(), end_id)
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first": first, "n_tokens": len(ids), "doc_ids": rows["doc_id"].to_pylist(),
                "doc_tokens": np.diff(bounds).tolist(), **encode_segment(ids)}], schema)
            first += len(ids)

    binaries, longs = pa.list_(pa.binary()), pa.list_(pa.int64())
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                        ("doc_ids", longs), ("doc_tokens", longs),
                        ("levels", binaries), ("bitmaps", binaries), ("ranks", binaries)])
    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from token files: ``doc_id``; ``start``, the ids of
    all documents before it; ``n_tokens``; and ``ids``, little-endian unsigned
    32-bit."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch[name][row].as_py() for name in batch.schema.names}
                data = decode_segment(one["levels"], one["bitmaps"]).astype("<u4").tobytes()
                ends = np.cumsum(one["doc_tokens"])
                starts = ends - one["doc_tokens"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(one["doc_ids"], pa.int64()), pa.array(starts + one["first"]),
                    pa.array(one["doc_tokens"], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(SEGMENT).parquet(path)
    # Ids before each part: one row for each written partition, so small enough to broadcast.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return stored.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("first")).alias("first"), "doc_ids", "doc_tokens", "levels", "bitmaps").mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def read_token(spark: SparkSession, path: str, doc_id: int, position: int) -> int:
    """One token of a document (``position`` from 0, the end id included), read from token files.

    Only the documents' ids and lengths are searched; then the one segment that holds the
    document is fetched, and its rank directories lead to the token. If an id
    repeats, its documents count as one text in the order of the files.
    """
    stored = spark.read.schema(SEGMENT).parquet(path)
    holding = stored.where(F.array_contains("doc_ids", doc_id)).select("part", "first", "doc_ids", "doc_tokens").orderBy("part", "first")
    for segment in holding.toLocalIterator():
        start = 0
        for held, size in zip(segment.doc_ids, segment.doc_tokens, strict=True):
            if held == doc_id:
                if 0 <= position < size:
                    row = stored.where((F.col("part") == segment.part) & (F.col("first") == segment.first)).select(
                        "levels", "bitmaps", "ranks").first()
                    return token_at(row.levels, row.bitmaps, row.ranks, start + position)
                position -= size
            start += size
    raise IndexError(f"document {doc_id} has no such token")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared work folder and read them
    back: each document's place, length and checksum."""
    path = new_output_dir(spark, "token-files")
    write_tokens(read_documents(spark, data_dir), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
