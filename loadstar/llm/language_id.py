"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. A letter triple is
the product of its letters' vectors, each rotated by its place; a text is the sum
of its triples, and a language's prototype the sum of its texts. A text has the
language whose prototype is closest by cosine.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import read_documents, slices
from loadstar.llm.tokens import LETTER, character_classes

DIMENSIONS = 1024
TRIPLES_AT_ONCE = 20_000
GAP = 0x20  # stands between words
UNDETERMINED = "und"


@functools.lru_cache(maxsize=20_000)
def letter_vector(code: int) -> np.ndarray:
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS).astype(np.float32) * 2 - 1


def _triples(text: str) -> np.ndarray:
    """Codes of all letter triples; each stretch of other characters counts as one gap."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    codes = np.where(character_classes()[codes] == LETTER, codes, GAP)
    codes = codes[(codes != GAP) | np.concatenate(([True], codes[:-1] != GAP))]
    return codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:]


def _triple_vectors(triples: np.ndarray) -> np.ndarray:
    letters, places = np.unique(np.stack([triples >> 42, triples >> 21 & 0x1FFFFF, triples & 0x1FFFFF]),
                                return_inverse=True)
    base = np.array([letter_vector(int(code)) for code in letters], np.float32).reshape(-1, DIMENSIONS)
    first, second, third = places.reshape(3, -1)
    return np.roll(base, 2, axis=1)[first] * np.roll(base, 1, axis=1)[second] * base[third]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector of length 1 per text; zeros for a text without letters. Triple
    vectors are built ``TRIPLES_AT_ONCE``, so texts in large scripts take no more memory."""
    each = [_triples(text) for text in texts]
    counted = [np.unique(triples, return_counts=True) for triples in each]
    known = np.unique(np.concatenate([values for values, _ in counted])) if counted else np.empty(0, np.int64)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for first in range(0, len(known), TRIPLES_AT_ONCE):
        part = known[first:first + TRIPLES_AT_ONCE]
        vectors = _triple_vectors(part)
        for row, (values, counts) in enumerate(counted):
            here = slice(np.searchsorted(values, part[0]), np.searchsorted(values, part[-1], "right"))
            if here.start < here.stop:
                out[row] += counts[here].astype(np.float32) @ vectors[np.searchsorted(part, values[here])]
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def learn_prototypes(rows: DataFrame, texts_per_language: int = 4000) -> dict[str, np.ndarray]:
    """Prototypes from rows with ``doc_id``, ``text`` and ``lang``.

    About ``texts_per_language`` rows of each language are used, chosen by a
    hash of ``doc_id``. Rows without text or language teach nothing.
    """
    known = rows.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # One row per language, so the sizes are small enough to broadcast.
    sample = known.join(F.broadcast(sizes), "lang").where(draw * F.col("n") < texts_per_language)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in slices(batches, limit=500_000):
            vectors, langs = text_vectors(part["text"].to_pylist()), np.array(part["lang"].to_pylist())
            for lang in set(langs.tolist()):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0, dtype=np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.string()), pa.array(
            [v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "total"])

    sums = sample.select("lang", "text").repartition(16).mapInArrow(add_up, "lang string, total array<double>").collect()
    totals: dict[str, np.ndarray] = {}
    for row in sorted(sums, key=lambda r: (r.lang, r.total)):
        totals[row.lang] = totals.get(row.lang, 0) + np.array(row.total)
    return {lang: total / max(np.linalg.norm(total), 1e-9) for lang, total in totals.items()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The closest language of every row's whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the cosine (0 if negative).
    A text that is null or has no letter is ``und`` with score 0, as is every
    text if nothing was learned; of equally close languages the first in
    alphabetical order is taken. One row per input row; only ``doc_id`` and
    ``text`` are read.
    """
    langs = sorted(prototypes)
    matrix = np.array([prototypes[lang] for lang in langs], np.float32).reshape(-1, DIMENSIONS).T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=500_000):
            vectors = text_vectors([text or "" for text in part["text"].to_pylist()])
            known = vectors.any(axis=1) & bool(langs)
            cosines = vectors @ matrix if langs else np.zeros((len(vectors), 1))
            best = cosines.argmax(axis=1)
            scores = np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([langs[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)],
                                          pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A third of the documents, by
    checksum of the id, teaches nothing and serves to measure accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    prototypes = learn_prototypes(docs.where(~held_out))
    return identify_languages(docs, prototypes).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
