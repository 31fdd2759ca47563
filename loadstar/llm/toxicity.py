"""Severity of toxic language by cumulative-link ordinal regression.

One set of word weights is shared by ordered thresholds: the chance that a text
is worse than grade k is ``sigmoid(weights . words - threshold[k])``, and the
expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import id_and_text, read_documents, slices, stored
from loadstar.llm.tokens import gather
from loadstar.llm.words import LETTERS, words_of

#: Words, and beginnings of words of these many bytes, are features if this share of the sample's texts has them.
BEGINNINGS = (4, 5, 6)
LEAST_SHARE = 0.003
MOST_FEATURES = 4000
#: Least chi-square of a feature, so that chance finds in a small sample are left out.
LEAST_GAP = 15


class SeverityModel(NamedTuple):
    features: list[bytes]
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one between each two grades


def features_of(word: bytes) -> list[bytes]:
    """The word and its beginnings, which inflected forms share."""
    return [word, *(word[:size] + b"*" for size in BEGINNINGS if len(word) >= size)]


def _feature_sets(texts: list[str], place: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct features that have a place, as (text, place) pairs in order."""
    words = words_of(texts, LETTERS)
    each = [[place[f] for f in features_of(word) if f in place] for word in words.distinct]
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in each], dtype=np.int64)))
    text, pick = _distinct(np.repeat(np.arange(len(texts)), np.diff(words.bounds)), words.picks, len(each))
    feature, counts = gather(np.array([f for x in each for f in x], np.int64), bounds, pick)
    return _distinct(np.repeat(text, counts), feature, len(place))


def _distinct(rows: np.ndarray, columns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(rows * max(width, 1) + columns), max(width, 1))


def telling_features(sample: DataFrame) -> list[bytes]:
    """The ``MOST_FEATURES`` features whose share of toxic texts departs most from the average (chi-square)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, toxic = part["text"].to_pylist(), np.array(part["toxic"].to_pylist(), np.int64)
            names = sorted({f for word in words_of(texts, LETTERS).distinct for f in features_of(word)})
            text, feature = _feature_sets(texts, {name: k for k, name in enumerate(names)})
            yield pa.RecordBatch.from_arrays([
                pa.array(names, pa.binary()), pa.array(np.bincount(feature, minlength=len(names)), pa.int64()),
                pa.array(np.bincount(feature, toxic[text], len(names)).astype(np.int64))], ["feature", "seen", "toxic"])

    texts, share = sample.agg(F.count("*"), F.avg("toxic")).first()
    expected = F.greatest(F.col("seen") * F.lit(share), F.lit(1e-9))
    gap = (F.col("toxic") - expected) ** 2 / expected
    counted = sample.select("text", "toxic").mapInArrow(count, "feature binary, seen long, toxic long").groupBy("feature").agg(
        F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
    telling = counted.where(F.col("seen") >= max(5, LEAST_SHARE * texts)).where(gap >= LEAST_GAP).orderBy(
        gap.desc(), "feature").limit(MOST_FEATURES)
    return sorted(bytes(row.feature) for row in telling.select("feature").collect())


def severity_grades(text: np.ndarray, feature: np.ndarray, toxic: np.ndarray, size: int) -> np.ndarray:
    """Grades from yes/no labels: 0 for clean texts; toxic ones get 1, or 2 if
    they have more kinds of words typical of toxic texts than their median.
    The features of all texts are (text, feature) pairs, the latter below ``size``."""
    if not 0 < toxic.sum() < len(toxic):
        return toxic.astype(np.int64)
    share = [(np.bincount(feature, toxic[text] == k, size) + 0.5) / ((toxic == k).sum() + 1) for k in (0, 1)]
    typical = np.bincount(text, (share[1] > 5 * share[0])[feature], len(toxic))
    return np.where(toxic == 1, 1 + (typical > np.median(typical[toxic == 1])), 0)


def fit_ordinal(text: np.ndarray, feature: np.ndarray, grades: np.ndarray, size: int, penalty: float = 1e-4,
                steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Shared weights of ``size`` features and ascending thresholds that maximise the likelihood of
    the grades; Adam steps on all (text, feature) pairs."""
    top = int(grades.max(initial=0))
    weights, cuts = np.zeros(size), np.linspace(1, 2, max(top, 1))
    state = [np.zeros(size + len(cuts)) for _ in range(2)]
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        total = np.bincount(text, weights[feature], len(grades))
        chance = 1 / (1 + np.exp(np.clip(cuts - total[:, None], -30, 30)))
        # P(grade = k) is the difference of neighbouring cumulative chances.
        edges = np.hstack([np.ones((len(grades), 1)), chance, np.zeros((len(grades), 1))])
        likelihood = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        slope = chance * (1 - chance) / likelihood[:, None]
        slope *= (np.arange(1, len(cuts) + 1) == grades[:, None]) * 1.0 - (np.arange(len(cuts)) == grades[:, None])
        gradient = np.concatenate([
            -np.bincount(feature, slope.sum(axis=1)[text], size) / len(grades) + penalty * weights,
            slope.sum(axis=0) / len(grades)])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient ** 2
        move = 0.05 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.99 ** step)) + 1e-8)
        weights = weights - move[:size]
        cuts = np.sort(cuts - move[size:])
    return weights, cuts


def learn_severity(docs: DataFrame, labels: DataFrame, most_texts: int = 10_000,
                   longest_text: int = 20_000) -> SeverityModel:
    """Fit the model on labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null teaches nothing). About
    ``most_texts`` rows with at most ``longest_text`` characters are used,
    chosen by a hash of ``doc_id``. Their texts stay with the tasks; the driver
    gets the telling features and, for each text, the numbers of those it has.
    """
    usable = labels.where("toxic is not null").select("doc_id", "toxic")
    share = most_texts / max(usable.count(), 1)
    drawn = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < share * (1 << 30))
    sample = stored(id_and_text(docs).where(F.char_length("text") <= longest_text).join(F.broadcast(drawn), "doc_id"), "labelled")
    features = telling_features(sample)
    place = {name: k for k, name in enumerate(features)}

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            text, feature = _feature_sets(part["text"].to_pylist(), place)
            bounds = np.searchsorted(text, np.arange(part.num_rows + 1))
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"].cast(pa.int64()), pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(feature, pa.int32()))], ["doc_id", "toxic", "features"])

    rows = sample.select("doc_id", "toxic", "text").mapInArrow(numbers, "doc_id long, toxic long, features array<int>").toArrow()
    if not rows.num_rows:
        return SeverityModel([], np.zeros(0), np.array([0.0]))
    rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")]).combine_chunks()
    lists = rows["features"].combine_chunks()
    text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    feature, toxic = lists.flatten().to_numpy(), rows["toxic"].to_numpy()
    return SeverityModel(features, *fit_ordinal(text, feature, severity_grades(text, feature, toxic, len(features)), len(features)))


def score_severity(docs: DataFrame, model: SeverityModel, toxic_from: float = 0.3) -> DataFrame:
    """Expected severity of every row's whole text.

    Returns ``doc_id``, ``severity`` (0 to the highest grade), ``toxic_score``
    (the chance of any grade above 0) and ``toxic`` (that chance is at least
    ``toxic_from``). A null, empty or wordless text has severity 0. One row per
    input row; only ``doc_id`` and ``text`` are read.
    """
    place = {name: k for k, name in enumerate(model.features)}

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part["text"].to_pylist()
            text, feature = _feature_sets(texts, place)
            total = np.bincount(text, model.weights[feature], minlength=len(texts))
            chance = 1 / (1 + np.exp(np.clip(model.thresholds - total[:, None], -30, 30)))
            chance[np.bincount(text, minlength=len(texts)) == 0] = 0
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(chance.sum(axis=1)), pa.array(chance[:, 0]),
                 pa.array(chance[:, 0] >= toxic_from)], ["doc_id", "severity", "toxic_score", "toxic"])

    return id_and_text(docs).mapInArrow(grade, "doc_id long, severity double, toxic_score double, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxic severity of every document, learned from the labelled ones."""
    docs = read_documents(spark, data_dir)
    return score_severity(docs, learn_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
