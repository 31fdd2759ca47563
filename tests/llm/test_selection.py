"""Periodic runs, target sampling and source mixtures against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstar.llm import mixture, periodic_runs, target_sampling
from tests.llm.rows import ODD, documents, prose


def plain_runs(words, least_words, least_repeats):
    found = {}
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least_words, least_repeats * q):
                found.setdefault((start, i + q - start), q)
            i += i == start
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda run: (run[0], run[2]))


def texts_with_runs():
    draw = random.Random(5)
    texts = ODD + ["A a " * 20, "a b " * 30 + "c " + "a b " * 30]
    for _ in range(300):
        words = draw.choices("abcdefgh"[:draw.choice([1, 2, 3, 8])], k=draw.choice([10, 80, 300]))
        for _ in range(draw.randint(0, 3)):
            period, start = draw.randint(1, 15), draw.randrange(len(words))
            for i in range(start + period, draw.randint(start, len(words))):
                words[i] = words[i - period]
        texts.append(draw.choice([" ", "\n\t"]).join(words))
    return texts


@pytest.mark.parametrize(("least_words", "least_repeats"), [(24, 3), (5, 2)])
def test_runs_equal_brute_force(spark, least_words, least_repeats):
    texts = texts_with_runs()
    rows = {r["doc_id"]: r for r in periodic_runs.collapse_runs(documents(spark, texts), least_words, least_repeats).collect()}
    some = 0
    for k, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, least_words, least_repeats)
        some += bool(runs)
        again = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(run) for run in rows[k]["runs"]] == runs
        assert rows[k]["collapsed"] == " ".join(word for i, word in enumerate(words) if i not in again)
    assert some > 100
    with pytest.raises(ValueError, match="at least 2"):
        periodic_runs.collapse_runs(documents(spark, texts), 24, 1)


def test_draw_equals_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "FEW", 3)
    monkeypatch.setattr(target_sampling, "GROUP", 7)
    texts = [prose(k, 15 + k % 20) for k in range(300)] + ODD
    target = documents(spark, [prose(1000 + k, 30, ("ta", "ri", "no")) for k in range(20)] + [None])
    cut = [re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts]
    like = [row["text"].split() for row in target.where("text is not null").collect()]
    s, t = (Counter(zlib.crc32(w.encode()) % 10_000 for words in side for w in words) for side in (cut, like))
    expected = {}
    for k, words in enumerate(cut, 1):
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in (zlib.crc32(w.encode()) % 10_000 for w in words)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = (len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    usable = sorted((-score, k) for k, (size, _, score) in expected.items() if size >= 20)
    rank = {k: place for place, (_, k) in enumerate(usable[:len(usable) // 10], 1)}
    rows = target_sampling.draw_like(documents(spark, texts).repartition(5), target).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == {k: (*v, rank.get(k)) for k, v in expected.items()}


def test_repeated_ids_never_exceed_the_share(spark):
    rows = documents(spark, [prose(1, 30)] * 40 + [None] * 5).withColumn("doc_id", F.when(F.col("doc_id") > 20, 7).cast("long"))
    drawn = target_sampling.draw_like(rows, rows.limit(0)).where("rank is not null")
    assert sorted(r["rank"] for r in drawn.collect()) == [1, 2, 3, 4]
    assert target_sampling.draw_like(rows.limit(0), rows).count() == 0


def sourced(spark, rows):
    return spark.createDataFrame([(k, source, " ".join(["w"] * size) if size is not None else None, "x")
                                  for k, (source, size) in enumerate(rows)], "doc_id long, source string, text string, size string")


def test_each_source_gives_its_share(spark):
    draw = random.Random(3)
    sources = ["b"] * 600 + ["a"] * 150 + [None] * 80 + ["é"] * 5
    rows = [(source, draw.choice([None, 0, 7, 7, 7, draw.randint(1, 400)])) for source in sources]
    got = mixture.mix_sources(sourced(spark, rows), (3, 1, 2), percent=150).collect()
    size = Counter()
    for source, n in rows:
        size[source] += n or 0
    order, weights, targets = ["a", "b", "é", None], {"a": 3, "b": 1, "é": 2, None: 3}, {}
    while len(targets) < 4:  # sources that cannot give their share give all they may
        rest = 1.5 * size.total() - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in order if x not in targets) for s in order if s not in targets}
        full = {s: 2.0 * size[s] for s in share if share[s] > 2 * size[s]}
        targets |= full or share
    taken = Counter()
    for row in got:
        source, n = rows[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (n or 0, size[source]) and math.isclose(row["target"], targets[source])
        assert row["taken"] in {0, row["size"], 2 * row["size"]}
        taken[source] += row["taken"]
    assert len(got) == len(rows) and all(abs(taken[s] - targets[s]) <= 1 for s in ("a", "b", None))
    again = mixture.mix_sources(sourced(spark, rows).repartition(7), (3, 1, 2), percent=150).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
    assert mixture.mix_sources(sourced(spark, rows).limit(0), (3, 1, 2)).count() == 0


def test_exact_fit_finds_every_reachable_sum():
    draw = np.random.default_rng(2)
    for _ in range(300):
        lengths = draw.choice(np.arange(1, 40), draw.integers(1, 6), replace=False)
        counts = draw.integers(0, 4, len(lengths))
        sums = {0}
        for length, count in zip(lengths.tolist(), counts.tolist(), strict=True):
            sums = {s + k * length for s in sums for k in range(count + 1)}
        budget = int(draw.integers(0, 200))
        taken = mixture.exact_fit(lengths, counts, budget)
        assert (taken <= counts).all() and abs(int((taken * lengths).sum()) - budget) == min(abs(s - budget) for s in sums)
