"""Quality, copies, personal data, language, toxicity and code length against plain Python."""

import functools
import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from loadstar.llm import context_tree, exact_dedup, language_id, near_dedup, personal_data, quality, toxicity
from tests.llm.rows import ODD, documents, prose


def by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_quality_measures_and_verdicts(spark):
    clean = [prose(k, 200, ("ta", "rin", "nok", "kelu")).capitalize().replace(" ta ", ". ") + "." for k in range(30)]
    junk = [" ".join(w + "***" for w in prose(k, 200).split()) for k in range(100, 104)]
    texts = ODD + ["b c d e b c d f c d f", "x\nx\n\n\ny\nx"] + clean + junk
    rows = by_id(quality.judge_quality(documents(spark, texts)))
    for k, text in enumerate(texts, 1):
        cut = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(cut, cut[1:], cut[2:], strict=False))
        often = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        assert tuple(rows[k][1:6]) == (len(cut), sum(map(len, cut)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                       len(lines) - len(set(lines)), len(covered))
    first = len(texts) - len(clean) - len(junk) + 1
    assert all(rows[k]["kept"] for k in range(first, first + len(clean)))
    assert not any(rows[k]["kept"] for k in range(first + len(clean), len(texts) + 1))


def test_exact_copies_equal_the_statement(spark):
    texts = ODD + ["A b", "Ab", " Ab ", "ab", " Ab "]
    got = exact_dedup.mark_copies(documents(spark, texts).repartition(20)).collect()
    db = duckdb.connect()
    db.execute("create table documents (doc_id bigint, text varchar)")
    db.executemany("insert into documents values (?, ?)", list(enumerate(texts, 1)))
    with open(exact_dedup.__file__.replace("exact_dedup.py", "exact_copies.sql")) as statement:
        assert sorted(map(tuple, got)) == sorted(db.execute(statement.read()).fetchall())


def test_near_copies_equal_brute_force(spark):
    texts = list(ODD)
    for family in range(6):
        base = prose(family + 10, 60 + 40 * family).split()
        for copy in range(12):
            changed = list(base)
            for k in range(copy % 7):
                changed[(17 * k + 5 * copy) % len(base)] = f"changed{copy}{k}"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set() for w in map(words, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = by_id(near_dedup.group_near_copies(documents(spark, texts), words=3, percent=85))
    assert [rows[k + 1]["component_id"] - 1 for k in range(len(texts))] == group
    assert [rows[k + 1]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_short_near_copies_are_found_whichever_shingle_is_missing(spark):
    # Nine words have five shingles, the first or last eight of them have four.
    texts = [prose(k, 9, ("ta", "rin", "nok", "kelu", "mosa", "vi", "dop")) for k in range(60)]
    texts += [" ".join(text.split()[:8]) for text in texts]
    rows = by_id(near_dedup.group_near_copies(documents(spark, texts)))
    assert [rows[k + 60]["component_id"] for k in range(1, 61)] == list(range(1, 61))


def test_low_thresholds_find_their_pairs(spark):
    texts = []
    for k in range(80):
        base = prose(k, 300, ("ta", "rin", "nok", "kelu", "mosa", "vi", "dop")).split()
        texts += [" ".join(base), " ".join(base[:205] + prose(k + 1000, 95, ("zu", "gha", "pli", "wex", "bor")).split())]
    sets = near_dedup.shingle_sets(texts, 1)
    alike = [k for k in range(0, 160, 2) if 2 * len(np.intersect1d(*sets[k:k + 2])) >= len(np.union1d(*sets[k:k + 2]))]
    rows = by_id(near_dedup.group_near_copies(documents(spark, texts), words=1, percent=50))
    assert len(alike) > 20 and all(rows[k + 1]["component_id"] == rows[k + 2]["component_id"] for k in alike)
    with pytest.raises(ValueError, match="at least 30"):
        near_dedup.group_near_copies(documents(spark, texts), percent=20)


def test_near_copies_in_a_crowd_meet_a_second_leader(spark):
    # All sketches share the run 10, 11, 12. The last two are similar, but share no other run.
    crowd = [(k, [10, 11, 12, *range(1000 * k, 1000 * k + 29)]) for k in range(1, 400)]
    pair = [(500, [5, 6, 10, 11, 12, *range(1_000_000, 1_000_027)]),
            (501, [5, 10, 11, 12, *(1_000_000 + k for k in range(42) if k % 3)])]
    families = near_dedup._families(spark.createDataFrame(crowd + pair, "doc_id long, sketch array<long>"), 80)
    assert [tuple(row) for row in families.select("node", "component").collect()] == [(501, 500)]


def test_large_families_are_compared_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    base = prose(3, 100).split()
    texts = [" ".join([*base[:k], f"new{k}", *base[k + 1:]]) for k in range(0, 90, 3)]
    assert {r["component_id"] for r in near_dedup.group_near_copies(documents(spark, texts)).collect()} == {1}


def test_personal_data_spans(spark):
    # All addresses and numbers are made up for the test.
    assert [personal_data.find(x) for x in ("0" * 5000 + "1.1.1.1", "9" * 5000 + ".1.1.1", "9" * 5000)][1:] == [[], []]
    assert personal_data.find("0" * 5000 + "1.1.1.1")[0]["end"] == 5007
    text = ("a@b.c_d@e.f x@y 1.2.3.4.5 300.1.1.1 1..2.3.4.5, 4111 1111 1111 1111, 4111111111111112, "
            "+1 (555) 010-9999. iban DE89 3704 0044 0532 0130 00 AND ssn 078-05-1120 id 078-05-1120x")
    found = personal_data.find(text)
    assert [text[x["start"]:x["end"]] for x in found] == [
        "a@b.c", "_d@e.f", "1.2.3.4", "2.3.4.5", "4111 1111 1111 1111", "+1 (555) 010-9999",
        "DE89 3704 0044 0532 0130 00", "078-05-1120", "078-05-1120"]
    clean = by_id(personal_data.redact_personal_data(documents(spark, [text, None, "", "plain"])))
    assert clean[1]["text"].startswith("<email><email> x@y <ip>.5 300.1.1.1") and clean[2]["text"] is None
    assert [clean[k]["text"] for k in (3, 4)] == ["", "plain"] and clean[1]["component_id"] == -1


KINDS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def confirmed(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in found.split("."))
    if kind == "card":
        double = [d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(double) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_base_kinds_equal_plain_patterns():
    draw = random.Random(8)
    parts = ["@", ".", "-", " ", "+", "(", "a", "b.c", "0", "1", "25", "255", "4111111111111111", "%", "é", "\n", "_", "x@y.z", "1.2.3.4"]
    texts = ["".join(draw.choices(parts, k=draw.choice([5, 30, 200]))) for _ in range(4000)] + ["0" * 5000 + "1.1.1.1" * 50]
    for text in texts:
        expected = [(kind, *m.span()) for kind, pattern in KINDS.items() for m in re.finditer(pattern, text) if confirmed(kind, m[0])]
        assert [(x["kind"], x["start"], x["end"]) for x in personal_data.find(text) if x["kind"] in KINDS] == expected, text


def test_language_on_held_out_texts(spark):
    sounds = {"north": ("sk", "ja", "ur", "ve", "dt"), "south": ("lo", "mi", "ra", "ne", "ca")}
    rows = [(prose(k, 60, sounds[lang]), lang) for lang in sounds for k in range(40)]
    docs = documents(spark, [r[0] for r in rows] + ODD[:3] + ["123 !"], [r[1] for r in rows] + [None] * 4)
    model = language_id.learn_prototypes(docs.where("doc_id % 2 = 0"))
    got = by_id(language_id.identify_languages(docs, model))
    assert all(got[k]["lang_pred"] == lang and 0 < got[k]["score"] <= 1 for k, (_, lang) in enumerate(rows, 1))
    assert [got[k]["lang_pred"] for k in range(len(rows) + 1, len(rows) + 5)] == ["und"] * 4
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, {}).collect()} == {"und"}


def test_language_vectors_do_not_depend_on_blocks(monkeypatch):
    texts = [prose(1, 300), "", "".join(map(chr, range(0x4E00, 0x5200))), prose(2, 50), "é"]
    whole = language_id.text_vectors(texts)
    monkeypatch.setattr(language_id, "TRIPLES_AT_ONCE", 7)
    assert np.abs(language_id.text_vectors(texts) - whole).max() < 1e-5
    assert np.allclose(np.linalg.norm(whole, axis=1), [1, 0, 1, 1, 1])


def test_severity_of_held_out_texts(spark):
    # "grumble" and "snarl" stand for toxic words in these made-up texts.
    texts = [prose(k, 40) + (" grumble" * (k % 3 == 0) + " snarl" * (k % 6 == 0)) for k in range(300)] + ODD
    docs = documents(spark, texts)
    labels = docs.where("doc_id <= 300 and doc_id % 2 = 1").select(
        "doc_id", F.col("text").contains("grumble").cast("int").alias("toxic"))
    got = by_id(toxicity.score_severity(docs, toxicity.learn_severity(docs, labels)))
    wrong = [(k, got[k + 1]["toxic_score"]) for k in range(300) if got[k + 1]["toxic"] != (k % 3 == 0)]
    assert len(wrong) <= 6, wrong
    assert not any(got[k]["toxic"] for k in range(301, len(texts) + 1))
    assert by_id(toxicity.score_severity(docs, toxicity.learn_severity(docs, labels.limit(0))))[1]["severity"] == 0


def test_ordinal_fit_reaches_the_best_likelihood():
    draw = np.random.default_rng(4)
    has = draw.random((400, 3)) < 0.5
    grades = (has @ np.array([3.0, 1.0, 0.0]) + draw.logistic(size=400) > np.array([[1.0], [3.0]])).sum(axis=0)

    def loss(weights, cuts):
        above = 1 / (1 + np.exp(np.subtract.outer(cuts, has @ weights)))
        edges = np.vstack([np.ones(400), above, np.zeros(400)])
        return -np.log(edges[grades, np.arange(400)] - edges[grades + 1, np.arange(400)]).mean() + 5e-5 * (weights ** 2).sum()

    weights, cuts = toxicity.fit_ordinal(*np.nonzero(has), grades, 3)
    least = loss(weights, cuts)
    for k in range(5):
        for step in (-0.02, 0.02):
            moved = np.concatenate([weights, cuts])
            moved[k] += step
            assert loss(moved[:3], moved[3:]) > least
    assert abs(weights - [3, 1, 0]).max() < 0.8


def test_text_scores(spark):
    texts = ODD + [prose(k, 100) for k in range(20, 60)]
    held_out = F.col("doc_id") % 4 == 0
    rows = by_id(context_tree.score_texts(documents(spark, texts), held_out))
    tokens = {k: [*words(text), "\n"] for k, text in enumerate(texts, 1)}
    counts = Counter(t for k, each in tokens.items() if k % 4 for t in each)
    total, distinct = sum(counts.values()), len(counts)
    for k, each in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in each)
        assert math.isclose(rows[k]["base_score"], base, rel_tol=1e-9)
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(each), sum(counts[t] > 0 for t in each))
        assert rows[k]["train_tokens"] == total and rows[k]["score"] < 0
    assert context_tree.score_texts(documents(spark, ["a"]).limit(0), held_out).count() == 0


def test_text_scores_depend_on_the_order_of_words(spark):
    ordered = "alder birch cedar dogwood elm fir " * 5
    shuffled = "fir cedar elm alder dogwood birch " * 5
    rows = by_id(context_tree.score_texts(documents(spark, [ordered] * 20 + [ordered, shuffled]), F.col("doc_id") > 20))
    assert math.isclose(rows[21]["base_score"], rows[22]["base_score"], rel_tol=1e-9)
    assert rows[21]["score"] > rows[22]["score"] + 5


def test_text_scores_equal_a_plain_context_tree(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "WORDS_SPELLED_AT_ONCE", 50)
    texts = [None, "", "a", "É b", *(prose(k, 30) for k in range(12))]
    depth, held_out = context_tree.DEPTH, {3, 8, 12}
    spelled = [b"\n" * depth + "".join(w + " " for w in words(text)).encode() + b"\n" for text in texts]
    counts, longer = {}, {}  # by context and the bits of the byte decided before

    def decisions(byte):
        bits = f"{byte:08b}"
        return [(bits[:k], bits[k]) for k in range(8)]

    for k, text in enumerate(spelled, 1):
        for i in range(depth, len(text) if k not in held_out else 0):
            for known, bit in decisions(text[i]):
                for d in range(depth + 1):
                    counts.setdefault((text[i - d:i], known), Counter())[bit] += 1
                    if d:
                        longer.setdefault((text[i - d + 1:i], known), set()).add((text[i - d:i], known))

    def block(node):
        n = counts[node]
        return sum(math.lgamma(n[bit] + 0.5) - math.lgamma(0.5) for bit in "01") - math.lgamma(n.total() + 1)

    @functools.cache
    def weighted(node):
        if len(node[0]) == depth:
            return block(node)
        return np.logaddexp(block(node), sum(map(weighted, longer[node]))) - math.log(2)

    def chance(text, i, known, bit, d=0):
        node = text[i - d:i], known
        n = counts.get(node, Counter())
        own = (n[bit] + 0.5) / (n.total() + 1)
        if d == depth or (text[i - d - 1:i], known) not in counts:
            return own
        trust = math.exp(block(node) - math.log(2) - weighted(node))
        return trust * own + (1 - trust) * chance(text, i, known, bit, d + 1)

    rows = by_id(context_tree.score_texts(documents(spark, texts).repartition(3), F.col("doc_id").isin(held_out)))
    for k, text in enumerate(spelled, 1):
        score = sum(math.log10(chance(text, i, *step)) for i in range(depth, len(text)) for step in decisions(text[i]))
        assert math.isclose(rows[k]["score"], score, rel_tol=1e-6)
        assert math.isclose(rows[k]["bits_per_byte"], -score * math.log2(10) / (len(text) - depth), rel_tol=1e-6)
