"""Text quality by weak supervision.

Rules look at simple measures of a text and vote good or bad, or abstain. How
far each rule can be trusted is estimated from the rules' agreement over all
documents by expectation-maximisation, and each document gets the posterior
probability that it is good. A single failed rule therefore need not sink a
document. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstar.llm.batches import read_documents, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: The vote of each rule: bad where the first condition holds, good where the
#: second does, else none. A rule without a second condition never votes good.
RULES = {
    "word_length": ("word_chars < 3 * n_words or word_chars > 12 * n_words",
                    "word_chars between 4 * n_words and 9 * n_words"),
    "marks": ("n_marks > 0.08 * word_chars", "n_marks < 0.05 * word_chars"),
    "symbols": ("n_symbols > 0.1 * n_words", None),
    "capitals": ("n_capitals > 0.3 * word_chars", None),
    "shouting": ("n_exclamations > 0.2 * n_words", None),
    "repeated_lines": ("n_dup_lines > 0.3 * n_lines and n_dup_lines > 2", None),
    "repeated_phrases": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    "sentences": ("n_stops * 100 < n_words", "n_stops * 50 > n_words"),
}
BAD, NONE, GOOD = -1, 0, 1
#: Chances of each vote on good and on bad texts that are assumed beforehand,
#: with the weight of this share of the documents.
ASSUMED = {BAD: (0.02, 0.4), NONE: (0.49, 0.4), GOOD: (0.49, 0.2)}
ASSUMED_WEIGHT = 0.05


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more.

    Each window is a hash with its place in the low bits. Once sorted, equal
    windows are neighbours; they are compared word by word before they count.
    """
    def within(low: Column) -> Column:
        # ``low`` has all the bits set that a place can need.
        def place(x: Column) -> Column:
            return x.bitwiseAND(low).cast("int")

        def window(start: Column) -> list[Column]:
            return [F.get(words, start + k) for k in range(3)]

        def same(x: Column, y: Column) -> Column:
            return (x.bitwiseOR(low) == y.bitwiseOR(low)) & (
                F.array(*window(place(x))) == F.array(*window(place(y))))

        windows = F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(words) - 3), lambda k: F.xxhash64(*window(k)).bitwiseOR(low) - low + k))
        repeated = _let(windows, lambda s: F.filter(
            s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("covered"))
        return F.aggregate(F.sort_array(F.transform(repeated, place)), start, lambda done, at: F.struct(
            at.alias("last"), (done.covered + F.least(F.lit(3), at - done["last"])).alias("covered")),
            lambda done: done.covered)

    low_bits = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1
    return F.when(F.size(words) > 3, _let(low_bits, within)).otherwise(0)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Counts of every row's whole text: words (stretches without white space),
    characters in them, symbols, capitals, exclamation marks, full stops, all
    characters but letters, digits and white space, lines
    with a word, those equal to an earlier one, and words in repeated
    three-word windows. A null or empty text has zeros."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = _let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    of_lines = _let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = {name: F.regexp_count(text, F.lit(pattern)) for name, pattern in (
        ("n_symbols", SYMBOLS), ("n_capitals", "[A-Z]"), ("n_exclamations", "!"), ("n_stops", "[.?]"),
        ("n_marks", r"[^\p{L}\p{N}\s]"))}
    measured = docs.select("doc_id", of_words.alias("w"), of_lines.alias("l"), *(c.alias(n) for n, c in counts.items()))
    return measured.select("doc_id", *(F.col(name).cast("long").alias(name.split(".")[-1]) for name in (
        "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines",
        "n_capitals", "n_exclamations", "n_stops", "n_marks")))


def vote(name: str) -> Column:
    bad, good = RULES[name]
    return F.when(F.expr(bad), BAD).when(F.expr(good or "false"), GOOD).otherwise(NONE)


class Trust(NamedTuple):
    """What the votes say: the log odds of a good text before any vote, and what each vote adds."""
    prior: float
    weights: dict[str, dict[int, float]]


def estimate_trust(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> Trust:
    """Expectation-maximisation over how often each combination of votes occurs.

    There are at most three to the number of rules combinations, whatever the
    number of documents. For either class, each rule has its own chance of each
    vote; the first guess trusts every bad vote. A bad vote never speaks for a
    text and a good vote never against it.
    """
    good = [0.1 if BAD in votes else 0.9 for votes, _ in patterns]
    total = sum(n for _, n in patterns)
    weight = ASSUMED_WEIGHT * total
    trust = Trust(0.0, {name: {} for name in RULES})
    for _ in range(rounds if total else 0):
        mass = {GOOD: sum(g * n for g, (_, n) in zip(good, patterns, strict=True))}
        mass[BAD] = total - mass[GOOD]
        weights = {}
        for k, name in enumerate(RULES):
            chance = {}
            for value in (BAD, NONE, GOOD):
                n_good = sum(g * n for g, (votes, n) in zip(good, patterns, strict=True) if votes[k] == value)
                n_all = sum(n for votes, n in patterns if votes[k] == value)
                on_good, on_bad = (weight * share for share in ASSUMED[value])
                chance[value] = ((n_good + on_good) / (mass[GOOD] + weight),
                                 (n_all - n_good + on_bad) / (mass[BAD] + weight))
            odds = {value: math.log(a / b) for value, (a, b) in chance.items()}
            weights[name] = {BAD: min(odds[BAD], 0.0), NONE: 0.0, GOOD: max(odds[GOOD], 0.0)}
        trust = Trust(math.log((mass[GOOD] + 1) / (mass[BAD] + 1)), weights)
        good = [1 / (1 + math.exp(-max(-700.0, trust.prior + sum(
            weights[name][value] for name, value in zip(RULES, votes, strict=True))))) for votes, _ in patterns]
    return trust


def judge_quality(docs: DataFrame, good_from: float = 0.5, fewest_words: int = 50) -> DataFrame:
    """The measures of every row with its probability of being good.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (fewer than
    ``fewest_words`` words, or over half of them in repeated phrases), ``kept``
    and ``quality``, the posterior probability. Texts are kept from
    ``good_from`` on unless they failed the base rule; null and empty texts fail
    it. One row per input row, repeated or null ids included; only ``doc_id``
    and ``text`` are read.
    """
    measured = stored(measure_texts(docs), "text-measures")
    votes = [vote(name).alias(name) for name in RULES]
    patterns = measured.select(*votes).groupBy(*RULES).count().collect()
    trust = estimate_trust(sorted((tuple(row[:-1]), row[-1]) for row in patterns))
    odds = F.lit(trust.prior)
    for name, weights in trust.weights.items():
        odds += F.when(vote(name) == BAD, weights.get(BAD, 0.0)).when(
            vote(name) == GOOD, weights.get(GOOD, 0.0)).otherwise(0.0)
    failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (quality >= good_from)).alias("kept"), quality.alias("quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_quality(read_documents(spark, data_dir))
