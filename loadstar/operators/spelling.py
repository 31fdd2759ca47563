"""Misspelt values: rare ones that one edit turns into a frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_edit(a: Column, b: Column) -> Column:
    """Whether one edit turns ``a`` into ``b``: a character inserted, deleted or
    replaced, or two neighbouring ones swapped."""
    swapped = F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
        F.substring(a, i + 2, F.char_length(a))) == b)
    return (F.levenshtein(a, b) == 1) | (a != b) & (F.char_length(a) == F.char_length(b)) & swapped


def _shortened(value: Column) -> Column:
    """The value and all that is left of it without one character."""
    return F.array_union(F.array(value), F.transform(F.sequence(F.lit(1), F.char_length(value)), lambda i: F.concat(
        F.substring(value, F.lit(1), i - 1), F.substring(value, i + 1, F.char_length(value)))))


def corrected(counts: DataFrame, value: str, rows: str, least_length: int = 5, times: int = 20) -> DataFrame:
    """Adds ``corrected`` to distinct values (``value``, not null) with their row counts (``rows``).

    A value of ``least_length`` characters or more is a misspelling of another
    one if that has at least ``times`` its rows and one edit lies between them; of several the one
    with most rows is meant, then the first by code point. Corrections are
    followed to a value that is no misspelling.

    Two values one edit apart share a spelling without one character, so an
    equi-join on these finds all candidates. As every correction leads to
    ``times`` as many rows, 16 steps reach the end, and each of four joins doubles the steps taken.
    """
    spelt = counts.where(F.char_length(value) > 0).select(
        F.col(value).alias("spelt"), F.col(rows).alias("n"), F.explode(_shortened(F.col(value))).alias("part"))
    meant = spelt.select(F.col("spelt").alias("meant"), F.col("n").alias("many"), "part")
    pairs = spelt.where(F.char_length("spelt") >= least_length).join(meant, "part").where(
        (F.col("many") >= times * F.col("n")) & one_edit(F.col("spelt"), F.col("meant")))
    best = pairs.groupBy("spelt").agg(F.min(F.struct(-F.col("many"), "meant")).alias("best"))
    steps = counts.join(best, F.col(value) == F.col("spelt"), "left").select(
        counts["*"], F.coalesce("best.meant", value).alias("corrected"))
    for _ in range(4):
        ahead = steps.select(F.col(value).alias("_from"), F.col("corrected").alias("_to"))
        steps = steps.join(ahead, F.col("corrected") == F.col("_from")).select(*counts.columns, F.col("_to").alias("corrected"))
    return steps
