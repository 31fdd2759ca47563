"""Scores by rank among all rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.operators.keys import add_surrogate_key


def add_rank_scores(df: DataFrame, scores: Mapping[str, str], best: int = 5) -> DataFrame:
    """Adds, for each new column name in ``scores``, the score of the column it maps to.

    A score is 1 plus the whole part of ``best`` times the share of rows with a
    lower value; null is lower than every value, and equal values score alike.
    ``df`` is read several times, so pass a stored table.

    The rows are sorted over all tasks and numbered; a score only needs the
    ``best - 1`` values at which it rises, so nothing is joined back.
    """
    rows = df.count()
    rises = [-(-step * rows // best) for step in range(1, best)]
    for name, value in scores.items():
        numbered = add_surrogate_key(df.select(value).orderBy(F.col(value).asc_nulls_first()), "_place")
        at = {row["_place"]: row[value] for row in numbered.where(F.col("_place").isin(rises)).collect()}
        score = F.lit(1)
        for bound in (at[place] for place in rises if rows):
            higher = F.col(value).isNotNull() if bound is None else F.coalesce(F.col(value) > F.lit(bound), F.lit(False))
            score = score + higher.cast("int")
        df = df.withColumn(name, score)
    return df
