"""Range labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(col: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label ``col`` by half-open ranges: below edges[0] is labels[0], from
    edges[i-1] to below edges[i] is labels[i], from the last edge up is the last
    label. Null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    expr = F.when(col < edges[0], F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(col < edge, F.lit(label))
    return expr.when(col.isNotNull(), F.lit(labels[-1]))
