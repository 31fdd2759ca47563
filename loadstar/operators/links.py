"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.sources.tables import stage


def _to_the_end(steps: DataFrame) -> DataFrame:
    """Follows every step (``_at`` to a smaller or the same ``_to``) until it leads nowhere
    else; each pass doubles the steps taken."""
    while True:
        ahead = steps.select(F.col("_at").alias("_to"), F.col("_to").alias("_end"))
        further = stage(steps.join(ahead, "_to").select(
            "_at", F.col("_end").alias("_to"), (F.col("_end") < F.col("_to")).alias("_moved")), "steps")
        steps = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return steps


def linked_groups(links: DataFrame, node: str, key: str) -> DataFrame:
    """``node`` and ``group_id``, the smallest node it is linked with through any chain of
    shared keys. ``links`` has a row for each node and key; rows that lack one link
    nothing. Nodes that share no key are not listed.

    Nodes of a key are linked with its smallest node only, never with each other, so a
    key that very many nodes share costs one row a node. In each pass all nodes
    with a smaller neighbour merge into the one their steps end at, and only
    keys that still join several groups go on to the next pass.
    """
    held = stage(links.select(F.col(node).alias("_at"), F.col(key).alias("_key")).dropna().distinct(), "links")
    groups = None
    while True:
        lowest = held.groupBy("_key").agg(F.min("_at").alias("_low"), F.max("_at").alias("_high")).where("_low < _high")
        shared = stage(held.join(lowest.drop("_high"), "_key"), "shared-keys")
        steps = _to_the_end(stage(shared.groupBy("_at").agg(F.min("_low").alias("_to")), "steps"))
        if groups is None:
            groups = steps.select(F.col("_at").alias(node), F.col("_to").alias("group_id"))
        elif steps.isEmpty():
            return groups
        else:
            groups = stage(groups.join(steps, F.col("group_id") == F.col("_at"), "left").select(
                node, F.coalesce("_to", "group_id").alias("group_id")), "groups")
        held = stage(shared.join(steps, "_at").select(F.col("_to").alias("_at"), "_key").distinct(), "links")
