"""Aggregates, top-k and the time-window join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def conditional_counts(df: DataFrame, keys: Sequence[str], preds: Mapping[str, Column]) -> DataFrame:
    """Several filtered counts in one aggregate, per group or over the whole table."""
    aggs = [F.count_if(pred).alias(name) for name, pred in preds.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per value of ``column``; null is a group of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def column_ranges(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: min_<c> and max_<c> for each column; nulls ignored."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank. Spark plans the
    limit as a per-task top-n followed by one small merge."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def join_null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``on`` where null matches null (a null key is a group like any other)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in on]
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in on])


def window_cover(windows: DataFrame, points: DataFrame, key: str, group: Sequence[str],
                 start: str, width: str, time: str, point_id: str,
                 bucket_width: int) -> DataFrame:
    """Which points fall inside at least one window of their key, per group.

    ``windows`` holds (key, *group, start, width): the closed interval
    [start, start + width]. ``points`` holds (key, time, point_id). Returns
    the distinct (key, *group, point_id) with start <= time <= start + width
    for some window of the same key and group.

    No window/point pairs are formed. Windows of one (key, group) with the
    same width whose starts fall in the same slot of ``width`` hours overlap
    each other, so they are first merged by a partial aggregate into one
    interval [min start, max start + width]. Merged intervals are then spread over fixed
    ``bucket_width`` time buckets and equi-joined with the points on (key,
    bucket): each point meets only the few intervals near it, however many
    windows and points a single hot key has.
    """
    w = F.greatest(F.col(width), F.lit(1))
    merged = (windows
              .withColumn("_slot", F.floor(F.col(start) / w))
              .groupBy(key, *group, width, "_slot")
              .agg(F.min(start).alias("_lo"), F.max(start).alias("_last"))
              .withColumn("_hi", F.col("_last") + F.col(width)))
    spread = merged.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / bucket_width),
                                        F.floor(F.col("_hi") / bucket_width))))
    located = points.select(key, time, point_id).withColumn(
        "_bucket", F.floor(F.col(time) / bucket_width))
    hits = (spread.join(located, [key, "_bucket"], "inner")
            .filter((F.col(time) >= F.col("_lo")) & (F.col(time) <= F.col("_hi"))))
    return hits.select(key, *group, point_id).distinct()


def _near(windows: DataFrame, points: DataFrame, key: str, start: str, width: str,
          time: str, bucket_width: int) -> tuple[DataFrame, DataFrame, Column]:
    """The windows spread over the fixed time buckets they cover, the points with
    their one bucket, and the condition under which a point lies in a window."""
    spread = windows.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col(start) / bucket_width),
                                        F.floor((F.col(start) + F.col(width)) / bucket_width))))
    located = points.withColumnRenamed(key, "_point_key") \
        .withColumn("_point_bucket", F.floor(F.col(time) / bucket_width))
    inside = ((F.col(key) == F.col("_point_key")) & (F.col("_bucket") == F.col("_point_bucket"))
              & (F.col(time) >= F.col(start)) & (F.col(time) <= F.col(start) + F.col(width)))
    return spread, located, inside


def window_pairs(windows: DataFrame, points: DataFrame, key: str, start: str, width: str,
                 time: str, bucket_width: int) -> DataFrame:
    """Every (window, point) pair of the same key with start <= time <= start + width.

    Windows and points are joined on (key, time bucket); a point sits in one
    bucket, so each pair appears once and a hot key is split across its
    buckets. Windows keep all their columns; points contribute theirs.
    """
    spread, located, inside = _near(windows, points, key, start, width, time, bucket_width)
    return spread.join(located, inside).drop("_bucket", "_point_bucket", "_point_key")


def windows_without_points(windows: DataFrame, points: DataFrame, key: str, start: str, width: str,
                           time: str, window_id: str, bucket_width: int) -> DataFrame:
    """The windows that hold no point of their key, found without forming pairs."""
    spread, located, inside = _near(windows, points, key, start, width, time, bucket_width)
    return windows.join(spread.join(located, inside, "left_semi").select(window_id), window_id, "left_anti")
