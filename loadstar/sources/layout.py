"""Lay a table out for fast lookups and range scans.

Parquet has no indexes; readers skip data by row-group statistics and bloom
filters. Range-partitioning and sorting on the lookup columns makes the
min/max statistics of each file and row group narrow, and bloom filters
answer equality lookups on high-cardinality columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loadstar.sources.tables import write_once


def write_clustered(df: DataFrame, path: str, sort_cols: Sequence[str],
                    bloom_cols: Sequence[str] = (), partition_by: Sequence[str] = (),
                    num_partitions: int | None = None) -> bool:
    """Write ``df`` range-partitioned and sorted by ``sort_cols``, with bloom
    filters on ``bloom_cols`` and optional folder partitions."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(partition_by) + list(sort_cols)
    laid_out = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    bloom = {f"parquet.bloom.filter.enabled#{c}": "true" for c in bloom_cols}
    return write_once(laid_out, path, partition_by, bloom)
