"""Stored tables: commit-once writes, year partitions and pruned range reads.

Tables are Parquet folders. A write is committed when Spark's commit protocol
has written ``_SUCCESS``; a job that is stopped and started again skips
committed tables, so a rerun neither duplicates nor loses rows. Nothing here
deletes a folder it did not create in the same call.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstar.session import new_output_dir

YEAR_PARTITION = "year_partition"
DEFAULT_PARTITION = "default"
DEFAULT_YEARS = (2024, 2025, 2026)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (Spark wrote ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Finished writes right below ``path``, by name."""
    fs, hpath = _fs_path(spark, path)
    found = [status.getPath() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return sorted(str(child.toString()) for child in found
                  if not child.getName().startswith((".", "_")) and is_committed(spark, str(child.toString())))


def _holds_data(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(not status.getPath().getName().startswith(("_", "."))
               for status in fs.listStatus(hpath))


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = (),
               options: dict[str, str] | None = None) -> bool:
    """Write ``df`` to ``path`` unless an earlier run already committed it.

    Returns True when it wrote. The rows go to a hidden folder of this attempt
    beside ``path``, which takes its place in one rename. So a write that stops
    at any point leaves nothing that a rerun could count twice, and the rerun
    starts afresh. A folder that holds data without a commit marker comes from
    elsewhere; it is reported, not touched.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if is_committed(spark, path):
        return False
    if _holds_data(spark, path):
        raise RuntimeError(f"{path} holds data that no finished write left; move it aside and rerun")
    parent, _, name = path.rpartition("/")
    attempt = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"
    writer = df.write.options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(attempt)
    _publish(spark, attempt, path)
    return True


def stage(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a fresh folder in the shared work folder and read from
    there: later steps read only the columns they need and repeat no work."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _publish(spark: SparkSession, attempt: str, path: str) -> None:
    fs, source = _fs_path(spark, attempt)
    _, final = _fs_path(spark, path)
    if not fs.exists(final):
        moved = fs.rename(source, final)
    else:
        # Only unread leftovers of a dead writer are there: the marker goes last.
        children = sorted((status.getPath() for status in fs.listStatus(source)),
                          key=lambda child: child.getName() == "_SUCCESS")
        moved = all([fs.rename(child, _fs_path(spark, f"{path}/{child.getName()}")[1]) for child in children])
    if not moved:
        raise RuntimeError(f"{path} could not be put in place of {attempt}")


def year_partition(date_col: str, years: Sequence[int] = DEFAULT_YEARS):
    """'2024', '2025', ... for dates in a declared year (1 January to the next
    1 January), else 'default', which also takes null dates."""
    year = F.year(F.col(date_col))
    return F.when(year.isin(*years), year.cast("string")).otherwise(F.lit(DEFAULT_PARTITION))


def with_year_partition(df: DataFrame, date_col: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    return df.withColumn(YEAR_PARTITION, year_partition(date_col, years))


def write_by_year(df: DataFrame, path: str, date_col: str,
                  years: Sequence[int] = DEFAULT_YEARS) -> bool:
    """Write ``df`` partitioned by the year of ``date_col`` with a default partition.

    """
    return write_once(with_year_partition(df, date_col, years), path, [YEAR_PARTITION])


def partitioned_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(YEAR_PARTITION, T.StringType(), True)])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; for year-partitioned tables pass the schema of the
    data columns and the partition column is added as text."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_by_year(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_table(spark, path, partitioned_schema(schema))


def partitions_for_range(start: datetime.date, end: datetime.date,
                         years: Sequence[int] = DEFAULT_YEARS) -> list[str]:
    """Partition values that can hold dates in [start, end)."""
    if end <= start:
        return []
    last = end - datetime.timedelta(days=1)
    wanted = [str(y) for y in years if start.year <= y <= last.year]
    outside = start.year < min(years) or last.year > max(years)
    return wanted + ([DEFAULT_PARTITION] if outside else [])


def read_date_range(spark: SparkSession, path: str, schema: T.StructType, date_col: str,
                    start: datetime.date, end: datetime.date,
                    years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Rows with start <= date_col < end, reading only the partitions that can
    hold them: the filter on the partition column prunes folders at planning
    time, and the date filter is pushed into the Parquet scan."""
    table = read_by_year(spark, path, schema)
    parts = partitions_for_range(start, end, years)
    return (table.filter(F.col(YEAR_PARTITION).isin(*parts))
            .filter((F.col(date_col) >= F.lit(start)) & (F.col(date_col) < F.lit(end))))


def partition_counts(spark: SparkSession, path: str, schema: T.StructType,
                     years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Rows per partition, every declared partition listed (zero when empty)."""
    names = [str(y) for y in years] + [DEFAULT_PARTITION]
    declared = spark.createDataFrame([(n,) for n in names], "partition_name string")
    counts = read_by_year(spark, path, schema).groupBy(
        F.col(YEAR_PARTITION).alias("partition_name")).agg(F.count(F.lit(1)).alias("row_count"))
    return declared.join(counts, "partition_name", "left").select(
        "partition_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def upsert_year_partitions(spark: SparkSession, path: str, schema: T.StructType,
                           incoming: DataFrame, key: Sequence[str], date_col: str,
                           years: Sequence[int] = DEFAULT_YEARS) -> None:
    """Replace or add rows of ``incoming`` (one per key) in a year-partitioned table.

    Only partitions holding a replaced row or receiving a new row are
    rewritten (dynamic partition overwrite); the others are not touched. Keys
    match null-safely, so a null key is one group like any other. Applying the
    same rows again gives the same table.
    """
    stored = read_by_year(spark, path, schema)
    arriving = with_year_partition(incoming.select(*schema.fieldNames()), date_col, years)
    keys = arriving.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    match = [stored[k].eqNullSafe(keys[f"_k_{k}"]) for k in key]
    replaced = stored.join(keys, match, "left_semi")
    # At most one name per declared year and the default partition.
    touched = [row[0] for row in replaced.select(YEAR_PARTITION).union(
        arriving.select(YEAR_PARTITION)).distinct().collect()]
    kept = stored.filter(F.col(YEAR_PARTITION).isin(*touched)).join(keys, match, "left_anti")
    # Materialize before writing: the new partitions are computed from the
    # folder being rewritten.
    staged = kept.unionByName(arriving).checkpoint(eager=True)
    filled = {row[0] for row in staged.select(YEAR_PARTITION).distinct().collect()}
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(YEAR_PARTITION).parquet(path))
    for name in sorted(set(touched) - filled):
        _retire_partition(spark, path, name)


def _retire_partition(spark: SparkSession, path: str, name: str) -> None:
    """Hide a partition whose rows have all moved elsewhere; an overwrite only
    replaces partitions that receive rows. Its files stay under a hidden name."""
    fs, folder = _fs_path(spark, f"{path}/{YEAR_PARTITION}={name}")
    if fs.exists(folder) and not fs.rename(folder, _fs_path(
            spark, f"{path}/.{YEAR_PARTITION}-{name}-{uuid.uuid4().hex[:12]}")[1]):
        raise RuntimeError(f"partition {name} of {path} could not be retired")
