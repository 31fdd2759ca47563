"""Profile a table before cleaning: size, copies, missing values, first values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadstar.functions.keys import row_digest
from loadstar.functions.numeric import round_div


def shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: row_count and column_count (the number of ``columns``)."""
    return df.agg(F.count(F.lit(1)).alias("row_count")) \
        .withColumn("column_count", F.lit(len(columns)).cast("int"))


def count_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: duplicate_rows, rows equal to an earlier row in every column.

    Nulls count as equal. Rows are grouped by digest, so a task holds two numbers
    for each different row instead of all its cells. The count per group is
    combined map-side, so a group of copies holding a third of the data costs
    one partial row per task, not a hot reducer.
    """
    groups = df.select(row_digest(columns).alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")
                      .alias("duplicate_rows"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name (lower case) and null_count, in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count") \
        .select(F.lower("column_name").alias("column_name"),
                F.col("null_count").cast("bigint").alias("null_count"))


def missing_share(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: missing_cells, missing_pct (per row, may exceed 100) and
    missing_cell_pct (per cell), both exact and rounded half away from zero."""
    missing = sum((F.col(c).isNull().cast("bigint") for c in columns), F.lit(0).cast("bigint"))
    totals = df.agg(F.coalesce(F.sum(missing), F.lit(0)).cast("bigint").alias("missing_cells"),
                    F.count(F.lit(1)).alias("rows"))
    return totals.select(
        "missing_cells",
        round_div(F.col("missing_cells"), F.col("rows"), 100, precision=20).alias("missing_pct"),
        round_div(F.col("missing_cells"), F.col("rows") * len(columns), 100, precision=20)
        .alias("missing_cell_pct"))


def first_distinct(df: DataFrame, column: str, order_col: str, n: int = 20) -> DataFrame:
    """The first ``n`` distinct values of ``column`` by first appearance.

    Columns: position (1..n), the value, first_<order_col>. The per-value
    minimum is a partial aggregate; only n rows reach the final sort.
    """
    first_name = f"first_{order_col}"
    firsts = df.groupBy(column).agg(F.min(order_col).alias(first_name))
    top = firsts.orderBy(first_name).limit(n)
    ranked = top.withColumn("position", F.row_number().over(Window.orderBy(first_name)).cast("int"))
    return ranked.select("position", column, first_name)


def value_conflicts(df: DataFrame, key, columns, table_name: str) -> DataFrame:
    """Per column: how many keys have rows holding more than one value of it
    (null counts as a value). Keeping the first row per key discards the
    other values; this says how often that happens.

    Columns: table_name, column_name, keys, keys_with_conflicts. One
    aggregate per key (map-side combined), then one small aggregate.
    """
    rows = F.count(F.lit(1))
    per_key = df.groupBy(*key).agg(*[
        ((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < rows))).alias(c) for c in columns])
    counted = per_key.agg(F.count(F.lit(1)).alias("keys"),
                          *[F.count_if(F.col(c)).alias(c) for c in columns])
    return counted.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("keys").alias("keys"), F.col(c).alias("keys_with_conflicts"))
        for c in columns])))


def column_profiles(df: DataFrame, columns: Sequence[str], accuracy: int = 15) -> DataFrame:
    """A profile of every column that can be added to others: column_name, row_count, null_count, min_length and
    max_length (characters of text columns, else null) and distinct_sketch.

    The sketch (HyperLogLog with 2^``accuracy`` registers, 32 KB by default) counts distinct non-null
    values with a standard error of about 0.6 per cent. One scan, one aggregate.
    """
    # A sketch leaves out empty text, so every value gets a prefix.
    text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
    length = {c: F.char_length(c) if c in text else F.lit(None).cast("int") for c in columns}
    figures = df.agg(F.count(F.lit(1)).alias("row_count"), *[F.struct(
        F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_count"), F.min(length[c]).alias("min_length"),
        F.max(length[c]).alias("max_length"), F.hll_sketch_agg(F.concat(F.lit("="), F.col(c).cast("string")), F.lit(accuracy)).alias("distinct_sketch")).alias(c)
        for c in columns])
    return figures.select("row_count", F.inline(F.array(*columns))).select(
        "column_name", "row_count", "null_count", "min_length", "max_length", "distinct_sketch")


def add_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles of several tables as one, per column; the tables are not read again."""
    return profiles.groupBy("column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"), F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"), F.hll_union_agg("distinct_sketch").alias("distinct_sketch"))
