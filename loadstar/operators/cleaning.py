"""Cleaning steps and first-row-per-key splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadstar.functions.text import strip, title_case


def drop_duplicate_rows(df: DataFrame, order_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the first row (smallest ``order_col``) of each group of rows equal in
    ``columns`` (default: all but ``order_col``); nulls compare equal.

    Plans as one hash aggregate with a map-side partial step, so large groups
    of copies shrink before the shuffle.
    """
    columns = list(columns or [c for c in df.columns if c != order_col])
    kept = df.groupBy(*columns).agg(F.min(order_col).alias(order_col))
    return kept.select(*df.columns)


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def strip_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Strip outer whitespace from every string column (or the given ones)."""
    columns = string_columns(df) if columns is None else list(columns)
    return df.withColumns({c: strip(F.col(c)) for c in columns})


def title_case_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Title-case the given text columns (letters after non-letters upper-cased)."""
    return df.withColumns({c: title_case(F.col(c)) for c in columns})


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns with the given values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def null_sentinel(col: Column, value) -> Column:
    """Null where ``col`` equals the sentinel ``value``, else ``col``."""
    return F.nullif(col, F.lit(value))


def first_per_key(df: DataFrame, key: Sequence[str], order_col: str,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``key`` (a null key is a group of its own), taken
    whole from the row with the smallest ``order_col``.

    ``row_number() == 1`` lets Spark insert a per-task group limit before the
    shuffle, so a hot key sends one row per task, not all of its rows.
    """
    columns = list(columns or df.columns)
    window = Window.partitionBy(*key).orderBy(F.col(order_col).asc())
    ranked = df.select(*dict.fromkeys(list(columns) + [order_col])) \
        .withColumn("_rank", F.row_number().over(window))
    return ranked.filter(F.col("_rank") == 1).select(*columns)


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Shape ``df`` to a declared schema, in its column order.

    Present columns are cast to their declared type with ``try_cast`` (a value
    that does not fit becomes null and is left for the type checks; decimals
    round half away from zero). A column the input lacks takes its default,
    or null. A default fills an absent column only, never a null value.
    """
    defaults = defaults or {}
    columns = []
    for field in schema.fields:
        if field.name in df.columns:
            value = F.col(field.name).try_cast(field.dataType)
        else:
            value = F.lit(defaults.get(field.name)).cast(field.dataType)
        columns.append(value.alias(field.name))
    return df.select(*columns)
