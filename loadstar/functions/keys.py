"""Keys and cell values as text for violation reports, and whole rows as digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def value_text(col: Column) -> Column:
    """A value as text: integers in decimal, dates as YYYY-MM-DD, decimals with
    their scale, text as is."""
    return col.cast("string")


def key_text(cols: Sequence[str], sep: str = "|") -> Column:
    """Key parts as text joined by ``sep``; a null part is written as ''."""
    return F.concat_ws(sep, *[F.coalesce(value_text(F.col(c)), F.lit("")) for c in cols])


def row_digest(cols: Sequence[str]) -> Column:
    """128 bits that stand for the values of a row: equal for equal rows, with nulls equal to each other and
    different from any value. Two hashes with different seeds are grouped and moved as plain numbers. A hash
    passes over nulls, so the places of the nulls are hashed first, as one number for each 62 columns."""
    nulls = [sum((F.col(c).isNull().cast("bigint") * F.lit(1 << k) for k, c in enumerate(cols[start:start + 62])),
                 F.lit(0).cast("bigint")) for start in range(0, len(cols), 62)]
    return F.struct(*[F.xxhash64(F.lit(seed), *nulls, *cols).alias(f"hash_{seed}") for seed in (1, 2)])
