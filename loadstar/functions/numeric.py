"""Exact rounded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_div(num: Column, den: Column, factor: int = 1, scale: int = 2,
              precision: int = 10) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    Computed as an integer quotient, floor((2|n| + |d|) / (2|d|)), so no
    intermediate rounding can move the result: Spark's decimal division rounds
    its own quotient first, and float division is inexact (23/160 as a
    percentage must give 14.38). Null when ``den`` is 0 or either side is
    null. ``num`` and ``den`` may be integral or decimal.
    """
    scaled = (num * F.lit(factor * 10 ** scale)).cast("decimal(38,4)")
    den_abs = F.abs(den).cast("decimal(38,4)")
    top = F.lit(2) * F.abs(scaled) + den_abs
    bottom = F.lit(2) * den_abs
    whole = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    signed = F.when((scaled < 0) != (den < 0), -whole).otherwise(whole)
    value = signed * F.lit(Decimal(1).scaleb(-scale))
    return F.when(den != 0, value.cast(f"decimal({precision},{scale})"))
