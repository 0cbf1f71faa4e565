"""Exact arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded to one decimal, halves away from zero.

    Both operands are non-negative counts. The rounding is done in integer arithmetic, so no
    binary fraction can tip a half: tenths = floor((20 n + d) / 2 d). A zero or NULL denominator
    gives NULL.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    a = F.lit(20) * n + d
    b = F.lit(2) * d
    tenths = (a - F.pmod(a, b)) / b
    return F.when(d > 0, tenths / F.lit(10.0))
