"""Exact percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``n / d`` rounded half away from zero to two places, as a double.

    Computed in integers, ``sign(n) * ((|n| * 200 + d) div (2 d)) / 100``, so no
    binary rounding can move a value. NULL when ``d`` is 0 or NULL. Denominators are
    counts, so they are never negative.
    """
    n = _col(numerator).cast("decimal(38,0)")
    d = _col(denominator).cast("decimal(38,0)")
    cents = F.call_function(
        "div", F.abs(n) * F.lit(200) + d, F.nullif(d * F.lit(2), F.lit(0))
    )
    signed = F.when(n < 0, -cents).otherwise(cents)
    return (signed.cast("double") / F.lit(100.0)).cast("double")


def pct(numerator: Column | str, denominator: Column | str) -> Column:
    """``n * 100 / d`` rounded like :func:`rounded_ratio`, so that no value crosses a
    threshold (23 / 160 is 14.38, not 14.37)."""
    return rounded_ratio(_col(numerator).cast("decimal(36,0)") * F.lit(100), denominator)


def format_threshold(value: float | int) -> str:
    """A threshold written without trailing zeros: 2 -> '2', 2.5 -> '2.5'."""
    return format(Decimal(str(value)).normalize(), "f")
