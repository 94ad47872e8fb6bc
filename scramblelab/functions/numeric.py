"""Numeric expressions with exact rounding and null-strict minima."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def least_strict(*cols: Column) -> Column:
    """Least of the inputs, null when any input is null."""
    any_null = cols[0].isNull()
    for c in cols[1:]:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.least(*cols)).cast("int")


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor of ``num / den`` for integral columns with ``den > 0``."""
    n = num.cast("long")
    d = den.cast("long")
    exact = (n - F.pmod(n, d)).cast("decimal(38,0)") / d.cast("decimal(38,0)")
    return exact.cast("long")


def round_ratio_half_up(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half up to ``digits`` decimals, computed exactly.

    Null when ``den`` is zero or null.  Returns a double with ``digits``
    decimals (a long when ``digits`` is 0).
    """
    scale = 10 ** digits
    q = floor_div(num.cast("long") * (2 * scale) + den.cast("long"), den.cast("long") * 2)
    safe = F.when(den.isNotNull() & (den != 0), q)
    if digits == 0:
        return safe
    return (safe.cast("double") / F.lit(float(scale)))


def mean_half_up(total: Column, count: Column, digits: int = 4) -> Column:
    """Exact mean rounded half up; null when there is nothing to average."""
    return round_ratio_half_up(total, count, digits)
