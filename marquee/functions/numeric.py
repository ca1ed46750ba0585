"""Exact means of one-decimal ratings, and half-up rounding.

Ratings carry one decimal, so a sum of ``round(rating * 10)`` is an exact
integer.  Rounding that integer mean with integer arithmetic gives the same
answer on every engine and every partitioning; a floating-point average can
land either side of a half.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tenths(c: str | Column) -> Column:
    """A one-decimal value as an exact count of tenths (NULL stays NULL)."""
    return F.round(_col(c) * 10).cast("bigint")


def half_up_mean(tenths_total: str | Column, count: str | Column, digits: int) -> Column:
    """Mean of one-decimal values from their total in tenths, rounded half up.

    With ``T`` tenths over ``n`` values and ``s = 10 ** (digits - 1)``, the
    rounded mean in units of ``10 ** -digits`` is ``floor((2sT + n) / 2n)``.
    The numerator minus its remainder is an exact multiple of the
    denominator, so the division below is exact.  NULL when ``n`` is 0.
    """
    t = _col(tenths_total).cast("bigint")
    n = _col(count).cast("bigint")
    num = F.lit(2 * 10 ** (digits - 1)) * t + n
    den = F.lit(2) * n
    units = ((num - F.pmod(num, den)) / den).cast("bigint")
    return F.when(n > 0, units / F.lit(float(10**digits)))


def exact_mean(tenths_total: str | Column, count: str | Column) -> Column:
    """Unrounded mean from a total in tenths: one correctly rounded division."""
    t = _col(tenths_total).cast("double")
    n = _col(count).cast("double")
    return F.when(n > 0, t / (n * F.lit(10.0)))


def round_half_up(c: str | Column, digits: int, tolerance: float = 1e-9) -> Column:
    """Round half up a value computed with limited precision.

    ``tolerance`` absorbs the error of a value that is mathematically on a
    half but was computed a hair below it.
    """
    p = float(10**digits)
    return F.floor(_col(c) * F.lit(p) + F.lit(0.5 + tolerance)) / F.lit(p)
