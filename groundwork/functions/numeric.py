"""Exact whole-number arithmetic.

Stored amounts and percentages are whole numbers rounded half away from zero.
Ratios are computed on integers, never through doubles or a rounded decimal
quotient, so the final rounding sees the exact value: ``29 / 200 * 100`` is
14.5 and gives 15.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from groundwork.schemas import WHOLE


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c) -> Column:
    """Round half away from zero to a whole number, typed decimal(38,0)."""
    return F.round(_col(c), 0).cast(WHOLE)


def to_whole(c) -> Column:
    """Cast an integer-valued column to decimal(38,0) without rounding."""
    return _col(c).cast(WHOLE)


def _rounded_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero, for den > 0, exactly."""
    n = num.cast(WHOLE)
    d = den.cast(WHOLE)
    # floor((2|n| + d) / 2d) by exact integer steps: subtracting the remainder
    # leaves a multiple of 2d, so the decimal division below is exact.
    x = (F.abs(n) * 2 + d).cast(WHOLE)
    y = (d * 2).cast(WHOLE)
    q = ((x - x % y).cast(WHOLE) / y).cast(WHOLE)
    return F.when(n < 0, -q).otherwise(q).cast(WHOLE)


def ratio(num, den, factor: int = 1) -> Column:
    """``num / den * factor`` when ``den > 0``, else 0, rounded to a whole number.

    A NULL or non-positive denominator gives 0; a NULL numerator over a
    positive denominator gives NULL.
    """
    n = _col(num).cast(WHOLE) * F.lit(factor).cast(WHOLE)
    d = _col(den)
    return F.when(d > 0, _rounded_quotient(n, d)).otherwise(F.lit(0).cast(WHOLE)).cast(WHOLE)


def mean(total, count) -> Column:
    """Mean from a sum and a count of non-NULL values; NULL when the count is 0."""
    c = _col(count)
    return F.when(c > 0, _rounded_quotient(_col(total), c)).cast(WHOLE)
