"""Exact decimal rounding of ratios of whole numbers.

Rates are reported as decimals rounded half up (half away from zero for
negative values). Rounding a floating-point quotient gets ties wrong
(23/80 = 28.75 % must give 28.8), so the rounded value is computed with
integer arithmetic: for n / d with d > 0 and s decimals,
``q = floor((2 * |n| * 10^s + d) / (2 * d))`` and the result is
``sign(n) * q / 10^s``. The floor is taken exactly by subtracting the
remainder first, so the final division has no remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from workforge.functions.text import col_


def exact_floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for whole non-negative ``a`` and positive ``b``, exactly."""
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def half_up_ratio(num: str | Column, den: str | Column, precision: int, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals.

    ``num`` and ``den`` hold whole numbers. NULL when ``den`` is NULL or 0,
    and when the result does not fit ``decimal(precision, scale)``.
    """
    n = col_(num).cast("decimal(38,0)")
    d = col_(den).cast("decimal(38,0)")
    f = F.lit(10**scale).cast("decimal(38,0)")
    q = exact_floor_div(F.abs(n) * f * F.lit(2) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    value = signed / f
    return F.when(d > 0, value.try_cast(f"decimal({precision},{scale})"))
