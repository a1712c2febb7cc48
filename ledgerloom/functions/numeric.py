"""Exact rounding of ratios.

Money is held as decimals and ratios are rounded half away from zero in
integer arithmetic, so results do not depend on floating-point summation
order or on an engine's tie-breaking rule for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _round_int_quotient(n: Column, d: Column) -> Column:
    """round(n / d) half away from zero, for integer-valued n and d > 0."""
    n = n.cast(_INT)
    d = d.cast(_INT)
    a = F.abs(n) * 2 + d
    b = d * 2
    q = ((a - F.pmod(a, b)) / b).cast(_INT)
    return F.when(n < 0, -q).otherwise(q)


def round_div(num: Column, den: Column, digits: int, num_scale: int = 0,
              factor: int = 1) -> Column:
    """``round(factor * num / den, digits)`` half away from zero, as a double.

    ``num`` is an integer or a decimal with ``num_scale`` decimals; ``den`` a
    count.  A NULL or zero denominator gives NULL.
    """
    n = num * F.lit(factor * 10 ** (digits + num_scale))
    d = den.cast("long") * F.lit(10 ** num_scale)
    q = _round_int_quotient(n, d)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        q.cast("double") / F.lit(float(10 ** digits)))


def pct(part: Column, whole: Column, digits: int) -> Column:
    """100 * part / whole, rounded half away from zero to ``digits`` places."""
    return round_div(part, whole, digits, factor=100)


def exact_mean(total: Column, count: Column, digits: int, scale: int = 2) -> Column:
    """Mean of decimals from their exact sum and count, rounded half away from zero."""
    return round_div(total, count, digits, num_scale=scale)
