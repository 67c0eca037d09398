"""Exact half-up rounding of count ratios.

Spark and other engines round doubles differently at ties (``round(57/800, 4)``
is 0.0713 in Spark and 0.0712 elsewhere), so ratios of counts are rounded on
integers: ``floor((2*n*10^d + m) / (2*m)) / 10^d``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _exact_floor_div(num: Column, den: Column) -> Column:
    # num - pmod(num, den) is a multiple of den, so the decimal quotient is exact
    whole = num - F.pmod(num, den)
    return (whole.cast("decimal(38,0)") / den.cast("decimal(38,0)")).cast("long")


def ratio_half_up(n: Column, m: Column, digits: int) -> Column:
    """``n / m`` rounded half up to ``digits`` decimals; null when ``m`` is 0 or null."""
    scale = 10 ** digits
    n = n.cast("long")
    m = m.cast("long")
    q = _exact_floor_div(F.lit(2) * n * F.lit(scale) + m, F.lit(2) * m)
    return F.when(m > 0, q / F.lit(float(scale)))


def ratio_half_up_or_zero(n: Column, m: Column, digits: int) -> Column:
    """As :func:`ratio_half_up`, but 0.0 when there is nothing to divide by."""
    return F.coalesce(ratio_half_up(n, m, digits), F.lit(0.0))


def round_accuracy(x: Column) -> Column:
    """Two-decimal half-up rounding used for accuracy values."""
    return F.floor(x * F.lit(100.0) + F.lit(0.5)) / F.lit(100.0)
