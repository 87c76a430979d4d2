"""Exact ratios.

Shares and means are reported rounded half away from zero.  Spark's decimal
division keeps only a limited number of places before the final ``round``, and
doubles misround ties, so :func:`rounded_ratio` works on unscaled integers:

    round(factor * n / d, s) = sign * floor((2 * |n| * factor * 10^s + |d|) / (2 * |d|)) / 10^s

The integral division is Spark's ``div``; nothing leaves the JVM and the result
is exact for any operands that fit in ``decimal(38,0)`` after scaling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column, places: int) -> Column:
    # An exact value with at most `places` decimals, as a whole number of units.
    scaled = c * F.lit(10**places) if places else c
    return scaled.cast("decimal(38,0)")


def rounded_ratio(
    num: str | Column,
    den: str | Column,
    *,
    scale: int,
    factor: int = 1,
    places: int = 0,
    precision: int = 10,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` must be exact numbers (integers or decimals) with at
    most ``places`` decimal places.  The result is ``bigint`` for ``scale=0``
    and ``decimal(precision, scale)`` otherwise; it is NULL when either side is
    NULL or ``den`` is zero.
    """
    n = _unscaled(_col(num), places)
    d = _unscaled(_col(den), places)
    abs_n, abs_d = F.abs(n), F.abs(d)
    top = abs_n * F.lit(2 * factor * 10**scale) + abs_d
    quotient = F.call_function("div", top, abs_d * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative & (n != 0), -quotient).otherwise(quotient)
    if scale == 0:
        value = signed.cast("bigint")
    else:
        value = (signed.cast("decimal(38,0)") / F.lit(10**scale)).cast(
            f"decimal({precision},{scale})"
        )
    return F.when(d != 0, value)
