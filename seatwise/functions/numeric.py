"""Exact arithmetic helpers for reported percentages and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unscaled(x: Column, scale: int) -> Column:
    """An exact decimal with ``scale`` digits as an integer-valued decimal(38,0)."""
    return (x * F.lit(10 ** scale)).cast("decimal(38,0)")


def round_ratio_half_away(num: Column, den: Column, digits: int = 2) -> Column:
    """Round ``num / den`` half away from zero to ``digits`` decimals, exactly.

    ``num`` and ``den`` must be integer-valued (bigint or decimal with scale 0). The
    quotient is never formed in floating point or at a truncated decimal scale, so
    values lying exactly on a rounding boundary round correctly. NULL when ``den`` is
    0 or NULL. The result is a double.
    """
    n = num.cast("decimal(38,0)") * F.lit(10 ** digits)
    d = den.cast("decimal(38,0)")
    sign = F.signum(n) * F.signum(d)
    x = (F.lit(2) * F.abs(n) + F.abs(d)).cast("decimal(38,0)")
    y = (F.lit(2) * F.abs(d)).cast("decimal(38,0)")
    # floor(x / y) for non-negative integers, exact: the remainder is exact in decimal.
    magnitude = ((x - x % y) / y).cast("decimal(38,0)")
    return F.when(d != 0, (sign * magnitude).cast("double") / F.lit(float(10 ** digits)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
