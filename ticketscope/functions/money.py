"""Exact money sums and rounded ratios.

Doubles summed in a different order give different last bits, which can flip
a half-up rounding.  Amounts are therefore summed as decimals (the shortest
decimal form of each double, so 8.75 stays 8.75) and rounded in decimal
arithmetic; only the final value is returned as a double.  Non-finite
amounts cannot be represented as decimals and add nothing; finite ones too
large for the decimal type can be summed apart (``beyond_money``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(30,8)"
# Inputs of a ratio; the quotient of two such decimals keeps 14 fraction digits.
RATIO_TYPE = "decimal(24,6)"


def as_money(c: Column) -> Column:
    """A double amount as an exact decimal; NaN and infinities become NULL."""
    return c.try_cast(MONEY_TYPE)


def beyond_money(c: Column) -> Column:
    """A finite amount too large for an exact decimal, else NULL.  Added up as
    doubles, next to the decimal sum of the others."""
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(finite & as_money(c).isNull(), c)


def exact_sum(c: Column) -> Column:
    """Aggregate: decimal sum of a double column (NULL when nothing was summed)."""
    return F.sum(as_money(c))


def ratio(num: Column, den: Column, scale: int = 4, default: Column | None = None) -> Column:
    """``num / den`` rounded half up to ``scale`` places.

    A zero or missing divisor gives ``default`` (NULL unless given).
    """
    n = num.cast(RATIO_TYPE)
    d = den.cast(RATIO_TYPE)
    value = F.round(F.try_divide(n, d), scale).cast("double")
    value = F.when(d != 0, value)
    return value if default is None else F.coalesce(value, default)
