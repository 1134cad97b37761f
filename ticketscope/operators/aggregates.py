"""Aggregate expressions shared by the products."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; a NULL condition adds nothing."""
    return F.count(F.when(cond, F.lit(1)))


def flag(cond: Column) -> Column:
    """Aggregate: 1 when ``cond`` holds on any row of the group, else 0."""
    return F.max(F.when(cond, F.lit(1)).otherwise(F.lit(0)))


def approx_rank(c: Column | str, p: float, accuracy: int = 10_000) -> Column:
    """Approximate percentile; the rank error is at most count / ``accuracy``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, p, accuracy)
