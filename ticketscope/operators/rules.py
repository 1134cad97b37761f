"""Rule tables: classification (first match wins) and threshold filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classify(rules: list[tuple[str, Column]], default: str) -> Column:
    """Name of the first rule whose condition holds, else ``default``.

    A NULL condition counts as not holding.
    """
    expr = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def any_rule(conditions: list[Column]) -> Column:
    """True when any condition holds (NULL counts as false)."""
    out = F.lit(False)
    for c in conditions:
        out = out | F.coalesce(c, F.lit(False))
    return out


def matching(df: DataFrame, conditions: list[Column]) -> DataFrame:
    """Rows of an aggregated table meeting any of the thresholds."""
    return df.where(any_rule(conditions))
