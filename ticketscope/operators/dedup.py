"""Deterministic deduplication by business key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Keeps one row per key: the smallest by the remaining columns in order.

    Planned as an aggregate with a map-side partial step, so a key repeated
    many times is collapsed before the shuffle.  The choice depends only on
    the rows, never on their arrival order, so a recomputed partition after an
    executor loss picks the same row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    picked = df.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("_row"))
    return picked.select(*[F.col(c) for c in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)
