"""Distributed dense rank over a whole table.

``dense_rank().over(Window.orderBy(...))`` without a partition moves every row
into a single task.  Here the distinct values are range-partitioned by a
global sort, ranked inside each partition, and shifted by the number of
distinct values in earlier partitions (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope.sources.tables import shared_dir


def dense_rank(df: DataFrame, value: str, out: str, descending: bool = True) -> DataFrame:
    """Adds ``out``: 1 plus the number of distinct ``value``s ranked before this one.

    NULL values get a NULL rank.  ``df`` is stored first, so that it is
    computed once although it is read twice.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    order = F.col(value).desc() if descending else F.col(value).asc()
    values = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(order)
    # Stored once: both readings below must see the same partition numbers.
    values = values.withColumn("_part", F.spark_partition_id()).checkpoint()
    local = values.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(order))
    )
    sizes = values.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    ranks = local.join(F.broadcast(offsets), "_part").select(
        value, (F.col("_local") + F.col("_offset")).cast("int").alias(out)
    )
    return df.join(ranks, value, "left").select(*df.columns, out)
