"""Daily metrics kept current from batches of newly shipped log lines.

Under one base folder lie ``clickstream`` (curated lines by day and batch)
and ``funnel_daily``, ``event_rank`` and ``anomalies_keyed`` by day.  A batch
replaces its own lines only, so running it twice changes nothing and earlier
lines of the same day stay.  Only the days it touched are computed anew.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope import schemas
from ticketscope.functions.money import exact_sum
from ticketscope.operators.aggregates import count_where
from ticketscope.plans import curate, metrics
from ticketscope.sources.tables import unsorted_writes, write_table

BATCH = "batch_id"
METRICS = {
    "funnel_daily": schemas.ANALYTICS_TABLES["funnel_daily"][0],
    "event_rank": schemas.ANALYTICS_TABLES["event_rank"][0],
    "anomalies_keyed": schemas.ANALYTICS_TABLES["anomalies"][0],
}


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table stored by day.  An empty day text is stored as the default
    partition and reads back as NULL; no stored day is NULL."""
    return spark.read.schema(schema).parquet(path).withColumn("dt", F.coalesce("dt", F.lit("")))


def take_batch(
    raw_lines: DataFrame, batch_id: int, base: str, transactions: DataFrame, catalog: DataFrame, tenant: str
) -> list[str]:
    """Stores the lines of one numbered batch and refreshes the metrics of
    the days they fall on, which it returns.

    ``transactions`` and ``catalog`` are complete, curated tables, stored or
    checkpointed: every batch reads them, and plans that still hold their
    cleaning take the optimizer minutes.
    """
    spark = raw_lines.sparkSession
    curated = curate.curate_clickstream(raw_lines, tenant).withColumn(BATCH, F.lit(batch_id).cast("bigint"))
    write_table(curated, f"{base}/clickstream", ("dt", BATCH))
    stored = _read(spark, f"{base}/clickstream", curated.schema)
    days = [r["dt"] for r in stored.where(F.col(BATCH) == batch_id).select("dt").distinct().collect()]
    clicks = stored.where(F.col("dt").isin(days)).drop(BATCH)
    refreshed = (
        metrics.funnel_daily(clicks, sort=False),
        metrics.event_rank(clicks, transactions, catalog, sort=False),
        metrics.anomalies_keyed(clicks, transactions),
    )

    def store(name: str, rows: DataFrame) -> None:
        write_table(rows, f"{base}/{name}", ("dt",))

    # Side by side, so that one table's last tasks leave no cores idle.  The
    # outer setting holds until the last of them is written.
    with unsorted_writes(spark), ThreadPoolExecutor(len(METRICS)) as pool:
        list(pool.map(inheritable_thread_target(spark)(store), METRICS, refreshed))
    return days


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Per stored day: sessions, buying sessions, conversion rate, revenue of
    the shows viewed, and suspicious (address, page) pairs."""
    funnel, rank, keyed = (_read(spark, f"{base}/{name}", schema) for name, schema in METRICS.items())
    revenue = rank.groupBy("dt").agg(exact_sum(F.col("revenue_total")).cast("double").alias("_revenue"))
    suspicious = keyed.groupBy("dt").agg(count_where(F.col("is_anomaly")).alias("_pairs"))
    return funnel.join(revenue, "dt", "left").join(suspicious, "dt", "left").select(
        "dt",
        "sessions_total",
        "sessions_purchase",
        "conversion_rate",
        F.coalesce("_revenue", F.lit(0.0)).alias("revenue_total"),
        F.coalesce("_pairs", F.lit(0)).alias("suspicious_pairs"),
    )
