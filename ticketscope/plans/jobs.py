"""Batch jobs: raw exports to curated tables, curated tables to analytics
tables, and the serving-database load.

Each job writes partitioned Parquet with dynamic partition overwrite (a
rerun replaces exactly the partitions it produces) and returns one row per
written table with the number of rows written, counted while writing.  The analytics job loads the serving database from the written
Parquet, so no product is computed twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticketscope import config, schemas
from ticketscope.functions.casts import empty_to_null
from ticketscope.plans import curate, metrics
from ticketscope.sources.sinks import JdbcTarget, to_serving, write_jdbc
from ticketscope.sources.tables import (
    clear_partitions,
    partition_filter,
    read_analytics,
    read_curated,
    read_newest,
    read_table,
    row_counts,
    write_analytics,
    write_curated,
    write_table,
)

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


@dataclass(frozen=True)
class RawInputs:
    """The four raw inputs of the curation job, already opened as DataFrames."""

    click_log: DataFrame
    show_catalog: DataFrame
    ad_campaigns: DataFrame
    ticket_transactions: DataFrame


def _counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` and the number of its rows, known once it has been written."""
    rows = Observation()
    return df.observe(rows, F.count(F.lit(1)).alias("rows")), rows


def run_curation(spark: SparkSession, raw: RawInputs, curated_base: str, tenant: str) -> DataFrame:
    """Writes the curated clickstream (by day and source), catalog (by
    category), campaigns (by channel) and transactions (by day and payment
    method).  The four writes run in order; each is atomic per partition."""
    products = {
        "clickstream": curate.curate_clickstream(raw.click_log, tenant),
        "events": curate.curate_catalog(raw.show_catalog),
        "campaigns": curate.curate_campaigns(raw.ad_campaigns),
        "transactions": curate.curate_transactions(raw.ticket_transactions),
    }
    written = {}
    for name, df in products.items():
        counted, rows = _counted(df)
        write_curated(counted, curated_base, name)
        written[name] = rows.get["rows"]
    return spark.createDataFrame(list(written.items()), COUNTS_SCHEMA)


#: Column that names a raw row of each table in the quarantine.
RECORD_IDS = {
    "clickstream": "session_id",
    "events": "event_id",
    "campaigns": "campaign_id",
    "transactions": "transaction_id",
}


def quarantine(spark: SparkSession, raw: RawInputs, base: str, tenant: str) -> DataFrame:
    """Sets aside every raw row that curation rejects, so that its owner can
    repair and resend it.

    Each table's rejected rows are stored as given, with their faulty
    ``fields``; a rerun replaces them.  Returns ``table_name``,
    ``record_id`` and ``fields`` of the stored rows.
    """
    rejected = curate.rejected_rows(raw.click_log, raw.show_catalog, raw.ad_campaigns, raw.ticket_transactions, tenant)
    listed = []
    for name, rows in rejected.items():
        write_table(rows, f"{base}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{base}/{name}")
        record = empty_to_null(F.col(RECORD_IDS[name]))
        listed.append(stored.select(F.lit(name).alias("table_name"), record.alias("record_id"), "fields"))
    return reduce(DataFrame.unionAll, listed)


def analytics_products(spark: SparkSession, curated_base: str) -> dict[str, DataFrame]:
    """The three analytics tables as lazy plans over the curated tables.

    A show whose category changed between two curation runs, or a sale whose
    day or payment method did, is stored in two partitions; its newest
    version counts.
    """
    clicks = read_curated(spark, curated_base, "clickstream")
    transactions = read_newest(spark, curated_base, "transactions", "transaction_id")
    catalog = read_newest(spark, curated_base, "events", "event_id")
    return {
        "funnel_daily": metrics.funnel_daily(clicks, sort=False),
        "event_rank": metrics.event_rank(clicks, transactions, catalog, sort=False),
        "anomalies": metrics.anomalies(clicks, transactions),
    }


def run_analytics(
    spark: SparkSession, curated_base: str, analytics_base: str, jdbc: JdbcTarget | None = None
) -> DataFrame:
    """Writes funnel_daily (by day), event_rank (by day) and anomalies (by
    day and dimension); with a database connection, also loads them into the
    serving tables."""
    products = analytics_products(spark, curated_base)
    written = {}
    for name, df in products.items():
        counted, rows = _counted(df)
        write_analytics(counted, analytics_base, name)
        written[name] = rows.get["rows"]
    if jdbc is not None:
        load_serving_tables(spark, {name: read_analytics(spark, analytics_base, name) for name in products}, jdbc)
    return spark.createDataFrame(list(written.items()), COUNTS_SCHEMA)


def merge_records(spark: SparkSession, curated_base: str, name: str, key: str, records: DataFrame) -> None:
    """Puts curated ``records`` into a stored curated table, each in place of
    the stored record with its ``key``, whichever partition that is in.

    Only partitions that lose or gain a record are rewritten.  A run that was
    interrupted may leave two versions of a record; readers take the newer
    one, and merging again removes the other.
    """
    schema, partition_by = schemas.CURATED_TABLES[name]
    records = records.checkpoint()
    replaced = read_curated(spark, curated_base, name).join(records.select(key), key, "left_semi")
    moved = replaced.select(*partition_by).union(records.select(*partition_by)).distinct()
    touched = [tuple(r) for r in moved.collect()]
    if not touched:
        return
    others = read_newest(spark, curated_base, name, key).where(partition_filter(partition_by, touched))
    merged = others.join(records.select(key), key, "left_anti").unionByName(records).checkpoint()
    write_curated(merged, curated_base, name)
    filled = {tuple(r) for r in merged.select(*partition_by).distinct().collect()}
    clear_partitions(
        spark, f"{curated_base.rstrip('/')}/{name}", schema, partition_by, [t for t in touched if t not in filled]
    )


def merge_corrections(
    spark: SparkSession, shows: DataFrame, sales: DataFrame, curated_base: str, analytics_base: str, rejected_base: str
) -> DataFrame:
    """Merges corrected shows and sales, given as raw export rows, into the
    stored curated tables and refreshes the ranking and the anomalies.

    Corrections that fail the curation rules are set aside under
    ``rejected_base`` and change nothing.  Returns the stored ranking.
    """
    for name, key, raw, clean in (
        ("events", "event_id", shows, curate.curate_catalog),
        ("transactions", "transaction_id", sales, curate.curate_transactions),
    ):
        write_table(curate.rejected(name, raw), f"{rejected_base}/{name}")
        merge_records(spark, curated_base, name, key, clean(raw))
    products = analytics_products(spark, curated_base)
    for name in ("event_rank", "anomalies"):
        write_analytics(products[name], analytics_base, name)
    return read_analytics(spark, analytics_base, "event_rank")


SERVING_TABLES = {
    "funnel_daily": "metrics_funnel_daily",
    "event_rank": "metrics_event_rank",
    "anomalies": "metrics_anomalies",
}


def load_serving_tables(spark: SparkSession, analytics: dict[str, DataFrame], jdbc: JdbcTarget | None) -> DataFrame:
    """Replaces the contents of the three serving tables with the analytics
    tables, repeated anomaly rows included.  Without a connection nothing is
    loaded and no rows are returned."""
    if jdbc is None:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    loaded = {}
    for source, target in SERVING_TABLES.items():
        rows = to_serving(analytics[source], target)
        write_jdbc(rows, target, jdbc)
        loaded[target] = spark.read.format("jdbc").options(**jdbc.options()).option("dbtable", target).load()
    return row_counts(spark, loaded)


def run_raw_to_serving(
    spark: SparkSession,
    raw: RawInputs,
    curated_base: str,
    analytics_base: str,
    tenant: str,
    jdbc: JdbcTarget | None = None,
) -> DataFrame:
    """Curation, then analytics over what it wrote, then the serving load.

    The curated counts are materialised before analytics starts, so the
    analytics job reads complete curated tables.
    """
    curated_counts = spark.createDataFrame(run_curation(spark, raw, curated_base, tenant).collect(), COUNTS_SCHEMA)
    analytics_counts = run_analytics(spark, curated_base, analytics_base, jdbc)
    return curated_counts.unionByName(analytics_counts)


def curate_log_into(raw_log: DataFrame, store: str, tenant: str, scope=None) -> None:
    """Curates log lines into a store partitioned by day and source.

    The partitions the lines produce are replaced and all others stay.
    ``scope`` lists the (day, source) partitions a rerun is responsible
    for; those that receive no row are emptied, so rerunning a day whose
    lines are gone leaves it empty rather than stale.
    """
    schema, partition_by = schemas.CURATED_TABLES["clickstream"]
    curated = curate.curate_clickstream(raw_log, tenant)
    if scope:
        curated = curated.checkpoint(eager=True)
    write_table(curated, store, partition_by)
    if scope:
        spark = raw_log.sparkSession
        present = {tuple(r) for r in curated.select(*partition_by).distinct().collect()}
        clear_partitions(spark, store, schema, partition_by, [tuple(p) for p in scope if tuple(p) not in present])


# --------------------------------------------------------------------------
# Live log store maintenance
# --------------------------------------------------------------------------
def retained(clicks: DataFrame, as_of: str, days: int = config.RETENTION_DAYS) -> DataFrame:
    """Rows with ``timestamp_ts`` in [as_of - days, as_of)."""
    return clicks.where(window_condition(as_of, days))


def expire_log(spark: SparkSession, store: str, as_of: str, days: int = config.RETENTION_DAYS) -> DataFrame:
    """Removes rows outside the retention window from a curated log store
    (partitioned by day and source) and returns the stored rows afterwards.

    Only partitions holding expired rows are rewritten (from their surviving
    rows, with dynamic overwrite); partitions left with no row are cleared.
    The list of touched partitions is metadata: at most one entry per
    stored partition.  Meant for stores written by batch jobs; a store
    managed by a streaming file sink is filtered with ``retained`` instead.
    """
    schema, partition_by = schemas.CURATED_TABLES["clickstream"]
    stored = read_table(spark, store, schema)
    window = retained(stored, as_of, days)
    expired = stored.where(~F.coalesce(window_condition(as_of, days), F.lit(False)))
    touched = [tuple(r) for r in expired.select(*partition_by).distinct().collect()]
    if touched:
        survivors = window.where(partition_filter(partition_by, touched))
        checkpointed = survivors.checkpoint(eager=True)
        write_table(checkpointed, store, partition_by)
        kept = {tuple(r) for r in checkpointed.select(*partition_by).distinct().collect()}
        clear_partitions(spark, store, schema, partition_by, [t for t in touched if t not in kept])
    return read_log_store(spark, store)


def compact_log(spark: SparkSession, live_store: str, dest: str, days: list[str] | None = None) -> DataFrame:
    """Copies the curated live log (written by the streaming ingestion, many
    small files) into a batch-written store partitioned by day and source,
    replacing the listed days (all days when ``days`` is None) with few
    well-sized files.  The copy can then be kept to a retention window with
    ``expire_log``; the streaming store itself is never rewritten."""
    schema, partition_by = schemas.CURATED_TABLES["clickstream"]
    rows = read_table(spark, live_store, schema)
    if days is not None:
        rows = rows.where(F.coalesce(F.col("dt"), F.lit("")).isin(*days))
    write_table(rows, dest, partition_by)
    return read_log_store(spark, dest)


def window_condition(as_of: str, days: int = config.RETENTION_DAYS):
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(days))
    return (F.col("timestamp_ts") >= start) & (F.col("timestamp_ts") < end)


def read_log_store(spark: SparkSession, store: str) -> DataFrame:
    """Rows of a curated log store (partitioned by day and source)."""
    schema, _ = schemas.CURATED_TABLES["clickstream"]
    df = read_table(spark, store, schema)
    return df.withColumns({"dt": F.coalesce("dt", F.lit("")), "source": F.coalesce("source", F.lit(""))}).select(
        *schema.fieldNames()
    )
