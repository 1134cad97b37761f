"""Products about whole browser sessions and the sales recorded for them.

``clicks`` is the curated clickstream and ``transactions`` the curated sales.
Log rows are reduced to one row per session before they meet the sales, so
a busy session or address is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope.functions.casts import utc_day_text
from ticketscope.functions.money import as_money, exact_sum
from ticketscope.operators.aggregates import count_where, flag
from ticketscope.operators.running import carry_last
from ticketscope.plans.logs import latency_from_partials

#: Funnel stages from first to last.
STAGES = ("view_event_list", "view_event_detail", "begin_checkout", "purchase")

DIRECT = "direct"


def page_path(page: Column) -> Column:
    """A page without scheme, host, query and fragment; '/' if nothing is left."""
    path = F.regexp_replace(F.regexp_replace(page, r"^https?://[^/?#]*", ""), r"(?s)[?#].*", "")
    return F.when(path == "", "/").otherwise(path)


def _landing_page() -> Column:
    """Aggregate: page of the earliest browser row; the first page in order
    between rows of equal time."""
    browser = F.when(F.col("source") == "client", F.struct("timestamp_ts", page_path(F.col("page")).alias("path")))
    return F.min(browser)["path"]


def _exit_page() -> Column:
    """Aggregate: page of the latest browser row, ties as for the landing page."""
    newest_first = F.struct((-F.unix_micros("timestamp_ts")).alias("age"), page_path(F.col("page")).alias("path"))
    return F.min(F.when(F.col("source") == "client", newest_first))["path"]


def _sales_per_session(transactions: DataFrame) -> DataFrame:
    return (
        transactions.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("sales"), exact_sum(F.col("amount")).alias("revenue"))
    )


def session_table(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per session: its time span, log rows, landing and exit page,
    furthest funnel stage and recorded sales."""
    stage = F.array_position(F.array(*map(F.lit, STAGES)), F.col("event_type"))
    sessions = (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("timestamp_ts").alias("start_ts"),
            F.max("timestamp_ts").alias("end_ts"),
            F.count(F.lit(1)).alias("log_rows"),
            _landing_page().alias("landing_page"),
            _exit_page().alias("exit_page"),
            F.max(stage).alias("_stage"),
        )
    )
    furthest = F.get(F.array(*map(F.lit, STAGES)), (F.col("_stage") - 1).cast("int"))
    return sessions.join(_sales_per_session(transactions), "session_id", "left").select(
        "session_id",
        "start_ts",
        "end_ts",
        "log_rows",
        "landing_page",
        "exit_page",
        furthest.alias("furthest_stage"),
        F.coalesce("sales", F.lit(0)).alias("sales"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )


def store_session_table(spark: SparkSession, sessions: DataFrame, dest: str) -> DataFrame:
    """Writes the session table to the new folder ``dest``, partitioned by the
    UTC day a session started on, and returns the stored rows."""
    dated = sessions.withColumn("start_day", utc_day_text(F.col("start_ts")))
    dated.hint("rebalance", "start_day").write.partitionBy("start_day").parquet(dest)
    return spark.read.schema(dated.schema).parquet(dest).select(*sessions.columns)


def landing_page_performance(clicks: DataFrame) -> DataFrame:
    """Per landing page, requests, errors and latency of the sessions that
    bought and of those that did not.

    Latencies travel as a histogram per session, so the join by session
    moves distinct values instead of requests.
    """
    named = clicks.where(F.col("session_id").isNotNull())
    failed = (F.col("source") == "server") & (F.col("status_code") >= 400)
    sessions = named.groupBy("session_id").agg(
        _landing_page().alias("landing_page"),
        (flag(F.col("event_type") == "purchase") == 1).alias("bought"),
        (flag(failed) == 1).alias("_failed"),
    )
    latency = F.when(~F.isnan("latency_ms"), F.col("latency_ms"))
    histogram = (
        named.where(F.col("source") == "server")
        .groupBy("session_id", latency.alias("latency_ms"))
        .agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("status_code") >= 400).alias("_errors"))
    )
    keys = ("landing_page", "bought")
    measured = latency_from_partials(histogram.join(sessions, "session_id"), keys=keys)
    counted = sessions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"), count_where(F.col("_failed")).alias("error_sessions")
    )
    c, m = counted.alias("c"), measured.alias("m")
    same = F.col("c.landing_page").eqNullSafe(F.col("m.landing_page")) & (F.col("c.bought") == F.col("m.bought"))
    return c.join(m, same, "left").select(
        "c.landing_page",
        "c.bought",
        "sessions",
        "error_sessions",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("errors", F.lit(0)).alias("errors"),
        "avg_latency_ms",
        "p95_latency_ms",
    )


def _latest_tag(tagged: DataFrame, sales: DataFrame) -> DataFrame:
    """Adds ``last``: the latest tag of the session at or before each sale.

    Sales and tags share one running scan.  A sale stands one microsecond
    later than it happened: behind tags of its own time, and, having no tag
    itself, before those of the next microsecond.
    """
    tags = tagged.groupBy("session_id", F.col("timestamp_ts").alias("at")).agg(F.min("utm_campaign").alias("tag"))
    later = F.timestamp_micros(F.unix_micros("timestamp_ts") + 1)
    sold = sales.select("session_id", later.alias("at"), "timestamp_ts", "amount", F.lit(True).alias("_sale"))
    scanned = carry_last(tags.unionByName(sold, allowMissingColumns=True), "session_id", "at", "tag", "last")
    return scanned.where("_sale").select("session_id", "timestamp_ts", "amount", "last")


def campaign_sales_by_session(clicks: DataFrame, transactions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sales and revenue per campaign, credited to the first and to the last
    campaign the buying session carried up to the sale.

    Sessions without a campaign by then count as direct; sales without a
    session in the log have a NULL campaign.  The tag on the sale is ignored.
    """
    named = clicks.where(F.col("session_id").isNotNull())
    tag = F.when(F.col("utm_campaign").isNotNull(), F.struct("timestamp_ts", "utm_campaign"))
    seen = named.groupBy("session_id").agg(F.min(tag).alias("_first"), F.lit(True).alias("_seen"))
    sales = transactions.select("session_id", "timestamp_ts", "amount")
    # Sales without a session stay out of the joins.
    of_session = _latest_tag(named.where(F.col("utm_campaign").isNotNull()), sales.where("session_id IS NOT NULL"))
    first = F.when(F.col("_first.timestamp_ts") <= F.col("timestamp_ts"), F.col("_first.utm_campaign"))
    credited = of_session.join(seen, "session_id", "left").select(
        "amount",
        F.when(F.col("_seen"), F.coalesce(first, F.lit(DIRECT))).alias("first"),
        F.when(F.col("_seen"), F.coalesce("last", F.lit(DIRECT))).alias("last"),
    )
    nameless = sales.where("session_id IS NULL").select(
        "amount", F.lit(None).cast("string").alias("first"), F.lit(None).cast("string").alias("last")
    )
    pairs = (
        credited.unionByName(nameless)
        .groupBy("first", "last")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("amount")).alias("revenue"))
    )
    none = F.lit(0)
    sides = F.array(
        F.struct(
            F.col("first").alias("utm_campaign"),
            F.col("n").alias("n1"), F.col("revenue").alias("r1"), none.alias("n2"), as_money(none).alias("r2"),
        ),
        F.struct(
            F.col("last").alias("utm_campaign"),
            none.alias("n1"), as_money(none).alias("r1"), F.col("n").alias("n2"), F.col("revenue").alias("r2"),
        ),
    )
    totals = pairs.select(F.inline(sides)).groupBy("utm_campaign").agg(
        F.sum("n1").alias("first_sales"),
        F.coalesce(F.sum("r1").cast("double"), F.lit(0.0)).alias("first_revenue"),
        F.sum("n2").alias("last_sales"),
        F.coalesce(F.sum("r2").cast("double"), F.lit(0.0)).alias("last_revenue"),
    )
    channel = F.when(F.col("utm_campaign") == DIRECT, F.lit(DIRECT)).otherwise(F.col("channel"))
    return totals.join(campaigns.select("utm_campaign", "channel"), "utm_campaign", "left").select(
        "utm_campaign", channel.alias("channel"), "first_sales", "first_revenue", "last_sales", "last_revenue"
    )


def traffic_source_review(keyed: DataFrame, clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per address with a flagged anomaly (``keyed``): the flags, its whole
    traffic and the sales of its sessions, to decide whether to block it."""
    flagged = (
        keyed.where(F.col("is_anomaly") & F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(
            F.count(F.lit(1)).alias("flagged_pairs"),
            F.countDistinct("dt").alias("flagged_days"),
            F.sort_array(F.collect_set("reason")).alias("reasons"),
        )
    )
    per_session = (
        clicks.where(F.col("ip").isNotNull())
        .groupBy("ip", "session_id")
        .agg(F.count(F.lit(1)).alias("_requests"), count_where(F.col("status_code") >= 400).alias("_errors"))
    )
    suspects = per_session.join(flagged.select("ip"), "ip", "left_semi")
    traffic = (
        suspects.join(_sales_per_session(transactions), "session_id", "left")
        .groupBy("ip")
        .agg(
            F.sum("_requests").alias("requests"),
            F.sum("_errors").alias("errors"),
            F.count("session_id").alias("sessions"),
            F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"),
            F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        )
    )
    return flagged.join(traffic, "ip").select(
        "ip", "flagged_pairs", "flagged_days", "reasons", "requests", "errors", "sessions", "sales", "revenue"
    )
