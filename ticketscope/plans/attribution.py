"""Campaign attribution and sale reconciliation.

The browser keeps a per-session attribution state: the latest campaign tag,
the first referrer and the time a campaign was first seen.  Here that state
is rebuilt from the log with running windows per session (split by time
bucket so one busy session is not one task), then aggregated per campaign.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope.functions.money import exact_sum
from ticketscope.operators.aggregates import count_where
from ticketscope.operators.running import DEFAULT_BUCKET_SECONDS, carry_first, carry_last


def attribution_last_campaign(clicks: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every row with ``current_campaign``: the latest campaign tag of its
    session up to and including the row, in time order.  Rows without a
    session keep their own tag."""
    rows = clicks.select("session_id", "timestamp_ts", "event_type", "page", "utm_campaign")
    return carry_last(rows, "session_id", "timestamp_ts", "utm_campaign", "current_campaign", bucket_seconds)


def attribution_first_touch(clicks: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every row with ``first_referrer`` (earliest referrer of its session so
    far) and ``first_seen_ts`` (earliest time so far of a row with a campaign
    tag).  Rows without a session use only themselves."""
    rows = clicks.select("session_id", "timestamp_ts", "referrer", "utm_campaign")
    return carry_first(
        rows,
        "session_id",
        "timestamp_ts",
        "referrer",
        "first_referrer",
        F.col("utm_campaign").isNotNull(),
        "first_seen_ts",
        bucket_seconds,
    )


def campaign_attribution(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign tag of client rows (untagged rows form 'direct'):
    sessions, purchasing sessions, purchase clicks and revenue, with the
    campaign's channel ('direct' for direct traffic, NULL for unknown tags).

    Aggregated per (tag, session) first, so the distinct counts need no
    extra shuffle and the dominant untagged traffic is spread by session.
    """
    client = clicks.where(F.col("source") == "client")
    purchase = F.col("event_type") == "purchase"
    per_session = client.groupBy("utm_campaign", "session_id").agg(
        count_where(purchase).alias("_purchases"),
        exact_sum(F.when(purchase, F.col("amount"))).alias("_revenue"),
    )
    has_session = F.col("session_id").isNotNull()
    per_tag = per_session.groupBy("utm_campaign").agg(
        F.count("session_id").alias("sessions"),
        count_where(has_session & (F.col("_purchases") > 0)).alias("purchase_sessions"),
        F.sum("_purchases").cast("bigint").alias("purchases"),
        F.sum("_revenue").alias("_revenue"),
    )
    channels = campaigns.select("utm_campaign", F.col("channel").alias("_channel"))
    joined = per_tag.join(channels, "utm_campaign", "left")
    direct = F.col("utm_campaign").isNull()
    return joined.select(
        F.when(direct, F.lit("direct")).otherwise(F.col("utm_campaign")).alias("utm_campaign"),
        F.when(direct, F.lit("direct")).otherwise(F.col("_channel")).alias("channel"),
        "sessions",
        "purchase_sessions",
        "purchases",
        F.coalesce(F.round("_revenue", 2).cast("double"), F.lit(0.0)).alias("revenue"),
    )


def purchase_reconciliation(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchase clicks against recorded sales per (session, show): counts on
    each side and a status 'matched', 'click_only' or 'transaction_only'."""
    keyed = F.col("session_id").isNotNull() & F.col("event_id").isNotNull()
    clicked = (
        clicks.where((F.col("event_type") == "purchase") & keyed)
        .groupBy("session_id", "event_id")
        .agg(F.count(F.lit(1)).alias("purchase_clicks"))
    )
    sold = (
        transactions.where(keyed).groupBy("session_id", "event_id").agg(F.count(F.lit(1)).alias("transactions"))
    )
    both = clicked.join(sold, ["session_id", "event_id"], "full")
    pc = F.coalesce("purchase_clicks", F.lit(0)).cast("bigint")
    tx = F.coalesce("transactions", F.lit(0)).cast("bigint")
    status = (
        F.when((pc > 0) & (tx > 0), F.lit("matched"))
        .when(pc > 0, F.lit("click_only"))
        .otherwise(F.lit("transaction_only"))
    )
    return both.select("session_id", "event_id", pc.alias("purchase_clicks"), tx.alias("transactions"), status.alias("status"))
