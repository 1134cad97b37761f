"""Analytics over the curated tables: daily funnel, show ranking, anomalies.

All products aggregate before they join, so joins only ever see one row per
key on each side, and every aggregate has a map-side partial step: a hot
key (a busy address, a shared session) is collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketscope import config
from ticketscope.config import AnomalyThresholds
from ticketscope.functions.money import exact_sum, ratio
from ticketscope.operators.aggregates import count_where, flag
from ticketscope.operators.rank import dense_rank
from ticketscope.operators.replicate import replicate
from ticketscope.operators.rules import classify
from ticketscope.operators.running import DEFAULT_BUCKET_SECONDS, previous_value


# --------------------------------------------------------------------------
# Daily conversion funnel
# --------------------------------------------------------------------------
def funnel_daily(clicks: DataFrame, stages=config.FUNNEL_STAGES, sort: bool = True) -> DataFrame:
    """Per day: distinct sessions in total and at each stage, and the
    purchase conversion rate.

    A missing session counts as one session.  Stages are counted
    independently.  Planned as one scan and two aggregations: first one row
    per (day, session) with a flag per stage, then a sum per day.  This
    avoids one distinct-count expansion per stage.
    """
    per_session = clicks.groupBy("dt", "session_id").agg(
        *[flag(F.col("event_type") == F.lit(stage)).alias(out) for stage, out in stages]
    )
    daily = per_session.groupBy("dt").agg(
        F.count(F.lit(1)).alias("sessions_total"),
        *[F.sum(out).cast("bigint").alias(out) for _, out in stages],
    )
    purchase_col = dict(stages).get("purchase", stages[-1][1])
    rate = ratio(F.col(purchase_col), F.col("sessions_total"), 4, F.lit(0.0))
    out = daily.select(
        "dt",
        "sessions_total",
        *[out for _, out in stages],
        rate.alias("conversion_rate"),
    )
    return out.orderBy("dt") if sort else out


# --------------------------------------------------------------------------
# Show ranking
# --------------------------------------------------------------------------
def _sales_by(transactions: DataFrame, keys: list[str]) -> DataFrame:
    return transactions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("purchases"),
        exact_sum(F.col("amount")).alias("_revenue"),
    )


def with_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Adds the catalog name of ``event_id``; unknown ids keep a NULL name.

    The curated catalog has one row per id; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return df.join(catalog.select("event_id", "name"), "event_id", "left")


def event_rank(clicks: DataFrame, transactions: DataFrame, catalog: DataFrame, sort: bool = True) -> DataFrame:
    """Per day and viewed show: detail views, sales, revenue, views per sale, name.

    Starts from detail views, so sales of a show not viewed that day do not
    appear.  Views without a show id form their own row.  Sorted by day,
    revenue descending, then show id.
    """
    views = (
        clicks.where(F.col("event_type") == "view_event_detail")
        .groupBy("dt", "event_id")
        .agg(F.count(F.lit(1)).alias("detail_views"))
    )
    sales = _sales_by(transactions, ["dt", "event_id"])
    joined = views.join(sales, ["dt", "event_id"], "left")
    ranked = joined.select(
        "event_id",
        "dt",
        "detail_views",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.round("_revenue", 2).cast("double"), F.lit(0.0)).alias("revenue_total"),
        ratio(F.col("detail_views"), F.col("purchases"), 4).alias("interest_to_purchase_ratio"),
    )
    named = with_names(ranked, catalog)
    out = named.select(
        "event_id", "dt", "detail_views", "purchases", "revenue_total", "interest_to_purchase_ratio", "name"
    )
    return out.orderBy(F.col("dt"), F.col("revenue_total").desc(), F.col("event_id")) if sort else out


def event_rank_overall(clicks: DataFrame, transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per show over the whole period: detail views, sales, revenue, name and a
    dense revenue rank (ties share a rank).  Shows appear when viewed or sold."""
    views = (
        clicks.where((F.col("event_type") == "view_event_detail") & F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("detail_views"))
    )
    sales = _sales_by(transactions.where(F.col("event_id").isNotNull()), ["event_id"])
    both = views.join(sales, "event_id", "full")
    table = both.select(
        "event_id",
        F.coalesce("detail_views", F.lit(0)).cast("bigint").alias("detail_views"),
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce(F.round("_revenue", 2).cast("double"), F.lit(0.0)).alias("revenue"),
    )
    named = with_names(table, catalog)
    ranked = dense_rank(named, "revenue", "revenue_rank", descending=True)
    return ranked.select("event_id", "name", "detail_views", "purchases", "revenue", "revenue_rank")


# --------------------------------------------------------------------------
# Traffic anomalies
# --------------------------------------------------------------------------
def _traffic(clicks: DataFrame) -> DataFrame:
    """Per (day, address, page): requests, errors, purchase clicks, and whether
    a row has no session."""
    return clicks.groupBy("dt", "ip", "page").agg(
        F.count(F.lit(1)).alias("requests"),
        count_where(F.col("status_code") >= 400).alias("errors"),
        count_where(F.col("event_type") == "purchase").alias("purchases"),
        flag(F.col("session_id").isNull()).alias("_nameless"),
    )


def _sessions_per_address(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per (day, address): sessions seen without and with a same-day sale."""
    sessions = clicks.where(F.col("ip").isNotNull() & F.col("session_id").isNotNull()).select("dt", "ip", "session_id").distinct()
    paying = (
        transactions.where(F.col("session_id").isNotNull())
        .select("dt", "session_id")
        .distinct()
        .withColumn("_paid", F.lit(True))
    )
    marked = sessions.join(paying, ["dt", "session_id"], "left")
    return marked.groupBy("dt", "ip").agg(
        count_where(F.col("_paid").isNull()).alias("_without_tx"),
        count_where(F.col("_paid")).alias("_with_tx"),
    )


def _reason(t: AnomalyThresholds, no_transactions):
    return classify(
        [
            ("high_request_volume", F.col("requests") >= t.high_requests),
            ("high_error_volume", F.col("errors") >= t.high_errors),
            (
                "high_requests_without_transactions",
                (F.col("requests") >= t.requests_without_transactions) & no_transactions,
            ),
        ],
        "normal",
    )


def _with_session_counts(clicks: DataFrame, transactions: DataFrame) -> DataFrame:
    traffic = _traffic(clicks)
    per_address = _sessions_per_address(clicks, transactions)
    joined = traffic.join(per_address, ["dt", "ip"], "left")
    # All rows of an address without a session are one session without a sale.
    # So is a missing address, which matches no session.
    nameless = F.max("_nameless").over(Window.partitionBy("dt", "ip"))
    return joined.withColumns(
        {
            "_without_tx": F.when(F.col("ip").isNull(), F.lit(1)).otherwise(F.coalesce("_without_tx", F.lit(0)) + nameless),
            "_with_tx": F.coalesce("_with_tx", F.lit(0)),
        }
    )


#: Parts of a day's anomaly rows that are made by different tasks.
DAY_SHARES = 8


def _anomaly_columns():
    return ["dt", "dimension", "ip", "page", "requests", "errors", "purchases", "is_anomaly", "reason"]


def anomalies(
    clicks: DataFrame, transactions: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """Anomaly rows per (day, address, page), repeated once per session seen
    on that address that day.

    The repeated rows differ only in whether their session had a sale, so
    each group is classified twice (with and without a sale) and each
    variant is replicated by its session count.  The fan-out happens after
    a many-to-one join and is spread over tasks, instead of joining every
    page with every session of a busy address.  Each task makes the rows of
    few days, so they can be stored by day without moving them again.
    """
    base = _with_session_counts(clicks, transactions)
    variants = base.withColumn(
        "_variant",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("no_tx"), F.col("_without_tx").alias("copies")),
                F.struct(F.lit(False).alias("no_tx"), F.col("_with_tx").alias("copies")),
            )
        ),
    ).select("*", F.col("_variant.no_tx").alias("_no_tx"), F.col("_variant.copies").alias("_copies"))
    reason = _reason(thresholds, F.col("_no_tx"))
    classified = variants.select(
        "dt",
        F.lit("ip_page").alias("dimension"),
        "ip",
        "page",
        "requests",
        "errors",
        "purchases",
        (reason != "normal").alias("is_anomaly"),
        reason.alias("reason"),
        "_copies",
        F.pmod(F.hash("ip", "page"), F.lit(DAY_SHARES)).alias("_share"),
    )
    return replicate(classified, "_copies", ["dt", "_share"]).select(*_anomaly_columns())


def anomalies_keyed(
    clicks: DataFrame, transactions: DataFrame, thresholds: AnomalyThresholds = AnomalyThresholds()
) -> DataFrame:
    """One anomaly row per (day, address, page), the highest-priority reason
    winning: the no-sale rule holds when any session on the address that day
    had no sale."""
    base = _with_session_counts(clicks, transactions)
    reason = _reason(thresholds, F.col("_without_tx") > 0)
    return base.select(
        "dt",
        F.lit("ip_page").alias("dimension"),
        "ip",
        "page",
        "requests",
        "errors",
        "purchases",
        (reason != "normal").alias("is_anomaly"),
        reason.alias("reason"),
    )


def suspicious_pairs_daily(keyed: DataFrame) -> DataFrame:
    """Per day: flagged (address, page) pairs in total and per reason."""
    return keyed.groupBy("dt").agg(
        count_where(F.col("is_anomaly")).alias("suspicious_pairs"),
        count_where(F.col("reason") == "high_request_volume").alias("high_request_volume"),
        count_where(F.col("reason") == "high_error_volume").alias("high_error_volume"),
        count_where(F.col("reason") == "high_requests_without_transactions").alias(
            "high_requests_without_transactions"
        ),
    )


# --------------------------------------------------------------------------
# Checkout abandonment and traffic profile
# --------------------------------------------------------------------------
def _checkout_sessions(clicks: DataFrame) -> DataFrame:
    """Per (day, session) that began checkout: whether it bought at or after
    its first checkout that day (``_bought``).  Rows without a session are
    not counted."""
    per_session = (
        clicks.where(F.col("session_id").isNotNull())
        .groupBy("dt", "session_id")
        .agg(
            F.min(F.when(F.col("event_type") == "begin_checkout", F.col("timestamp_ts"))).alias("_checkout"),
            F.max(F.when(F.col("event_type") == "purchase", F.col("timestamp_ts"))).alias("_purchase"),
        )
        .where(F.col("_checkout").isNotNull())
    )
    bought = F.col("_purchase").isNotNull() & (F.col("_purchase") >= F.col("_checkout"))
    return per_session.select("dt", "session_id", bought.alias("_bought"))


def checkout_abandonment(clicks: DataFrame) -> DataFrame:
    """Per day: sessions that began checkout, how many of them bought at or
    after their first checkout that day, how many left without buying, and
    the abandonment rate (abandoned / checkout sessions, half up to 4
    places).  Unlike the funnel, order within the session matters.  Rows
    without a session are not counted."""
    daily = _checkout_sessions(clicks).groupBy("dt").agg(
        F.count(F.lit(1)).alias("checkout_sessions"),
        count_where(F.col("_bought")).alias("converted_sessions"),
    )
    abandoned = F.col("checkout_sessions") - F.col("converted_sessions")
    return daily.select(
        "dt",
        "checkout_sessions",
        "converted_sessions",
        abandoned.alias("abandoned_sessions"),
        ratio(abandoned, F.col("checkout_sessions"), 4).alias("abandonment_rate"),
    )


def hourly_traffic_profile(clicks: DataFrame) -> DataFrame:
    """Per UTC hour of day (0-23) and source: lines, error lines (status
    400 or more) and distinct sessions, over the whole period.  Shows when
    traffic peaks and where bursts fall outside the usual evening peak."""
    hour = (F.floor(F.unix_micros("timestamp_ts") / F.lit(3_600_000_000)) % 24).cast("int")
    per_session = (
        clicks.withColumn("hour", hour)
        .groupBy("hour", "source", "session_id")
        .agg(F.count(F.lit(1)).alias("_n"), count_where(F.col("status_code") >= 400).alias("_e"))
    )
    return per_session.groupBy("hour", "source").agg(
        F.sum("_n").cast("bigint").alias("lines"),
        F.sum("_e").cast("bigint").alias("errors"),
        F.count("session_id").alias("sessions"),
    )


def show_interest_conversion(clicks: DataFrame) -> DataFrame:
    """Per day and show: sessions that viewed the show's detail page, and how
    many of them clicked purchase for that show at or after their first view
    that day (order within the session matters), with the conversion rate
    (half up to 4 places).  Rows without a session or show are not counted."""
    per_session = (
        clicks.where(F.col("session_id").isNotNull() & F.col("event_id").isNotNull())
        .groupBy("dt", "event_id", "session_id")
        .agg(
            F.min(F.when(F.col("event_type") == "view_event_detail", F.col("timestamp_ts"))).alias("_viewed"),
            F.max(F.when(F.col("event_type") == "purchase", F.col("timestamp_ts"))).alias("_bought"),
        )
        .where(F.col("_viewed").isNotNull())
    )
    converted = F.col("_bought").isNotNull() & (F.col("_bought") >= F.col("_viewed"))
    daily = per_session.groupBy("dt", "event_id").agg(
        F.count(F.lit(1)).alias("viewing_sessions"),
        count_where(converted).alias("buying_sessions"),
    )
    return daily.select(
        "dt",
        "event_id",
        "viewing_sessions",
        "buying_sessions",
        ratio(F.col("buying_sessions"), F.col("viewing_sessions"), 4).alias("conversion_rate"),
    )


def checkout_leak_paths(clicks: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per day, page-to-page steps taken by sessions that began checkout and
    left without buying: how often each (from_page, to_page) transition
    occurs in their browser lines, in time order.  Shows where the funnel
    leaks.

    Sessions are selected by an aggregate per (day, session) and a semi
    join; the previous page comes from the skew-safe ``previous_value``
    operator, so a very long session is still split over tasks.
    """
    client = clicks.where((F.col("source") == "client") & F.col("session_id").isNotNull()).select(
        "dt", "session_id", "timestamp_ts", "page"
    )
    abandoned = _checkout_sessions(clicks).where(~F.col("_bought")).select("dt", "session_id")
    leaving = client.join(abandoned, ["dt", "session_id"], "left_semi")
    stepped = previous_value(leaving, ["dt", "session_id"], "timestamp_ts", "page", "from_page", bucket_seconds)
    return (
        stepped.where(F.col("from_page").isNotNull())
        .groupBy("dt", "from_page", F.col("page").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
