"""Declared schemas of the raw inputs and stored tables, with partition columns.

Reading with a declared schema avoids an inference pass over the log and
keeps a table readable when some kind of row is absent from a file.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()

# The twenty fields of a log line, in line order.
LOG_FIELDS = (
    "student_id",
    "timestamp",
    "dt",
    "session_id",
    "event_type",
    "source",
    "page",
    "ip",
    "user_agent",
    "action",
    "element_id",
    "event_id",
    "utm_campaign",
    "referrer",
    "amount",
    "request_path",
    "method",
    "status_code",
    "latency_ms",
    "query",
)
_LOG_TYPES = {"event_id": L, "amount": D, "status_code": L, "latency_ms": D}

RAW_CLICK_LOG = T.StructType([T.StructField(f, _LOG_TYPES.get(f, S)) for f in LOG_FIELDS])
# JSON lines are read as text and converted leniently afterwards.
RAW_CLICK_LOG_TEXT = T.StructType([T.StructField(f, S) for f in LOG_FIELDS])

_CURATED_LOG_TYPES = {"event_id": I, "amount": D, "status_code": I, "latency_ms": D}
CURATED_CLICKSTREAM = T.StructType(
    [T.StructField(f, _CURATED_LOG_TYPES.get(f, S)) for f in LOG_FIELDS]
    + [T.StructField("timestamp_ts", T.TimestampType())]
)

CATALOG_FIELDS = (
    "event_id",
    "name",
    "city",
    "category",
    "event_date",
    "base_price",
    "capacity",
    "is_active",
    "description",
    "created_at",
)
CAMPAIGN_FIELDS = ("campaign_id", "utm_campaign", "channel", "monthly_cost", "start_dt", "end_dt", "created_at")
TRANSACTION_FIELDS = (
    "transaction_id",
    "timestamp",
    "dt",
    "session_id",
    "event_id",
    "quantity",
    "amount",
    "payment_method",
    "utm_campaign",
    "created_at",
)


def all_text(fields) -> T.StructType:
    return T.StructType([T.StructField(f, S) for f in fields])


RAW_CATALOG = all_text(CATALOG_FIELDS)
RAW_CAMPAIGNS = all_text(CAMPAIGN_FIELDS)
RAW_TRANSACTIONS = all_text(TRANSACTION_FIELDS)

CURATED_CATALOG = T.StructType(
    [
        T.StructField("event_id", I),
        T.StructField("name", S),
        T.StructField("city", S),
        T.StructField("category", S),
        T.StructField("event_date", T.DateType()),
        T.StructField("base_price", D),
        T.StructField("capacity", I),
        T.StructField("is_active", I),
        T.StructField("description", S),
        T.StructField("created_at", S),
    ]
)
CURATED_CAMPAIGNS = T.StructType(
    [
        T.StructField("campaign_id", S),
        T.StructField("utm_campaign", S),
        T.StructField("channel", S),
        T.StructField("monthly_cost", D),
        T.StructField("start_dt", T.DateType()),
        T.StructField("end_dt", T.DateType()),
        T.StructField("created_at", S),
    ]
)
CURATED_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", S),
        T.StructField("timestamp_ts", T.TimestampType()),
        T.StructField("dt", S),
        T.StructField("session_id", S),
        T.StructField("event_id", I),
        T.StructField("quantity", I),
        T.StructField("amount", D),
        T.StructField("payment_method", S),
        T.StructField("utm_campaign", S),
        T.StructField("created_at", S),
    ]
)

COLLECTOR_REQUESTS = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("method", S),
        T.StructField("path", S),
        T.StructField("query_string", S),
        T.StructField("x_forwarded_for", S),
        T.StructField("peer_ip", S),
        T.StructField("user_agent", S),
        T.StructField("referer", S),
        T.StructField("status_code", I),
        T.StructField("duration_us", L),
        T.StructField("body", S),
        T.StructField("server_tenant", S),
    ]
)

# Lines that the collector's web nodes shipped to the log store.
SERVER_LOG_LINES = T.StructType(
    [
        T.StructField("request_id", L),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("log_stream", S),
        T.StructField("method", S),
        T.StructField("request_path", S),
    ]
)

FEED_ENTRY = T.StructType(
    [
        T.StructField("event_id", S),
        T.StructField("name", S),
        T.StructField("city", S),
        T.StructField("category", S),
        T.StructField("event_date", S),
        T.StructField("base_price", S),
        T.StructField("description", S),
    ]
)
CATALOG_FEED = T.StructType(
    [
        T.StructField("feed_id", L),
        T.StructField("generated_at", S),
        T.StructField("student_id", S),
        T.StructField("seed", L),
        T.StructField("events", T.ArrayType(FEED_ENTRY)),
    ]
)

FUNNEL_DAILY = T.StructType(
    [T.StructField("dt", S)]
    + [
        T.StructField(c, L)
        for c in (
            "sessions_total",
            "sessions_event_list",
            "sessions_event_detail",
            "sessions_begin_checkout",
            "sessions_purchase",
        )
    ]
    + [T.StructField("conversion_rate", D)]
)
EVENT_RANK = T.StructType(
    [
        T.StructField("event_id", I),
        T.StructField("dt", S),
        T.StructField("detail_views", L),
        T.StructField("purchases", L),
        T.StructField("revenue_total", D),
        T.StructField("interest_to_purchase_ratio", D),
        T.StructField("name", S),
    ]
)
ANOMALIES = T.StructType(
    [
        T.StructField("dt", S),
        T.StructField("dimension", S),
        T.StructField("ip", S),
        T.StructField("page", S),
        T.StructField("requests", L),
        T.StructField("errors", L),
        T.StructField("purchases", L),
        T.StructField("is_anomaly", T.BooleanType()),
        T.StructField("reason", S),
    ]
)

# Stored table name -> (schema, partition columns).
CURATED_TABLES = {
    "clickstream": (CURATED_CLICKSTREAM, ("dt", "source")),
    "events": (CURATED_CATALOG, ("category",)),
    "campaigns": (CURATED_CAMPAIGNS, ("channel",)),
    "transactions": (CURATED_TRANSACTIONS, ("dt", "payment_method")),
}
ANALYTICS_TABLES = {
    "funnel_daily": (FUNNEL_DAILY, ("dt",)),
    "event_rank": (EVENT_RANK, ("dt",)),
    "anomalies": (ANOMALIES, ("dt", "dimension")),
}
