"""The tracking collector's log lines, rebuilt from its raw request records.

Each request handled by the collector yields one server line; each accepted
tracking post (POST /track with a valid JSON payload) also yields one client
line.  Everything here is a row-wise projection, so it parallelises with the
input and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope import schemas
from ticketscope.functions import payload
from ticketscope.functions.casts import utc_day_text, utc_iso_text
from ticketscope.functions.web import client_ip as client_ip_expr
from ticketscope.functions.web import local_day as local_day_expr
from ticketscope.functions.web import query_param


def _tracking_posts(requests: DataFrame) -> DataFrame:
    return requests.where((F.col("method") == "POST") & (F.col("path") == "/track"))


def _address() -> F.Column:
    return client_ip_expr(F.col("x_forwarded_for"), F.col("peer_ip"))


def client_ip(requests: DataFrame) -> DataFrame:
    """Per request: the resolved client address."""
    return requests.select("request_id", _address().alias("client_ip"))


def url_parts(requests: DataFrame) -> DataFrame:
    """Per request: path, raw query ('' if none) and the decoded
    ``utm_campaign`` and ``id`` query parameters."""
    query = F.coalesce(F.col("query_string"), F.lit(""))
    return requests.select(
        "request_id",
        "path",
        query.alias("query"),
        query_param(query, "utm_campaign").alias("utm_campaign"),
        query_param(query, "id").alias("id"),
    )


def validate_payloads(requests: DataFrame) -> DataFrame:
    """Per tracking post: whether the collector accepts its payload."""
    return _tracking_posts(requests).select(
        "request_id", payload.is_valid(payload.parse(F.col("body"))).alias("is_valid")
    )


def local_day(requests: DataFrame) -> DataFrame:
    """Per tracking post with a JSON object payload: the day of the payload's
    timestamp in its own offset, else the UTC arrival day."""
    parsed = _tracking_posts(requests).withColumn("_v", payload.parse(F.col("body")))
    objects = parsed.where(payload.is_object(F.col("_v")))
    ts_type = payload.json_type(F.col("_v"), "timestamp")
    text = F.when(ts_type == "STRING", payload.text_field(F.col("_v"), "timestamp"))
    return objects.select("request_id", local_day_expr(text, F.col("received_at")).alias("local_day"))


def json_extras(requests: DataFrame) -> DataFrame:
    """Per request with a JSON object body: the payload fields outside the
    declared ones, values as text."""
    extras = payload.extras(F.col("body"))
    return requests.select("request_id", extras.alias("extras")).where(F.col("extras").isNotNull())


def normalize_client_rows(requests: DataFrame) -> DataFrame:
    """The client log line of each accepted tracking post.

    ``source`` is forced to 'client'; empty or missing tenant, timestamp,
    day and page are filled from the collector's tenant, the arrival time,
    the timestamp's own day and the Referer header or path.
    """
    v = F.col("_v")
    accepted = _tracking_posts(requests).where(payload.accepted(F.col("body")))
    posts = accepted.withColumn("_v", payload.parse(F.col("body")))

    def given(name: str) -> F.Column:
        t = payload.text_field(v, name)
        return F.when(t != "", t)

    timestamp = F.coalesce(given("timestamp"), utc_iso_text(F.col("received_at")))
    filled = posts.withColumn("_ts", timestamp)
    referer = F.when(F.col("referer") != "", F.col("referer"))
    return filled.select(
        "request_id",
        F.coalesce(given("student_id"), F.col("server_tenant")).alias("student_id"),
        F.col("_ts").alias("timestamp"),
        F.coalesce(given("dt"), local_day_expr(F.col("_ts"), F.col("received_at")).cast("string")).alias("dt"),
        payload.text_field(v, "session_id").alias("session_id"),
        payload.text_field(v, "event_type").alias("event_type"),
        F.lit("client").alias("source"),
        F.coalesce(given("page"), referer, F.col("path")).alias("page"),
        payload.text_field(v, "action").alias("action"),
        payload.text_field(v, "element_id").alias("element_id"),
        payload.long_field(v, "event_id").alias("event_id"),
        payload.text_field(v, "utm_campaign").alias("utm_campaign"),
        payload.text_field(v, "referrer").alias("referrer"),
        payload.double_field(v, "amount").alias("amount"),
        _address().alias("ip"),
        F.col("user_agent"),
    )


def server_request_rows(requests: DataFrame) -> DataFrame:
    """The server log line of every request: path, method, status (500 when
    no response was produced), latency in ms to 2 places (half to even),
    client address, user agent and raw query."""
    latency = F.bround(F.col("duration_us").cast("decimal(20,0)") / F.lit(1000), 2).cast("double")
    return requests.select(
        "request_id",
        F.col("server_tenant").alias("student_id"),
        utc_iso_text(F.col("received_at")).alias("timestamp"),
        utc_day_text(F.col("received_at")).alias("dt"),
        F.lit(None).cast("string").alias("session_id"),
        F.lit("server").alias("source"),
        F.lit("server_request").alias("event_type"),
        F.col("path").alias("page"),
        F.col("path").alias("request_path"),
        "method",
        F.coalesce(F.col("status_code"), F.lit(500)).cast("int").alias("status_code"),
        latency.alias("latency_ms"),
        _address().alias("ip"),
        "user_agent",
        F.coalesce(F.col("query_string"), F.lit("")).alias("query"),
    )


_LINE_TYPES = {"event_id": "bigint", "amount": "double", "status_code": "int", "latency_ms": "double"}


def collector_log_lines(requests: DataFrame) -> DataFrame:
    """All log lines the collector writes: client lines of accepted posts and
    server lines of every request, as the twenty log fields."""
    client = normalize_client_rows(requests).drop("request_id")
    server = server_request_rows(requests).drop("request_id")
    both = client.unionByName(server, allowMissingColumns=True)
    return both.select(*[F.col(f).cast(_LINE_TYPES.get(f, "string")).alias(f) for f in schemas.LOG_FIELDS])
