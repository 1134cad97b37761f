"""Data-quality checks.  They report problems and never change what the
cleaning keeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketscope import config, schemas
from ticketscope.functions.casts import strip_whitespace, to_instant, utc_date, utc_day_text
from ticketscope.operators.aggregates import count_where
from ticketscope.operators.dedup import dedup_by_key
from ticketscope.plans import curate


def check_orphans(clicks: DataFrame, transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per fact and show id: rows naming a show absent from the curated catalog.

    Facts are counted per id first; only the small per-id tables meet the
    catalog in an anti join.
    """
    known = catalog.select("event_id")

    def orphans(df: DataFrame, fact: str) -> DataFrame:
        counted = df.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"))
        return counted.join(known, "event_id", "left_anti").select(F.lit(fact).alias("fact"), "event_id", "rows")

    return orphans(clicks, "clickstream").unionByName(orphans(transactions, "transactions"))


def check_payment_domain(transactions: DataFrame, allowed=config.PAYMENT_METHODS) -> DataFrame:
    """Per payment method outside the accepted list (NULL included): sales."""
    outside = F.col("payment_method").isNull() | ~F.col("payment_method").isin(*allowed)
    return transactions.where(outside).groupBy("payment_method").agg(F.count(F.lit(1)).alias("transactions"))


def check_date_range(raw_transactions: DataFrame, start: str = "2026-03-02", end: str = "2026-03-31") -> DataFrame:
    """Raw sales whose time is unparseable or whose UTC day lies outside the period."""
    ts = to_instant(F.col("timestamp"))
    day = utc_date(ts)
    problem = (
        F.when(ts.isNull(), F.lit("unparseable"))
        .when((day < F.lit(start).cast("date")) | (day > F.lit(end).cast("date")), F.lit("out_of_period"))
    )
    return raw_transactions.select("transaction_id", "timestamp", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def check_required_fields(raw_log: DataFrame, required=config.REQUIRED_LOG_FIELDS) -> DataFrame:
    """One row per required field: lines missing it and all lines.  One scan."""
    def missing(name: str):
        c = F.col(name)
        return count_where(c.isNull() | (strip_whitespace(c) == ""))

    counts = raw_log.agg(
        F.count(F.lit(1)).alias("lines"), *[missing(f).alias(f"m_{f}") for f in required]
    )
    stacked = counts.select(
        "lines",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"m_{f}").alias("missing")) for f in required])
        ).alias("_r"),
    )
    return stacked.select("_r.field", "_r.missing", "lines")


def check_metric_invariants(funnel: DataFrame, rank: DataFrame) -> DataFrame:
    """Per funnel day: stage ordering and non-negative revenue."""
    revenue_ok = rank.groupBy("dt").agg(F.bool_and(F.col("revenue_total") >= 0).alias("_rev_ok"))
    joined = funnel.join(revenue_ok, "dt", "left")
    p = F.col("sessions_purchase") <= F.col("sessions_begin_checkout")
    c = F.col("sessions_begin_checkout") <= F.col("sessions_total")
    r = F.coalesce("_rev_ok", F.lit(True))
    return joined.select(
        "dt",
        p.alias("purchase_le_checkout"),
        c.alias("checkout_le_total"),
        r.alias("revenue_nonnegative"),
        (p & c & r).alias("all_ok"),
    )


def check_duplicate_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Sale ids on more than one raw row: copies and distinct versions.

    Identical rows are collapsed first (one row per distinct version), so an
    id resent many times costs one row per version in the shuffle.
    """
    ids = raw_transactions.where(F.trim(F.col("transaction_id")) != "")
    versions = ids.groupBy(*schemas.TRANSACTION_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("transaction_id")
        .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("copies") > 1)
    )


def _digest(df: DataFrame, fields) -> F.Column:
    """SHA-256 of a line, equal for equal lines only.  Each value is preceded
    by its length and NULL has none, so no two lines read alike; doubles that
    group as equal (-0.0 and 0.0, any NaN) are written alike."""
    types = dict(df.dtypes)

    def text(name: str) -> F.Column:
        c = F.col(name)
        if types[name] in ("double", "float"):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        c = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(text, fields)).cast("binary"), 256))


def check_duplicate_log_lines(raw_log: DataFrame) -> DataFrame:
    """Per day text: extra copies of log lines equal in all twenty fields.

    Lines are counted by their digest, so the shuffle moves 32 bytes and the
    day of a line, however many lines repeat.
    """
    digest = _digest(raw_log, schemas.LOG_FIELDS).alias("_line")
    lines = raw_log.select("dt", digest).groupBy("dt", "_line").agg(F.count(F.lit(1)).alias("_n"))
    return (
        lines.where(F.col("_n") > 1)
        .groupBy("dt")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("extra_copies"))
    )


def check_published_invalid(raw_catalog: DataFrame) -> DataFrame:
    """Rows published to the web shop that the catalog cleaning rejects,
    with their text as given."""
    publishable = curate.publishable_catalog(raw_catalog)
    return publishable.where(~curate.raw_catalog_validity()).select(
        "event_id", "name", "event_date", "base_price", "capacity"
    )


def check_unknown_campaign_tags(clicks: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign tags on curated clicks that match no curated campaign: rows and sessions."""
    per_session = (
        clicks.where(F.col("utm_campaign").isNotNull())
        .groupBy("utm_campaign", "session_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_tag = per_session.groupBy("utm_campaign").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count("session_id").alias("sessions")
    )
    return per_tag.join(campaigns.select("utm_campaign"), "utm_campaign", "left_anti")


def check_day_mismatch(clicks: DataFrame) -> DataFrame:
    """Per (stated day, UTC day) pair that disagree: curated rows."""
    utc_day = utc_day_text(F.col("timestamp_ts"))
    return (
        clicks.select("dt", utc_day.alias("utc_day"))
        .where(F.col("dt") != F.col("utc_day"))
        .groupBy("dt", "utc_day")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def curation_reject_report(raw_log: DataFrame, raw_catalog: DataFrame, raw_campaigns: DataFrame,
                           raw_transactions: DataFrame, tenant: str) -> DataFrame:
    """Per raw source: rows read, rejected as invalid, dropped as duplicates, kept.

    One aggregation per source: validity is a column, and duplicates are
    valid rows minus distinct valid keys.
    """
    def report(name: str, flags: DataFrame, key: str | None) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows_read"), count_where(F.col("_valid")).alias("_valid_n")]
        if key is not None:
            aggs.append(F.countDistinct(F.when(F.col("_valid"), F.col(key))).alias("_keys"))
        out = flags.agg(*aggs)
        kept = F.col("_keys") if key is not None else F.col("_valid_n")
        return out.select(
            F.lit(name).alias("table_name"),
            "rows_read",
            (F.col("rows_read") - F.col("_valid_n")).alias("rows_invalid"),
            (F.col("_valid_n") - kept).alias("rows_duplicate"),
            kept.cast("bigint").alias("rows_kept"),
        )

    log_flags = raw_log.select(curate.clickstream_validity(raw_log, tenant).alias("_valid"))
    log_flags = log_flags.select(F.coalesce("_valid", F.lit(False)).alias("_valid"))
    cat = curate._typed_catalog(raw_catalog)
    cat_flags = cat.select("event_id", F.coalesce(curate.catalog_validity(cat), F.lit(False)).alias("_valid"))
    camp = curate._typed_campaigns(raw_campaigns)
    camp_flags = camp.select("utm_campaign", F.coalesce(curate.campaign_validity(camp), F.lit(False)).alias("_valid"))
    tx = curate._typed_transactions(raw_transactions)
    tx_flags = tx.select("transaction_id", F.coalesce(curate.transaction_validity(tx), F.lit(False)).alias("_valid"))
    return (
        report("clickstream", log_flags, None)
        .unionByName(report("events", cat_flags, "event_id"))
        .unionByName(report("campaigns", camp_flags, "utm_campaign"))
        .unionByName(report("transactions", tx_flags, "transaction_id"))
    )


def check_log_delivery(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Collector requests whose log line was lost, repeated or altered on its
    way to the log store, and lines that belong to no request.

    One row per request id at fault; lines without an id form one row.  Both
    sides are reduced to one row per id before they meet.
    """
    sent = requests.where(F.col("request_id").isNotNull()).select("request_id", "received_at", "method", "path")
    sent = dedup_by_key(sent, ["request_id"]).withColumn("_sent", F.lit(True))
    arrived = lines.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("method", "request_path")).alias("_line")
    )
    same = F.col("method").eqNullSafe(F.col("_line.method")) & F.col("path").eqNullSafe(F.col("_line.request_path"))
    problem = (
        F.when(F.col("_sent").isNull(), "unknown_request")
        .when(F.col("lines").isNull(), "missing")
        .when(F.col("lines") > 1, "repeated")
        .when(~same, "altered")
    )
    return (
        sent.join(arrived, "request_id", "full")
        .select("request_id", "received_at", F.coalesce("lines", F.lit(0)).alias("lines"), problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
