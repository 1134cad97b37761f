"""Hand-built cases for the analytical products: both sides of every
threshold, repeated anomaly rows, and the funnel's counting rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import normalized
from ticketscope import queries, schemas
from ticketscope.plans import attribution, curate, logs, metrics, quality
from ticketscope.sources.raw import RawTables

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def clicks(spark, rows):
    """Curated clickstream rows from (dt, session, event_type, ip, page, status)."""
    full = []
    for i, (day, session, event_type, ip, page, status) in enumerate(rows):
        values = {f: None for f in schemas.CURATED_CLICKSTREAM.fieldNames()}
        values.update(
            student_id="tn-0417", timestamp=f"{day}T12:00:00Z", dt=day, session_id=session,
            event_type=event_type, source="client" if status is None else "server", page=page, ip=ip,
            status_code=status, timestamp_ts=T0 + dt.timedelta(seconds=i),
        )
        full.append(tuple(values[f] for f in schemas.CURATED_CLICKSTREAM.fieldNames()))
    return spark.createDataFrame(full, schemas.CURATED_CLICKSTREAM)


def sales(spark, rows):
    """Curated transactions from (dt, session, event_id, amount)."""
    full = [
        (f"tx-{i}", T0, day, session, event_id, 1, amount, "card", None, None)
        for i, (day, session, event_id, amount) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.CURATED_TRANSACTIONS)


def burst(day, ip, page, n, errors=0, sessions=("s1",), event_type="page_view"):
    out = []
    for i in range(n):
        status = 500 if i < errors else None
        out.append((day, sessions[i % len(sessions)], event_type, ip, page, status))
    return out


def test_anomaly_thresholds_both_sides(spark):
    d = "2026-03-05"
    rows = (
        burst(d, "1.1.1.1", "/a", 120)  # exactly high volume
        + burst(d, "1.1.1.2", "/a", 119, errors=7)  # just under both, has a sale below
        + burst(d, "1.1.1.3", "/a", 10, errors=8, sessions=("s3",))  # exactly high errors
        + burst(d, "1.1.1.4", "/a", 80, sessions=("s4",))  # no sale: flagged
        + burst(d, "1.1.1.5", "/a", 79, sessions=("s5",))  # one under
    )
    tx = sales(spark, [(d, "s1", 1, 10.0)])
    keyed = {r.ip: r.reason for r in metrics.anomalies_keyed(clicks(spark, rows), tx).collect()}
    assert keyed == {
        "1.1.1.1": "high_request_volume",
        "1.1.1.2": "normal",
        "1.1.1.3": "high_error_volume",
        "1.1.1.4": "high_requests_without_transactions",
        "1.1.1.5": "normal",
    }


def test_anomaly_rows_repeat_once_per_session_on_the_address(spark):
    d = "2026-03-05"
    rows = (
        burst(d, "9.9.9.9", "/a", 90, sessions=("paid", "unpaid", None))
        + burst(d, "9.9.9.9", "/b", 3, sessions=("paid",))
        + [(d, "x", "page_view", None, "/c", None)]
    )
    tx = sales(spark, [(d, "paid", 1, 10.0)])
    got = sorted((str(r.ip), r.page, r.reason) for r in metrics.anomalies(clicks(spark, rows), tx).collect())
    assert got == sorted(
        [
            ("9.9.9.9", "/a", "high_requests_without_transactions"),
            ("9.9.9.9", "/a", "high_requests_without_transactions"),
            ("9.9.9.9", "/a", "normal"),
            ("9.9.9.9", "/b", "normal"),
            ("9.9.9.9", "/b", "normal"),
            ("9.9.9.9", "/b", "normal"),
            ("None", "/c", "normal"),
        ]
    )
    keyed = sorted((r.page, r.reason) for r in metrics.anomalies_keyed(clicks(spark, rows), tx).collect())
    assert keyed == [("/a", "high_requests_without_transactions"), ("/b", "normal"), ("/c", "normal")]


def test_funnel_counts_null_session_and_independent_stages(spark):
    d1, d2 = "2026-03-05", "2026-03-06"
    rows = [
        (d1, "a", "purchase", "ip", "/", None),  # purchase without checkout
        (d1, None, "page_view", "ip", "/", None),  # missing session counts once
        (d1, None, "view_event_list", "ip", "/", None),
        (d1, "b", "view_event_list", "ip", "/", None),
        (d2, "a", "begin_checkout", "ip", "/", None),  # session on two days
        (d2, "a", "Purchase", "ip", "/", None),  # case matters
    ]
    got = {r.dt: tuple(r)[1:] for r in metrics.funnel_daily(clicks(spark, rows)).collect()}
    assert got == {d1: (3, 2, 0, 0, 1, 0.3333), d2: (1, 0, 0, 1, 0, 0.0)}


def test_suspected_bot_rules(spark):
    d = "2026-03-05"
    rows = (
        burst(d, "2.2.2.1", "/", 80, sessions=("s",), event_type="purchase")
        + burst(d, "2.2.2.2", "/", 79, sessions=("s",), event_type="purchase")
        + burst(d, "2.2.2.3", "/", 50)
        + burst(d, "2.2.2.4", "/", 49)
        + burst(d, "2.2.2.5", "/", 9, errors=8, event_type="purchase")
    )
    log = clicks(spark, rows).drop("timestamp_ts")
    kept = [r.ip for r in logs.log_suspected_bots(log).collect()]
    assert kept == ["2.2.2.1", "2.2.2.3", "2.2.2.5"]


def test_keyed_anomalies_are_unique_and_collapse_the_repeated_rows(spark, odd_dir):
    keyed = queries.anomalies_keyed(spark, odd_dir)
    keys = ["dt", "ip", "page"]
    assert keyed.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
    priority = F.when(F.col("reason") == "high_request_volume", 1).when(
        F.col("reason") == "high_error_volume", 2
    ).when(F.col("reason") == "high_requests_without_transactions", 3).otherwise(4)
    collapsed = (
        queries.anomalies(spark, odd_dir)
        .withColumn("_p", priority)
        .groupBy(*keys)
        .agg(F.min(F.struct("_p", "dimension", "requests", "errors", "purchases", "is_anomaly", "reason")).alias("r"))
        .select(*keys, "r.dimension", "r.requests", "r.errors", "r.purchases", "r.is_anomaly", "r.reason")
    )
    left = keyed.select(*collapsed.columns)
    assert left.exceptAll(collapsed).count() == 0 and collapsed.exceptAll(left).count() == 0


def test_duplicate_lines_equal_grouping_whole_lines(spark, odd_dir):
    log = RawTables(spark, odd_dir).click_log
    narrow = sorted((str(r.dt), r.extra_copies) for r in quality.check_duplicate_log_lines(log).collect())
    whole = log.groupBy(*log.columns).count().where("count > 1").groupBy("dt").agg(F.sum(F.col("count") - 1).alias("extra"))
    wide = sorted((str(r.dt), r.extra) for r in whole.collect())
    assert narrow == wide and narrow


def test_values_moved_between_fields_are_not_repeats(spark):
    base = {f: None for f in schemas.LOG_FIELDS}
    a = dict(base, dt="2026-03-05", action="click")
    b = dict(base, dt="2026-03-05", element_id="click")
    rows = [tuple(r[f] for f in schemas.LOG_FIELDS) for r in (a, b, a)]
    df = spark.createDataFrame(rows, schemas.RAW_CLICK_LOG)
    assert [tuple(r) for r in quality.check_duplicate_log_lines(df).collect()] == [("2026-03-05", 1)]


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = RawTables(spark, odd_dir)

    def shuffled(df, seed):
        return df.repartition(7, F.rand(seed))

    def products(log, tx, catalog, campaigns):
        clicks = curate.curate_clickstream(log, "tn-0417")
        transactions = curate.curate_transactions(tx)
        cat = curate.curate_catalog(catalog)
        return {
            "catalog": cat,
            "transactions": transactions,
            "campaigns": curate.curate_campaigns(campaigns),
            "event_rank": metrics.event_rank(clicks, transactions, cat),
            "anomalies": metrics.anomalies(clicks, transactions),
            "last_campaign": attribution.attribution_last_campaign(clicks),
            "first_touch": attribution.attribution_first_touch(clicks),
            "latency": logs.log_errors_latency(log),
            "top_events": logs.log_top_events(log),
        }

    plain = products(raw.click_log, raw.ticket_transactions, raw.show_catalog, raw.ad_campaigns)
    mixed = products(
        shuffled(raw.click_log, 1), shuffled(raw.ticket_transactions, 2),
        shuffled(raw.show_catalog, 3), shuffled(raw.ad_campaigns, 4),
    )
    for name in plain:
        assert normalized(plain[name].collect()) == normalized(mixed[name].collect()), name
