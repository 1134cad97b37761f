"""Hand-built cases for the session products, the incremental metrics, the
quarantine and the delivery check.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import functions as F

from tests.compare import normalized
from ticketscope import queries, schemas
from ticketscope.plans import curate, incremental, metrics, quality, sessions
from ticketscope.sources.raw import RawTables
from ticketscope.sources.tables import fresh_dir

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def at(second: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=second)


def clicks(spark, *rows):
    """Curated log rows from dictionaries; ``t`` is the second."""
    names = schemas.CURATED_CLICKSTREAM.fieldNames()
    base = dict.fromkeys(names) | {"dt": "2026-03-05", "source": "client", "event_type": "page_view", "page": "/"}
    full = [base | {"timestamp_ts": at(r["t"])} | {k: v for k, v in r.items() if k != "t"} for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], schemas.CURATED_CLICKSTREAM)


def sales(spark, *rows):
    """Curated sales from (session, second, amount)."""
    full = [(f"tx-{i}", at(t), "2026-03-05", s, 1, 1, a, "card", "ignored", None) for i, (s, t, a) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.CURATED_TRANSACTIONS)


def test_session_table(spark):
    log = clicks(
        spark,
        {"session_id": "a", "t": 0, "page": "/z", "event_type": "purchase"},
        {"session_id": "a", "t": 0, "page": "https://shop.example?x=/y"},
        {"session_id": "a", "t": 5, "page": "/b?q=1", "event_type": "begin_checkout"},
        {"session_id": "a", "t": 5, "page": "/a#top"},
        {"session_id": "a", "t": 9, "page": "/server", "source": "server"},
        {"session_id": "b", "t": 1, "page": "/track", "source": "server", "event_type": "Purchase"},
        {"session_id": None, "t": 1},
    )
    got = sessions.session_table(log, sales(spark, ("a", 1, 10.5), ("a", 2, 0.25), (None, 1, 7.0), ("c", 1, 7.0)))
    assert sorted(map(tuple, got.collect())) == [
        ("a", at(0), at(9), 5, "/", "/a", "purchase", 2, 10.75),
        ("b", at(1), at(1), 1, None, None, None, 0, 0.0),
    ]
    stored = sessions.store_session_table(spark, got, fresh_dir(spark, "sessions-test"))
    assert normalized(stored.collect()) == normalized(got.collect())


def test_landing_page_performance(spark):
    def request(session, ms, status=200):
        return {"session_id": session, "t": 3, "source": "server", "latency_ms": ms, "status_code": status}

    log = clicks(
        spark,
        {"session_id": "a", "t": 0, "page": "/home"},
        {"session_id": "a", "t": 9, "event_type": "purchase"},
        *[request("a", float(ms)) for ms in range(1, 21)],
        request("a", float("nan"), 500),
        request("a", None, 404),
        {"session_id": "b", "t": 0, "page": "/home"},
        request("c", None),
        request(None, 900.0, 500),
    )
    got = sorted(map(tuple, sessions.landing_page_performance(log).collect()), key=str)
    assert got == [
        ("/home", False, 1, 0, 0, 0, None, None),
        ("/home", True, 1, 1, 22, 2, 10.5, 19.0),
        (None, False, 1, 0, 1, 0, None, None),
    ]


def test_campaign_sales_by_session(spark):
    log = clicks(
        spark,
        {"session_id": "a", "t": 0, "utm_campaign": "y"},
        {"session_id": "a", "t": 0, "utm_campaign": "x"},
        {"session_id": "a", "t": 10, "utm_campaign": "z"},
        {"session_id": "a", "t": 10, "utm_campaign": "w"},
        {"session_id": "a", "t": 10.000001, "utm_campaign": "late"},
        {"session_id": "a", "t": 7200, "utm_campaign": None},
        {"session_id": "b", "t": 50, "utm_campaign": "x"},
    )
    campaigns = spark.createDataFrame([("c1", "x", "search", 1.0, None, None, None)], schemas.CURATED_CAMPAIGNS)
    sold = sales(
        spark,
        ("a", 10, 1.0),  # first x, last w: a tag at the time of the sale counts, one after it does not
        ("a", 7300, 2.0),  # an hour bucket later: first x, last late
        ("b", 49, 4.0),  # before its first tag: direct
        ("elsewhere", 1, 8.0),
        (None, 1, 16.0),
    )
    got = sorted(map(tuple, sessions.campaign_sales_by_session(log, sold, campaigns).collect()), key=str)
    assert got == [
        ("direct", "direct", 1, 4.0, 1, 4.0),
        ("late", None, 0, 0.0, 1, 2.0),
        ("w", None, 0, 0.0, 1, 1.0),
        ("x", "search", 2, 3.0, 0, 0.0),
        (None, None, 2, 24.0, 2, 24.0),
    ]


def test_traffic_source_review(spark):
    log = clicks(
        spark,
        *[{"session_id": "a", "t": i, "ip": "1.1.1.1", "page": "/p"} for i in range(130)],
        {"session_id": "b", "t": 1, "ip": "1.1.1.1", "dt": "2026-03-06", "status_code": 500},
        {"session_id": None, "t": 1, "ip": "1.1.1.1"},
        {"session_id": "b", "t": 1, "ip": "2.2.2.2"},
        *[{"session_id": "n", "t": i, "ip": None} for i in range(130)],
    )
    sold = sales(spark, ("a", 1, 5.0), ("b", 1, 6.0), ("n", 1, 7.0))
    got = sessions.traffic_source_review(metrics.anomalies_keyed(log, sold), log, sold)
    assert list(map(tuple, got.collect())) == [("1.1.1.1", 1, 1, ["high_request_volume"], 132, 1, 2, 2, 11.0)]


def test_log_delivery(spark):
    requests = spark.createDataFrame(
        [(i, T0, "GET", "/a") for i in range(1, 5)] + [(5, T0, None, "/a"), (5, T0, None, "/a"), (None, T0, "GET", "/a")],
        "request_id long, received_at timestamp, method string, path string",
    )
    lines = spark.createDataFrame(
        [(1, "GET", "/a"), (2, "GET", "/a"), (2, "GET", "/a"), (3, "get", "/a"), (5, None, "/a"), (9, "GET", "/a")]
        + [(None, "GET", "/a")] * 2,
        "request_id long, method string, request_path string",
    )
    assert sorted(map(tuple, quality.check_log_delivery(requests, lines).collect()), key=str) == [
        (2, T0, 2, "repeated"),
        (3, T0, 1, "altered"),
        (4, T0, 0, "missing"),
        (9, None, 1, "unknown_request"),
        (None, None, 2, "unknown_request"),
    ]


def test_quarantine_lists_faulty_fields(spark):
    log = spark.createDataFrame(
        [("tn-1", "soon", "s1"), ("tn-1", "2026-03-05T12:00:00Z", "s2"), ("tn-2", "soon", "s3"), ("tn-1", None, "")],
        "student_id string, timestamp string, session_id string",
    )
    catalog = spark.createDataFrame(
        [
            ("1", "A", "Lugo", "music", "2026-03-05", "10", "100", "1", "", ""),
            ("abc", "", "Lugo", " ", "2026-03-05", "gratis", "100", "1", "", ""),
        ],
        ", ".join(f"{c} string" for c in schemas.CATALOG_FIELDS),
    )
    campaigns = spark.createDataFrame([], "campaign_id string, utm_campaign string, channel string, monthly_cost string, "
                                      "start_dt string, end_dt string, created_at string")
    sold = spark.createDataFrame([], ", ".join(f"{c} string" for c in schemas.TRANSACTION_FIELDS))
    got = curate.rejected_rows(log, catalog, campaigns, sold, "tn-1")
    assert sorted(map(tuple, got["clickstream"].collect()), key=str) == [
        ("tn-1", "soon", "s1", ["timestamp"]),
        ("tn-1", None, "", ["timestamp"]),
    ]
    (show,) = got["events"].collect()
    assert show["fields"] == ["base_price", "category", "event_id", "name"] and show["base_price"] == "gratis"
    assert got["campaigns"].count() == got["transactions"].count() == 0


def test_quarantine_agrees_with_reject_report(spark, odd_dir):
    listed = {r["table_name"]: r["count"] for r in queries.curation_quarantine(spark, odd_dir).groupBy("table_name").count().collect()}
    again = queries.curation_quarantine(spark, odd_dir)
    assert again.count() == sum(listed.values())
    assert again.where((F.size("fields") == 0) | (F.col("record_id") == "")).count() == 0
    for r in queries.curation_reject_report(spark, odd_dir).where("table_name != 'clickstream'").collect():
        assert listed.get(r["table_name"], 0) == r["rows_invalid"]


def test_batches_in_any_cut_give_the_metrics_of_the_whole_log(spark, small_dir):
    raw = RawTables(spark, small_dir)
    tenant = queries.DEFAULT_TENANT
    bought, shows = curate.curate_transactions(raw.ticket_transactions), curate.curate_catalog(raw.show_catalog)
    bought, shows = bought.checkpoint(), shows.checkpoint()
    base = fresh_dir(spark, "incremental-test")
    early = F.coalesce(F.col("dt") < "2026-03-10", F.lit(False))
    for batch, lines in ((0, early), (1, ~early), (1, ~early)):
        incremental.take_batch(raw.click_log.where(lines), batch, base, bought, shows, tenant)
    # Another line of a stored day, arriving late, refreshes that day alone.
    late = raw.click_log.where("dt = '2026-03-05'").limit(1)
    assert incremental.take_batch(late, 2, base, bought, shows, tenant) == ["2026-03-05"]
    log = curate.curate_clickstream(raw.click_log.unionByName(late), tenant)
    whole = {
        "funnel_daily": metrics.funnel_daily(log),
        "event_rank": metrics.event_rank(log, bought, shows),
        "anomalies_keyed": metrics.anomalies_keyed(log, bought),
    }
    for name, expected in whole.items():
        stored = spark.read.schema(expected.schema).parquet(f"{base}/{name}").select(*expected.columns).fillna("", ["dt"])
        assert normalized(stored.collect()) == normalized(expected.collect())
    kpis = incremental.daily_kpis(spark, base)
    assert kpis.count() == whole["funnel_daily"].count()
    suspicious = whole["anomalies_keyed"].where("is_anomaly").count()
    assert kpis.agg(F.sum("suspicious_pairs")).first()[0] == suspicious


def test_metrics_of_a_batch_are_written_side_by_side(spark, small_dir, monkeypatch):
    raw, base = RawTables(spark, small_dir), fresh_dir(spark, "incremental-test")
    bought = curate.curate_transactions(raw.ticket_transactions).checkpoint()
    shows = curate.curate_catalog(raw.show_catalog).checkpoint()
    together, write = threading.Barrier(len(incremental.METRICS), timeout=60), incremental.write_table

    def write_together(rows, path, partition_by):
        if not path.endswith("/clickstream"):
            together.wait()
        write(rows, path, partition_by)

    monkeypatch.setattr(incremental, "write_table", write_together)
    open_files = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    day = raw.click_log.where("dt = '2026-03-05'")
    assert incremental.take_batch(day, 0, base, bought, shows, queries.DEFAULT_TENANT) == ["2026-03-05"]
    assert incremental.daily_kpis(spark, base).count() == 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == open_files
