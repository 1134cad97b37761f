"""Small inputs whose result rows were worked out by hand: missing keys, ties,
rounding and rows that must not match."""

from __future__ import annotations

from ticketscope import schemas
from ticketscope.plans import attribution, business, logs, metrics, quality

D1, D2 = "2026-03-05", "2026-03-06"


def frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def clicks(spark, *rows):
    """Curated lines from (day, session, event_type, event_id, amount, utm_campaign)."""
    names = ("dt", "session_id", "event_type", "event_id", "amount", "utm_campaign")
    return frame(spark, schemas.CURATED_CLICKSTREAM, [{"source": "client", **dict(zip(names, r))} for r in rows])


def sales(spark, *rows):
    """Curated sales from (day, session, event_id, amount, quantity, payment_method, utm_campaign)."""
    names = ("dt", "session_id", "event_id", "amount", "quantity", "payment_method", "utm_campaign")
    return frame(spark, schemas.CURATED_TRANSACTIONS, [dict(zip(names, r)) for r in rows])


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_event_rank(spark):
    view = "view_event_detail"
    seen = clicks(
        spark,
        *[(D1, "s", view, 1)] * 3,
        (D1, "s", view, 2),
        *[(D1, None, view, None)] * 2,
        (D1, "s", "purchase", 3),
        (D1, "s", "View_Event_Detail", 4),
        (D2, "s", view, 1),
        (D2, "s", view, 5),
    )
    sold = sales(
        spark,
        (D1, "s", 1, 10.1),
        (D1, "s", 1, 0.205),  # 10.305 is rounded up, which ties with show 2
        (D1, "s", 2, 10.31),
        (D1, "s", None, 99.0),
        (D1, "s", 3, 50.0),
        *[(D2, "s", 5, 2.0)] * 3,
    )
    shows = frame(spark, schemas.CURATED_CATALOG, [{"event_id": 1, "name": "Rock"}, {"event_id": 2, "name": "Jazz"}])
    assert rows(metrics.event_rank(seen, sold, shows)) == [
        (1, D1, 3, 2, 10.31, 1.5, "Rock"),
        (2, D1, 1, 1, 10.31, 1.0, "Jazz"),
        (None, D1, 2, 0, 0.0, None, None),
        (5, D2, 1, 3, 6.0, 0.3333, None),
        (1, D2, 1, 0, 0.0, None, "Rock"),
    ]


def test_purchase_reconciliation(spark):
    clicked = clicks(
        spark,
        *[(D1, "s1", "purchase", 1)] * 2,
        (D1, "S1", "purchase", 1),
        (D1, "s2", "purchase", 1),
        (D1, None, "purchase", 1),
        (D1, "s3", "purchase", None),
        (D1, "s4", "begin_checkout", 1),
    )
    sold = sales(spark, (D2, "s1", 1, 5.0), *[(D1, "s4", 1, 5.0)] * 2, (D1, None, 1, 5.0), (D1, "s3", None, 5.0))
    assert sorted(rows(attribution.purchase_reconciliation(clicked, sold))) == [
        ("S1", 1, 1, 0, "click_only"),
        ("s1", 1, 2, 1, "matched"),
        ("s2", 1, 1, 0, "click_only"),
        ("s4", 1, 0, 2, "transaction_only"),
    ]


def test_campaign_attribution(spark):
    client = clicks(
        spark,
        (D1, "s1", "page_view", None, None, "a"),
        (D1, "s1", "purchase", None, 5.0, "a"),
        (D1, "s2", "purchase", None, None, "a"),
        (D1, None, "purchase", None, 1.0, "a"),
        (D1, "s1", "page_view", None, 7.0, "A"),
        (D1, "s3", "purchase", None, 2.5, None),
    )
    server = frame(
        spark,
        schemas.CURATED_CLICKSTREAM,
        [{"source": "server", "session_id": "s9", "event_type": "purchase", "amount": 100.0, "utm_campaign": "a"}],
    )
    campaigns = frame(spark, schemas.CURATED_CAMPAIGNS, [{"utm_campaign": "a", "channel": "email"}])
    assert sorted(rows(attribution.campaign_attribution(client.unionByName(server), campaigns))) == [
        ("A", None, 1, 0, 0, 0.0),
        ("a", "email", 2, 2, 3, 6.0),
        ("direct", "direct", 1, 1, 1, 2.5),
    ]


def test_log_errors_latency(spark):
    server = {"source": "server", "dt": D1}
    status = {1: 500, 2: 400, 3: 399}
    lines = [server | {"request_path": "/a", "latency_ms": float(n), "status_code": status.get(n)} for n in range(1, 21)]
    lines += [
        server | {"request_path": "/b"},
        server | {"latency_ms": 7.0},
        server | {"dt": None, "request_path": "/a", "latency_ms": 3.0},
        server | {"source": "client", "request_path": "/a", "latency_ms": 900.0},
    ]
    assert rows(logs.log_errors_latency(frame(spark, schemas.RAW_CLICK_LOG, lines))) == [
        (D1, "/a", 20, 2, 10.5, 19.0),
        (D1, None, 1, 0, 7.0, 7.0),
        (D1, "/b", 1, 0, None, None),
        (None, "/a", 1, 0, 3.0, 3.0),
    ]


def test_log_top_events(spark):
    def client(event_id, event_type, amount=None, source="client"):
        return {"source": source, "dt": D1, "event_id": event_id, "event_type": event_type, "amount": amount}

    lines = [
        client(1, "view_event_detail", 80.0),
        client(1, "purchase", 5.0),
        client(1, "purchase"),
        client(2, "purchase"),
        client(3, "view_event_detail"),
        client(None, "purchase", 9.0),
        client(1, "purchase", 9.0, source="server"),
    ]
    assert rows(logs.log_top_events(frame(spark, schemas.RAW_CLICK_LOG, lines))) == [
        (D1, 1, 1, 2, 5.0),
        (D1, 3, 1, 0, 0.0),
        (D1, 2, 0, 1, None),
    ]


def test_sales_reports(spark):
    sold = sales(
        spark,
        (D1, "s", 1, 33.33, 2, "card", "a"),
        (D1, "s", 1, 0.005, 2, "card", "a"),
        (D1, "s", 9, 5.0, 1, None, "b"),
        (D2, "s", None, 4.0, 1, "card", "A"),
        (D2, "s", None, 6.0, 1, "card", None),
    )
    costs = [("a", 100.0), ("b", 0.0), ("c", 10.0)]
    campaigns = frame(
        spark, schemas.CURATED_CAMPAIGNS, [{"utm_campaign": t, "channel": "email", "monthly_cost": c} for t, c in costs]
    )
    assert sorted(rows(business.campaign_spend_return(campaigns, sold))) == [
        ("a", "email", 100.0, 2, 33.34, 0.3334),
        ("b", "email", 0.0, 1, 5.0, None),
        ("c", "email", 10.0, 0, 0.0, 0.0),
    ]
    assert sorted(rows(business.daily_sales_by_payment(sold)), key=str) == [
        (D1, "card", 2, 4, 33.34),
        (D1, None, 1, 1, 5.0),
        (D2, "card", 2, 2, 10.0),
    ]
    shows = frame(
        spark,
        schemas.CURATED_CATALOG,
        [{"event_id": 1, "name": "Rock", "capacity": 3}, {"event_id": 2, "name": "Jazz", "capacity": 10}],
    )
    assert sorted(rows(business.show_sell_through(shows, sold))) == [(1, "Rock", 3, 4, 1.3333), (2, "Jazz", 10, 0, 0.0)]


def test_curation_reject_report(spark):
    line = {"student_id": "tn-0417", "timestamp": "2026-03-05T10:00:00Z"}
    log = [line, line, line | {"student_id": "tn-0388"}, line | {"student_id": None}, line | {"timestamp": "yesterday"}]
    show = {"event_id": "1", "name": "Rock", "city": "Bilbao", "category": "music", "event_date": "2026-04-01"}
    show |= {"base_price": "5", "capacity": "50"}
    shows = [show, show | {"name": "Jazz"}, show | {"event_id": "2"}, show | {"capacity": "49"}, show | {"name": " "}]
    campaign = {"utm_campaign": "a", "channel": "email", "monthly_cost": "0"}
    tags = [{}, {"channel": "social"}, {"utm_campaign": "A"}, {"utm_campaign": None}, {"monthly_cost": "-1"}]
    sale = {"transaction_id": "t1", "timestamp": "2026-03-05T10:00:00Z", "event_id": "1", "quantity": "10", "amount": "1"}
    changes = [{}, {}, {"transaction_id": "t2"}, {"quantity": "11"}, {"amount": "0.99"}, {"timestamp": "yesterday"}]
    report = quality.curation_reject_report(
        frame(spark, schemas.RAW_CLICK_LOG, log),
        frame(spark, schemas.RAW_CATALOG, shows),
        frame(spark, schemas.RAW_CAMPAIGNS, [campaign | c for c in tags]),
        frame(spark, schemas.RAW_TRANSACTIONS, [sale | c for c in changes]),
        "tn-0417",
    )
    assert sorted(rows(report)) == [
        ("campaigns", 5, 2, 1, 2),
        ("clickstream", 5, 3, 0, 2),
        ("events", 5, 2, 1, 2),
        ("transactions", 6, 3, 1, 2),
    ]
