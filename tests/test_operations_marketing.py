"""Hand-worked cases for the server and campaign products.  All rows are made
up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_sessions import at, clicks
from ticketscope.plans import business, marketing, operations


def request(t, **more):
    return {"t": t, "source": "server", "ip": "1.1.1.1", "user_agent": "ua", "request_path": "/p"} | more


def exploded_rows(plan) -> int:
    """Rows that the explode steps of an executed plan made."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return exploded_rows(plan.executedPlan())
    if name.endswith("QueryStage"):
        return exploded_rows(plan.plan())
    made = plan.metrics().apply("numOutputRows").value() if name == "Generate" else 0
    return made + sum(exploded_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_server_request_sessions(spark):
    seen = {"source": "client", "ip": "1.1.1.1", "user_agent": "ua"}
    log = clicks(
        spark,
        seen | {"t": 0, "session_id": "b"},
        seen | {"t": 0, "session_id": "a"},
        seen | {"t": 5, "session_id": None},
        seen | {"t": 5, "session_id": "z", "user_agent": ""},
        request(0),
        request(1800),
        request(1800),
        request(1801),
        request(9, session_id="own"),
        request(9, ip="unknown"),
        request(9, user_agent=None),
        request(9, user_agent=""),
    )
    got = [(r["timestamp_ts"], r["session_id"], r["match"]) for r in operations.server_request_sessions(log).collect()]
    assert sorted(got, key=str) == sorted(
        [
            (at(0), "a", "inferred"),
            (at(1800), "a", "inferred"),
            (at(1800), "a", "inferred"),
            (at(1801), None, "none"),
            (at(9), "own", "logged"),
            (at(9), None, "none"),
            (at(9), None, "none"),
            (at(9), "z", "inferred"),
        ],
        key=str,
    )


def test_peak_request_rates(spark):
    log = clicks(spark, *[request(t) for t in (0, 0, 59.5, 60, 119.9, 119.9, 400)], request(1, ip=None), request(1, ip="unknown"))
    for bucket in (60, 70, 3600):
        got = operations.peak_request_rates(log, bucket_seconds=bucket).collect()
        # From 59.5 to 119.5 lie two requests, from 60 to 120 three, from 0 to 60 three.
        assert [tuple(r) for r in got] == [("1.1.1.1", 7, 3, at(0))]


def test_endpoint_incidents(spark):
    """An hour of ten requests with one error, then two bad hours, a good one
    and another bad one."""
    errors = {0: 1, 1: 8, 2: 10, 3: 1, 4: 9}
    rows = [request(3600 * h + k, status_code=500 if k < n else 200, latency_ms=10.0) for h, n in errors.items() for k in range(10)]
    got = operations.endpoint_incidents(clicks(spark, *rows))
    # The medians before: 0.1, then of (0.1, 0.8) the lower, 0.1, and 0.1 of (0.1, 0.1, 0.8, 1.0) the lower middle.
    assert sorted(tuple(r) for r in got.collect()) == [
        ("/p", "error_rate", at(3600), at(7200), 1.0, 0.1),
        ("/p", "error_rate", at(4 * 3600), at(4 * 3600), 0.9, 0.1),
    ]


def test_slow_hours_need_enough_requests(spark):
    def hour(h, n, ms):
        return [request(3600 * h + k, status_code=200, latency_ms=ms) for k in range(n)]

    nan = [request(3600 * 2 + 100, latency_ms=float("nan")), request(3600 * 2 + 101, latency_ms=None)]
    got = operations.endpoint_incidents(clicks(spark, *hour(0, 5, 10.0), *hour(1, 49, 90.0), *hour(2, 50, 21.0), *nan))
    assert [tuple(r) for r in got.collect()] == [("/p", "p95_latency_ms", at(7200), at(7200), 21.0, 10.0)]


def test_removal_credit_of_three_campaigns(spark):
    """Paths: a then b bought, a lost, b bought, c lost."""

    def tag(session, t, name, event="page_view"):
        return {"session_id": session, "t": t, "utm_campaign": name, "event_type": event}

    log = clicks(
        spark,
        tag("1", 0, "a"),
        tag("1", 0, "a"),
        tag("1", 1, "b"),
        tag("1", 2, None, "purchase"),
        tag("1", 3, "c"),
        tag("2", 0, "a"),
        tag("3", 0, "b", "purchase"),
        tag("4", 0, "c"),
        tag("5", 0, None, "purchase"),
        tag(None, 0, "a"),
    )
    got = {r[0]: tuple(r)[1:] for r in marketing.campaign_removal_credit(log).collect()}
    # Half start with a, of which half go on to b; b always buys: 1/4 + 1/4.
    # Without a 1/4 is left, without b nothing, without c all.
    assert got["a"] == pytest.approx((2, 0.5, 2 / 3))
    assert got["b"] == pytest.approx((2, 1.0, 4 / 3))
    assert got["c"] == pytest.approx((1, 0.0, 0.0))


def test_removal_credit_without_paths(spark):
    assert marketing.campaign_removal_credit(clicks(spark)).count() == 0
    only_lost = clicks(spark, {"session_id": "1", "t": 0, "utm_campaign": "a"})
    assert [tuple(r) for r in marketing.campaign_removal_credit(only_lost).collect()] == [("a", 1, 0.0, 0.0)]
    assert not marketing.removal_effects(np.ones(1), np.zeros((1, 1)), np.zeros(1), np.ones(1)).any()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    texts = sorted({"".join(rng.choice(list("abé"), rng.integers(1, 9))) for _ in range(150)})
    left, right = texts[::2], texts[1::2]
    found = marketing.near_texts(
        spark.createDataFrame([(t,) for t in left], "text string"), spark.createDataFrame([(t,) for t in right], "other string")
    )
    expected = {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}
    assert {tuple(r) for r in found.select("text", "other", "edits").collect()} == expected


def test_campaign_tag_repair(spark):
    known = spark.createDataFrame([("Noche_Blanca",), ("flash24",), ("flash25",), ("x",)], "utm_campaign string")
    asked = ["noche_blanca ", "noche_blnaca", "flash2", "flash245", "\t", "rebajas"]
    unknown = spark.createDataFrame([(tag, 3, 2) for tag in asked], "utm_campaign string, rows long, sessions long")
    got = {r["utm_campaign"]: (r["suggested_campaign"], r["edits"]) for r in marketing.campaign_tag_repair(unknown, known).collect()}
    assert got == {
        "noche_blanca ": ("Noche_Blanca", 0),
        "noche_blnaca": ("Noche_Blanca", 2),
        "flash2": (None, None),
        "flash245": (None, None),
        "\t": (None, None),
        "rebajas": (None, None),
    }


def test_shows_viewed_together(spark):
    def view(session, show):
        return {"session_id": session, "t": 0, "event_type": "view_event_detail", "event_id": show}

    log = clicks(spark, view("a", 1), view("a", 2), view("a", 2), view("b", 2), view("b", 1), view("c", 1), view("c", 3), view("d", 4), view(None, 1), view("c", None))
    got = marketing.shows_viewed_together(log)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, 3, 2, 2, pytest.approx(4 / 3)), (1, 3, 3, 1, 1, pytest.approx(4 / 3))]


def test_outlier_sales(spark):
    rows = [("a", 1, 1, 10.0), ("b", 1, 2, 20.0), ("c", 1, 1, 21.0), ("c", 1, 1, 21.0), ("c", 1, 1, 20.0), ("d", 1, 4, 19.0), ("e", 2, 1, 99.0)]
    sales = spark.createDataFrame(rows, "transaction_id string, event_id int, quantity int, amount double")
    # Prices of show 1: 4.75, 10, 10, 20, 21.
    assert sorted(tuple(r) for r in business.outlier_sales(sales).collect()) == [
        ("c", 1, 1, 21.0, 21.0, 10.0),
        ("d", 1, 4, 19.0, 4.75, 10.0),
    ]
