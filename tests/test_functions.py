"""Column functions on hand-built values, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ticketscope import schemas
from ticketscope.functions import casts, payload, web
from ticketscope.plans import logs


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_to_int_cuts_fractions_and_rejects_junk(spark):
    values = ["1.5", " 42 ", "+7", "-5", "1.", "1e3", "two", "", None, "0x10", "99999999999", " 410001"]
    got = [r[0] for r in one_col(spark, values).select(casts.to_int(F.col("v"))).collect()]
    assert got == [1, 42, 7, -5, 1, None, None, None, None, None, None, 410001]


def test_to_double_accepts_exponent_and_nan(spark):
    values = ["12.5", "1e3", "NaN", "12,50", "-9.99", "gratis", ".5", " 7 ", None]
    got = [r[0] for r in one_col(spark, values).select(casts.to_double(F.col("v"))).collect()]
    assert got[0] == 12.5 and got[1] == 1000.0 and got[2] != got[2]
    assert got[3:] == [None, -9.99, None, 0.5, 7.0, None]


def test_nan_fails_every_range(spark):
    df = spark.createDataFrame([(float("nan"),), (5.0,), (None,)], "v double")
    got = [r[0] for r in df.select(casts.in_range(F.col("v"), 1, 500)).collect()]
    assert got == [False, True, False]


def test_to_instant_rules(spark):
    values = [
        "2026-03-02T01:51:39.453844+00:00",
        "2026-03-02T01:51:39Z",
        "2026-03-02 01:51:39",  # no zone means UTC
        "2026-03-02T02:51:39+01:00",
        "2026-03-02T02:51+01:00",
        "2026-03-02",  # a day alone is not an instant
        "03/02/2026 01:51",
        "yesterday",
        "1772409600",
        "2026-02-30T01:00:00Z",
        "",
        None,
    ]
    df = one_col(spark, values).select(casts.utc_iso_text(casts.to_instant(F.col("v"))).alias("t"))
    got = [r.t for r in df.collect()]
    assert got[:5] == [
        "2026-03-02T01:51:39.453844+00:00",
        "2026-03-02T01:51:39+00:00",
        "2026-03-02T01:51:39+00:00",
        "2026-03-02T01:51:39+00:00",
        "2026-03-02T01:51:00+00:00",
    ]
    assert got[5:] == [None] * 7


def test_instant_parsing_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = one_col(spark, ["2026-03-02 23:30:00", "2026-03-02T23:30:00-05:00"])
        got = [r[0] for r in df.select(casts.utc_day_text(casts.to_instant(F.col("v")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == ["2026-03-02", "2026-03-03"]


def test_to_day_rules(spark):
    values = ["2026-03-05", "2026-3-5", "2026-03-05T10:00", "2026-03-05 junk", "2026/03/05", "05-03-2026",
              "2026-02-30", "2026", "2026-03", "TBD", None]
    got = [r[0] for r in one_col(spark, values).select(casts.to_day(F.col("v"))).collect()]
    d = dt.date(2026, 3, 5)
    assert got == [d, d, d, d, None, None, None, None, None, None, None]


def test_blank_handling_keeps_tabs(spark):
    values = ["", "  ", "\t", " x ", None]
    rows = one_col(spark, values).select(
        casts.blank_to_null(F.col("v")).alias("b"), casts.non_blank(F.col("v")).alias("n")
    ).collect()
    assert [r.b for r in rows] == [None, None, "\t", " x ", None]
    assert [r.n for r in rows] == [False, False, True, True, False]


def test_client_ip(spark):
    rows = [
        ("10.1.1.1 , 172.16.0.9", "127.0.0.1"),
        ("   ", "127.0.0.1"),  # only spaces still counts as a header
        ("", "127.0.0.1"),
        (None, None),
        ("  100.64.7.23 , 172.16.0.9 , ", "127.0.0.1"),
    ]
    df = spark.createDataFrame(rows, "xff string, peer string")
    got = [r[0] for r in df.select(web.client_ip(F.col("xff"), F.col("peer"))).collect()]
    assert got == ["10.1.1.1", "", "127.0.0.1", "unknown", "100.64.7.23"]


def test_query_params_decoding(spark):
    queries = [
        "utm_campaign=lanzamiento_oto%C3%B1o",
        "utm_campaign=%ZZ",
        "&id=410161",
        "utm_campaign=vip+fans&id=1&id=2",
        "utm_campaign=%E2%82%AC10&id=410268",
        "utm_campaign",
        "xutm_campaign=a",
        "utm_campaign=a%2Bb%ZZ%41",
        "",
    ]
    df = one_col(spark, queries, "q").select(
        web.query_param(F.col("q"), "utm_campaign").alias("u"), web.query_param(F.col("q"), "id").alias("i")
    )
    got = [(r.u, r.i) for r in df.collect()]
    assert got == [
        ("lanzamiento_otoño", None),
        ("%ZZ", None),
        (None, "410161"),
        ("vip fans", "1"),
        ("€10", "410268"),
        ("", None),
        (None, None),
        ("a+b%ZZA", None),
        (None, None),
    ]


def test_payload_validity(spark):
    # Made-up tracking bodies for the test.
    bodies = [
        '{"event_id": 410, "amount": 12.5, "page": "/"}',
        '{"event_id": "410", "amount": "12.50"}',
        '{"event_id": 12.0}',
        '{"event_id": 12.5}',
        '{"event_id": "abc"}',
        '{"event_id": true}',
        '{"amount": "12,50"}',
        '{"student_id": 5}',
        '{"session_id": null, "cart": {"items": 2}}',
        '[1, 2]',
        '{"student_id": "tn-0417", "timest',
        None,
    ]
    df = one_col(spark, bodies, "body").select(payload.is_valid(payload.parse(F.col("body"))).alias("ok"))
    assert [r.ok for r in df.collect()] == [True, True, True, False, False, False, False, False, True, False, False, False]


def test_payload_extras(spark):
    # Made-up tracking bodies for the test.
    bodies = [
        '{"page": "/", "cart": {"items": 2, "coupon": "VERANO"}, "lang": "es-ES", "n": null, "ok": true, "x": 1.50}',
        '{"page": "/"}',
    ]
    df = one_col(spark, bodies, "body").select(payload.extras(F.col("body")).alias("x"))
    got = [r.x for r in df.collect()]
    assert got == [
        {"cart": '{"items":2,"coupon":"VERANO"}', "lang": "es-ES", "n": "null", "ok": "true", "x": "1.5"},
        {},
    ]


def test_local_day_keeps_the_written_offset(spark):
    rows = [
        ("2026-03-02T00:30:00+02:00", dt.datetime(2026, 3, 1, 22, 30)),
        ("2026-03-02T23:30:00-05:00", dt.datetime(2026, 3, 3, 4, 30)),
        ("not-a-time", dt.datetime(2026, 3, 5, 1, 0)),
        (None, dt.datetime(2026, 3, 6, 1, 0)),
    ]
    df = spark.createDataFrame(rows, "t string, r timestamp")
    got = [x[0] for x in df.select(web.local_day(F.col("t"), F.col("r"))).collect()]
    assert got == [dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 5), dt.date(2026, 3, 6)]


def test_text_after_a_payload_is_no_payload(spark):
    bodies = ['{"a":1}]', '{"a":1}] xyz', '{"a":1},0] xyz', '{"a":1},{"b":2}', '{"a":1},"end":0}', '{"a":1}} ', "", ' {"a":[1,{"b":"]}"}]} ']
    got = one_col(spark, bodies, "body").select(payload.accepted(F.col("body"))).collect()
    assert [r[0] for r in got] == [False] * 7 + [True]


def test_query_names_are_compared_as_written(spark):
    queries = ["i%64=5&id=6", "id=a%20b+c&id=2", "xid=1", "id", None]
    got = one_col(spark, queries).select(web.query_param(F.col("v"), "id")).collect()
    assert [r[0] for r in got] == ["6", "a b c", None, "", None]


def test_huge_amounts_stay_in_the_sum(spark):
    line = dict.fromkeys(schemas.LOG_FIELDS) | {"dt": "2026-03-05", "source": "client", "event_type": "purchase"}
    amounts = [(1, 1e25), (1, 5.0), (2, 0.1), (2, 0.2), (3, None), (4, 1e25)]
    rows = [tuple((line | {"event_id": show, "amount": a})[f] for f in schemas.LOG_FIELDS) for show, a in amounts]
    got = logs.log_top_events(spark.createDataFrame(rows, schemas.RAW_CLICK_LOG))
    assert {r["event_id"]: r["revenue_total"] for r in got.collect()} == {1: 1e25 + 5.0, 2: 0.3, 3: None, 4: 1e25}
