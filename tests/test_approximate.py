"""Approximate log queries stay within their stated bounds of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ticketscope import queries
from ticketscope.sources.raw import RawTables

COUNTS = ["sessions_total", "sessions_event_list", "sessions_event_detail", "sessions_begin_checkout", "sessions_purchase"]


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_funnel_counts_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _by_key(queries.log_funnel(spark, folder), ["dt"])
    approx = _by_key(queries.log_funnel_approx(spark, folder), ["dt"])
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        for c in COUNTS:
            assert abs(approx[key][c] - row[c]) <= 0.05 * row[c], (key, c)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_bot_groups_exact_and_sessions_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    keys = ["dt", "ip", "page"]
    exact = _by_key(queries.log_suspected_bots(spark, folder), keys)
    approx = _by_key(queries.log_suspected_bots_approx(spark, folder), keys)
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        for c in ("requests", "errors", "purchases"):
            assert approx[key][c] == row[c]
        assert abs(approx[key]["sessions"] - row["sessions"]) <= 0.05 * row["sessions"]


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_p95_within_one_percent_of_the_rank(spark, request, which):
    folder = request.getfixturevalue(which)
    keys = ["dt", "request_path"]
    exact = _by_key(queries.log_errors_latency(spark, folder), keys)
    approx = _by_key(queries.log_errors_latency_approx(spark, folder), keys)
    assert exact.keys() == approx.keys()
    log = RawTables(spark, folder).click_log.where(F.col("source") == "server")
    values = {}
    for r in log.select("dt", "request_path", "latency_ms").where(F.col("latency_ms").isNotNull()).collect():
        values.setdefault((r.dt, r.request_path), []).append(r.latency_ms)
    for key, row in exact.items():
        a = approx[key]
        assert (a.requests, a.errors) == (row.requests, row.errors)
        assert abs(a.avg_latency_ms - row.avg_latency_ms) <= 1e-9 * max(1.0, abs(row.avg_latency_ms))
        ordered = sorted(values.get(key, []))
        if not ordered:
            assert a.p95_latency_ms is None
            continue
        n = len(ordered)
        exact_pos = -(-95 * n // 100)
        slack = max(1, 0.01 * n)
        positions = [i + 1 for i, v in enumerate(ordered) if v == a.p95_latency_ms]
        assert positions and min(abs(p - exact_pos) for p in positions) <= slack, key
