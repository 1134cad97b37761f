"""Reruns with changed input, and inputs outside the usual form (all made up
for these tests)."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from ticketscope.functions import payload
from ticketscope.operators import dense_rank
from ticketscope.plans import jobs, logs, quality
from ticketscope.sources.raw import RawTables
from ticketscope.sources.tables import fresh_dir, read_analytics


def test_rerun_counts_what_it_writes_and_nothing_twice(spark, small_dir):
    raw = RawTables(spark, small_dir)
    curated, analytics = fresh_dir(spark, "curated"), fresh_dir(spark, "analytics")

    def run(catalog, sales):
        inputs = jobs.RawInputs(raw.click_log, catalog, raw.ad_campaigns, sales)
        written = {r["table_name"]: r["rows"] for r in jobs.run_curation(spark, inputs, curated, "tn-0417").collect()}
        ranked = {r["table_name"]: r["rows"] for r in jobs.run_analytics(spark, curated, analytics).collect()}
        return written, ranked, read_analytics(spark, analytics, "event_rank").cache()

    before, ranked, first = run(raw.show_catalog, raw.ticket_transactions)
    keys, revenue = first.select("dt", "event_id").distinct().count(), first.agg(F.sum("revenue_total")).first()[0]
    assert keys == first.count() == ranked["event_rank"]
    moved_shows = raw.show_catalog.withColumn("category", F.lit("talks"))
    moved_sales = raw.ticket_transactions.withColumn("payment_method", F.lit("cash"))
    after, _, second = run(moved_shows, moved_sales)
    assert after["events"] <= before["events"] + 5 and after["transactions"] == before["transactions"]
    assert second.select("dt", "event_id").distinct().count() == second.count() == keys
    assert math.isclose(second.agg(F.sum("revenue_total")).first()[0], revenue)


def test_rank_of_many_values_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        values = spark.range(1_200_000).select((F.col("id") * 7 % 1_200_000).cast("double").alias("v"))
        wrong = dense_rank(values, "v", "rank").where(F.col("rank") != 1_200_000 - F.col("v"))
        assert wrong.count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_only_whole_json_objects_are_payloads(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    bodies = ['{"a":1}', '{"a":1,"a":2}', ' {"a":1} ', '{"a":1} xyz', '{"a":1},{"b":2}', "{'a':1}", "[]", "", None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = df.select(payload.accepted(F.col("body")).alias("ok"), payload.extras(F.col("body")).alias("x")).collect()
    assert [bool(r["ok"]) for r in rows] == [True, True, True] + [False] * 6
    assert [r["x"] is not None for r in rows] == [True, True, True] + [False] * 6


def test_latency_that_is_no_number(spark):
    rows = [("2026-03-02", "/a", x, 200, "server") for x in (10.0, float("nan"), 30.0, None)]
    log = spark.createDataFrame(rows, "dt string, request_path string, latency_ms double, status_code long, source string")
    for query in (logs.log_errors_latency, logs.log_errors_latency_approx):
        r = query(log).first()
        assert (r["requests"], r["avg_latency_ms"]) == (4, 20.0)


def test_bot_groups_by_hand(spark):
    def lines(n, ip, session, status=200, event="page_view"):
        return [("2026-03-02", ip, "/p", f"{session}{k % 3}" if session else None, status, event) for k in range(n)]

    rows = lines(80, "a", "s") + lines(79, "b", "s", event="purchase") + lines(8, "c", None, 404) + lines(50, None, "t")
    log = spark.createDataFrame(rows, "dt string, ip string, page string, session_id string, status_code long, event_type string")
    got = {r["ip"]: (r["requests"], r["errors"], r["sessions"], r["purchases"]) for r in logs.log_suspected_bots(log).collect()}
    assert got == {"a": (80, 0, 3, 0), "c": (8, 8, 0, 0), None: (50, 0, 3, 0)}
    assert {r["ip"] for r in logs.dashboard_bots(log).collect()} == set(got)


def test_repeated_lines_by_hand(spark, small_dir):
    log = RawTables(spark, small_dir).click_log.limit(5).cache()
    distinct = log.distinct().withColumn("dt", F.lit("2026-03-02"))
    got = quality.check_duplicate_log_lines(distinct.unionByName(distinct).unionByName(distinct)).collect()
    assert [tuple(r) for r in got] == [("2026-03-02", 2 * distinct.distinct().count())]


def test_repeated_lines_are_counted_in_one_pass(spark, small_dir, capsys):
    quality.check_duplicate_log_lines(RawTables(spark, small_dir).click_log).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Join" not in plan


def test_bot_groups_are_found_without_telling_sessions_apart(spark, small_dir, capsys):
    logs.bot_sessions(RawTables(spark, small_dir).click_log).explain()
    plan = capsys.readouterr().out
    assert re.search(r"keys=\[dt#\d+, ip#\d+, page#\d+\], functions=\[partial_count\(", plan)
