"""Physical plans: no Python in any product, pushed filters and pruned
columns at the scans, partition pruning on stored tables."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ticketscope import queries, schemas
from ticketscope.plans import curate
from ticketscope.sources.raw import RawTables
from ticketscope.sources.tables import read_table, write_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_log_query_reads_only_needed_columns_with_pushed_filter(spark, small_dir):
    text = plan_text(queries.log_errors_latency(spark, small_dir))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,server)]" in text
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "user_agent" not in read_schema and "latency_ms" in read_schema


def test_funnel_scans_the_log_once(spark, small_dir):
    text = plan_text(queries.funnel_daily(spark, small_dir))
    assert text.count("FileScan parquet") == 1


def test_day_range_prunes_partitions(spark, small_dir):
    store = os.path.join(tempfile.mkdtemp(prefix="ticketscope-plan-"), "clickstream")
    clicks = curate.curate_clickstream(RawTables(spark, small_dir).click_log, "tn-0417")
    write_table(clicks, store, schemas.CURATED_TABLES["clickstream"][1])
    df = read_table(spark, store, schemas.CURATED_CLICKSTREAM, ("2026-03-10", "2026-03-12"))
    text = plan_text(df)
    assert "PartitionFilters: [isnotnull(dt" in text
    assert {r.dt for r in df.select("dt").distinct().collect()} <= {"2026-03-10", "2026-03-11", "2026-03-12"}


def test_catalog_name_lookup_is_broadcast_when_small(spark, small_dir):
    text = plan_text(queries.event_rank(spark, small_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_products_ignore_input_partitioning(spark, small_dir):
    raw = RawTables(spark, small_dir)
    clicks = curate.curate_clickstream(raw.click_log, "tn-0417")
    from ticketscope.plans import metrics

    a = metrics.funnel_daily(clicks).collect()
    b = metrics.funnel_daily(clicks.repartition(7, F.rand(seed=1))).collect()
    assert a == b
