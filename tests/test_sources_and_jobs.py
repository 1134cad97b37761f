"""Readers, writers and batch jobs: exact round trips and rerun behaviour."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests.compare import normalized
from ticketscope import schemas
from ticketscope.plans import curate, jobs, metrics
from ticketscope.sources import (
    RawTables,
    read_catalog,
    read_click_log,
    read_transactions,
)
from ticketscope.sources.tables import (
    clear_partitions,
    read_analytics,
    read_table,
    unsorted_writes,
    write_analytics,
    write_table,
)


def scratch():
    return tempfile.mkdtemp(prefix="ticketscope-test-")


def test_csv_exports_read_by_header_match_the_table_rules(spark, odd_dir):
    raw = RawTables(spark, odd_dir)
    base = scratch()
    for name, table in (("catalog", raw.show_catalog), ("tx", raw.ticket_transactions)):
        (
            table.write.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(base, name))
        )
    from_csv_catalog = curate.curate_catalog(read_catalog(spark, os.path.join(base, "catalog")))
    from_csv_tx = curate.curate_transactions(read_transactions(spark, os.path.join(base, "tx")))
    assert normalized(from_csv_catalog.collect()) == normalized(curate.curate_catalog(raw.show_catalog).collect())
    assert normalized(from_csv_tx.collect()) == normalized(curate.curate_transactions(raw.ticket_transactions).collect())


def test_header_names_bind_columns_in_any_order(spark):
    base = scratch()
    rows = [("tx-1", "2026-03-05T10:00:00Z", "card", "2", "120.5"), ("tx-2", "", "", "1", "")]
    df = spark.createDataFrame(rows, "transaction_id string, timestamp string, payment_method string, quantity string, amount string")
    df.select("amount", "quantity", "transaction_id", "payment_method", "timestamp").write.option("header", True).csv(base + "/tx")
    back = read_transactions(spark, base + "/tx")
    got = sorted(tuple(r) for r in back.select("transaction_id", "timestamp", "payment_method", "quantity", "amount", "dt").collect())
    assert got == [("tx-1", "2026-03-05T10:00:00Z", "card", "2", "120.5", None), ("tx-2", None, None, "1", None, None)]


def _raw_inputs(spark, folder):
    raw = RawTables(spark, folder)
    return jobs.RawInputs(raw.click_log, raw.show_catalog, raw.ad_campaigns, raw.ticket_transactions)


def test_curation_job_writes_curated_rows_and_reruns_cleanly(spark, small_dir):
    base = scratch()
    first = {r.table_name: r.rows for r in jobs.run_curation(spark, _raw_inputs(spark, small_dir), base, "tn-0417").collect()}
    stored = jobs.read_log_store(spark, f"{base}/clickstream")
    expected = curate.curate_clickstream(RawTables(spark, small_dir).click_log, "tn-0417")
    assert normalized(stored.collect()) == normalized(expected.collect())
    second = {r.table_name: r.rows for r in jobs.run_curation(spark, _raw_inputs(spark, small_dir), base, "tn-0417").collect()}
    assert first == second
    assert first["clickstream"] == expected.count()
    assert sorted(os.listdir(f"{base}/clickstream"))[0].startswith(("_", "dt="))


def test_analytics_job_stores_the_products(spark, small_dir):
    curated, analytics = scratch(), scratch()
    jobs.run_curation(spark, _raw_inputs(spark, small_dir), curated, "tn-0417").collect()
    counts = {r.table_name: r.rows for r in jobs.run_analytics(spark, curated, analytics).collect()}
    products = jobs.analytics_products(spark, curated)
    assert counts == {name: df.count() for name, df in products.items()}
    assert os.path.isdir(f"{analytics}/anomalies")


def test_serving_load_without_connection_loads_nothing(spark):
    assert jobs.load_serving_tables(spark, {}, None).count() == 0


def test_rerun_replaces_only_its_partitions(spark):
    path = os.path.join(scratch(), "t")
    schema = "dt string, source string, v int"
    write_table(spark.createDataFrame([("d1", "a", 1), ("d1", "b", 2), ("d2", "a", 3)], schema), path, ("dt", "source"))
    write_table(spark.createDataFrame([("d1", "a", 10)], schema), path, ("dt", "source"))
    got = sorted(tuple(r) for r in spark.read.schema("v int, dt string, source string").parquet(path).collect())
    assert got == [(2, "d1", "b"), (3, "d2", "a"), (10, "d1", "a")]


def test_clear_partitions_empties_only_the_listed_ones(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "day string, v int")
    write_table(df, path, ("day",))
    clear_partitions(spark, path, df.schema, ["day"], [("x",), (None,)])
    got = [tuple(r) for r in spark.read.schema("v int, day string").parquet(path).collect()]
    assert got == [(2, "y")]


def test_retention_removes_expired_rows_and_empty_partitions(spark, odd_dir):
    store = os.path.join(scratch(), "store")
    clicks = curate.curate_clickstream(RawTables(spark, odd_dir).click_log, "tn-0417")
    write_table(clicks, store, schemas.CURATED_TABLES["clickstream"][1])
    kept = jobs.expire_log(spark, store, "2026-04-01T00:00:00Z")
    expected = jobs.retained(clicks, "2026-04-01T00:00:00Z")
    assert normalized(kept.collect()) == normalized(expected.collect())
    expired_day_files = [
        f for _root, _dirs, files in os.walk(f"{store}/dt=2026-03-02") for f in files if f.endswith(".parquet")
    ]
    assert expired_day_files == []
    assert read_table(spark, store, schemas.CURATED_CLICKSTREAM).where(
        F.col("timestamp_ts") < F.lit("2026-03-18T00:00:00Z").cast("timestamp")
    ).count() == 0


def test_clear_partitions_with_values_needing_escapes(spark):
    path = os.path.join(scratch(), "t")
    days = ["05/03/2026", "it's", "50%", "a=b", "(none)", "2026-03-05"]
    df = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "day string, v int")
    write_table(df, path, ("day",))
    clear_partitions(spark, path, df.schema, ["day"], [(d,) for d in days[:5]])
    got = [tuple(r) for r in spark.read.schema("v int, day string").parquet(path).collect()]
    assert got == [(5, "2026-03-05")]


def test_compaction_of_chosen_days_keeps_the_others(spark, small_dir):
    live_store, compact = os.path.join(scratch(), "live"), os.path.join(scratch(), "compact")
    clicks = curate.curate_clickstream(RawTables(spark, small_dir).click_log, "tn-0417")
    write_table(clicks, live_store, schemas.CURATED_TABLES["clickstream"][1])
    jobs.compact_log(spark, live_store, compact)
    # The live store's client lines of one day change (only page views remain).
    changed = clicks.where((F.col("dt") == "2026-03-10") & (F.col("event_type") == "page_view"))
    write_table(changed, live_store, ("dt", "source"))
    after = jobs.compact_log(spark, live_store, compact, ["2026-03-10"])
    other_days = after.where(F.col("dt") != "2026-03-10")
    assert normalized(other_days.collect()) == normalized(clicks.where(F.col("dt") != "2026-03-10").collect())
    assert after.where(F.col("dt") == "2026-03-10").count() == jobs.read_log_store(spark, live_store).where(
        F.col("dt") == "2026-03-10"
    ).count()


def test_partitioned_writes_do_not_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE unsorted_days (n BIGINT, dt STRING) USING parquet PARTITIONED BY (dt) LOCATION '{tmp_path}/t'")
    try:
        with unsorted_writes(spark):
            plan = spark.sql("EXPLAIN INSERT INTO unsorted_days SELECT id, CAST(id % 3 AS STRING) FROM range(9)").first()[0]
        assert "Insert" in plan and "Sort" not in plan
    finally:
        spark.sql("DROP TABLE unsorted_days")


def test_more_partitions_than_open_files_are_all_written(spark, tmp_path):
    rows = spark.range(3000, numPartitions=1).selectExpr("id", "CAST(id % 150 AS STRING) AS dt")
    write_table(rows, f"{tmp_path}/t", ["dt"])
    assert spark.read.parquet(f"{tmp_path}/t").groupBy("dt").count().where("count = 20").count() == 150


def test_repeated_anomaly_rows_are_stored_where_they_are_made(spark, tmp_path):
    # 100 pages and 3 sessions of one made-up address give 300 rows.
    clicks = spark.range(300).selectExpr(
        "'2026-03-05' AS dt", "'10.0.0.1' AS ip", "CONCAT('/', id % 100) AS page", "CONCAT('s', id % 3) AS session_id",
        "200 AS status_code", "'view' AS event_type",
    )
    sales = spark.createDataFrame([], "dt string, session_id string")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        write_analytics(metrics.anomalies(clicks, sales), str(tmp_path), "anomalies")
    finally:
        spark.conf.unset(coalesce)
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    stored = read_analytics(spark, str(tmp_path), "anomalies")
    assert stored.count() == 300
    # Several tasks share the day, and no shuffle brought their rows together.
    assert 1 < len(stored.inputFiles()) <= 8
