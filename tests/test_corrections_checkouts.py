"""Corrected records and open checkouts.  All rows are made up for the tests."""

from __future__ import annotations

from tests.test_sessions import at
from ticketscope import schemas
from ticketscope.plans import jobs
from ticketscope.sources.tables import fresh_dir, read_analytics, read_curated

TENANT = "shop"


def view(show):
    line = dict.fromkeys(schemas.LOG_FIELDS) | {"student_id": TENANT, "timestamp": "2026-03-05T10:00:00Z", "dt": "2026-03-05"}
    return line | {"event_type": "view_event_detail", "event_id": show, "source": "client", "page": "/"}


def show(show_id, name, category, price="10"):
    return (show_id, name, "Madrid", category, "2026-05-01", price, "100", "1", "", "")


def sale(sale_id, amount, method, day="2026-03-05"):
    return (sale_id, f"{day}T11:00:00Z", day, "s", "1", "1", amount, method, "", "")


def raw_inputs(spark, shows, sales):
    log = spark.createDataFrame([tuple(view(1)[f] for f in schemas.LOG_FIELDS)], schemas.RAW_CLICK_LOG)
    campaigns = spark.createDataFrame([("c", "tag", "email", "5", "", "", "")], schemas.RAW_CAMPAIGNS)
    return jobs.RawInputs(
        log, spark.createDataFrame(shows, schemas.RAW_CATALOG), campaigns, spark.createDataFrame(sales, schemas.RAW_TRANSACTIONS)
    )


def ranking(spark, base):
    return [(r["name"], r["purchases"], r["revenue_total"]) for r in read_analytics(spark, f"{base}/analytics", "event_rank").collect()]


def test_newest_version_counts_after_a_rerun(spark):
    base = fresh_dir(spark, "rerun-test")
    for shows, sales in (
        ([show("1", "Old name", "music")], [sale("t", "50", "card")]),
        ([show("1", "Renamed", "theatre")], [sale("t", "80", "cash")]),
    ):
        jobs.run_raw_to_serving(spark, raw_inputs(spark, shows, sales), f"{base}/curated", f"{base}/analytics", TENANT)
    assert ranking(spark, base) == [("Renamed", 1, 80.0)]


def test_corrections_replace_records_once(spark):
    base = fresh_dir(spark, "merge-test")
    shows = [show("1", "First", "music"), show("2", "Second", "music"), show("3", "Third", "talks")]
    sales = [sale("a", "50", "cash"), sale("b", "7", "card"), sale("c", "9", "cash", "2026-03-06")]
    jobs.run_raw_to_serving(spark, raw_inputs(spark, shows, sales), f"{base}/curated", f"{base}/analytics", TENANT)
    fixed = raw_inputs(
        spark,
        [show("1", "Renamed", "talks"), show("3", "No price", "talks", "free"), show("4", "New", "comedy")],
        [sale("a", "80", "card"), sale("b", "-7", "card"), sale("c", "9", "cash")],
    )
    for _ in range(2):  # merging the same batch again changes nothing
        merged = jobs.merge_corrections(
            spark, fixed.show_catalog, fixed.ticket_transactions, f"{base}/curated", f"{base}/analytics", f"{base}/rejected"
        )
        assert merged.count() == 1 and ranking(spark, base) == [("Renamed", 3, 96.0)]
        stored = read_curated(spark, f"{base}/curated", "events").select("event_id", "name", "category")
        assert sorted(map(tuple, stored.collect())) == [
            (1, "Renamed", "talks"),
            (2, "Second", "music"),
            (3, "Third", "talks"),
            (4, "New", "comedy"),
        ]
        stored = read_curated(spark, f"{base}/curated", "transactions").select("transaction_id", "dt", "payment_method", "amount")
        assert sorted(map(tuple, stored.collect())) == [
            ("a", "2026-03-05", "card", 80.0),
            ("b", "2026-03-05", "card", 7.0),
            ("c", "2026-03-05", "cash", 9.0),
        ]
        assert [r["fields"] for r in spark.read.parquet(f"{base}/rejected/transactions").collect()] == [["amount"]]

