"""Entry points: one function per product, taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the shop's raw inputs as Parquet files
(``click_log.parquet``, ``ticket_transactions.parquet``, ``show_catalog.parquet``,
``ad_campaigns.parquet``, ``collector_requests.parquet``,
``catalog_feed.parquet``).  Each function builds a lazy plan over the whole
tables and returns it; jobs that store tables write under the session's
shared checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope import schemas
from ticketscope.plans import (
    attribution,
    business,
    collector,
    curate,
    jobs,
    logs,
    marketing,
    metrics,
    operations,
    quality,
    sessions,
)
from ticketscope.sources.raw import RawTables
from ticketscope.sources.tables import fresh_dir, shared_dir, write_table

# Tenant whose log the products analyse unless told otherwise.
DEFAULT_TENANT = "tn-0417"


def _raw(spark: SparkSession, tables_dir: str) -> RawTables:
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return RawTables(spark, tables_dir)


def curated_inputs(spark: SparkSession, tables_dir: str, tenant: str = DEFAULT_TENANT):
    """Curated clickstream, transactions and catalog as lazy plans."""
    raw = _raw(spark, tables_dir)
    return (
        curate.curate_clickstream(raw.click_log, tenant),
        curate.curate_transactions(raw.ticket_transactions),
        curate.curate_catalog(raw.show_catalog),
    )


# --- cleaning ---------------------------------------------------------------
def curate_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_clickstream(_raw(spark, tables_dir).click_log, DEFAULT_TENANT)


def curate_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_catalog(_raw(spark, tables_dir).show_catalog)


def curate_campaigns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_campaigns(_raw(spark, tables_dir).ad_campaigns)


def curate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.curate_transactions(_raw(spark, tables_dir).ticket_transactions)


def publishable_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.publishable_catalog(_raw(spark, tables_dir).show_catalog)


# --- analytics ----------------------------------------------------------------
def funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return metrics.funnel_daily(clicks)


def event_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.event_rank(*curated_inputs(spark, tables_dir))


def event_rank_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.event_rank_overall(*curated_inputs(spark, tables_dir))


def anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, transactions, _ = curated_inputs(spark, tables_dir)
    return metrics.anomalies(clicks, transactions)


def anomalies_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, transactions, _ = curated_inputs(spark, tables_dir)
    return metrics.anomalies_keyed(clicks, transactions)


def suspicious_pairs_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.suspicious_pairs_daily(anomalies_keyed(spark, tables_dir))


# --- saved log queries and dashboard widgets (raw log, every tenant) --------
def log_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_funnel(_raw(spark, tables_dir).click_log)


def log_funnel_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_funnel_approx(_raw(spark, tables_dir).click_log)


def log_top_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_top_events(_raw(spark, tables_dir).click_log)


def log_errors_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_errors_latency(_raw(spark, tables_dir).click_log)


def log_errors_latency_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_errors_latency_approx(_raw(spark, tables_dir).click_log)


def log_suspected_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_suspected_bots(_raw(spark, tables_dir).click_log)


def log_suspected_bots_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.log_suspected_bots_approx(_raw(spark, tables_dir).click_log)


def dashboard_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.dashboard_funnel(_raw(spark, tables_dir).click_log)


def dashboard_top_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.dashboard_top_events(_raw(spark, tables_dir).click_log)


def dashboard_errors_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.dashboard_errors_latency(_raw(spark, tables_dir).click_log)


def dashboard_bots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.dashboard_bots(_raw(spark, tables_dir).click_log)


# --- attribution ------------------------------------------------------------
def attribution_last_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return attribution.attribution_last_campaign(clicks)


def attribution_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return attribution.attribution_first_touch(clicks)


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    clicks = curate.curate_clickstream(raw.click_log, DEFAULT_TENANT)
    return attribution.campaign_attribution(clicks, curate.curate_campaigns(raw.ad_campaigns))


def purchase_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, transactions, _ = curated_inputs(spark, tables_dir)
    return attribution.purchase_reconciliation(clicks, transactions)


# --- sales reports ------------------------------------------------------------
def campaign_spend_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return business.campaign_spend_return(
        curate.curate_campaigns(raw.ad_campaigns), curate.curate_transactions(raw.ticket_transactions)
    )


def daily_sales_by_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.daily_sales_by_payment(curate.curate_transactions(_raw(spark, tables_dir).ticket_transactions))


def show_sell_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return business.show_sell_through(
        curate.curate_catalog(raw.show_catalog), curate.curate_transactions(raw.ticket_transactions)
    )


def outlier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business.outlier_sales(curate.valid_transactions(_raw(spark, tables_dir).ticket_transactions))


# --- campaigns and promotions -------------------------------------------------
def campaign_removal_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.campaign_removal_credit(curate_clickstream(spark, tables_dir))


def campaign_tag_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.campaign_tag_repair(
        check_unknown_campaign_tags(spark, tables_dir), curate_campaigns(spark, tables_dir)
    )


def shows_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marketing.shows_viewed_together(curate_clickstream(spark, tables_dir))


# --- server operations ----------------------------------------------------------
def endpoint_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.endpoint_incidents(curate_clickstream(spark, tables_dir))


def peak_request_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.peak_request_rates(curate_clickstream(spark, tables_dir))


def server_request_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operations.server_request_sessions(curate_clickstream(spark, tables_dir))


# --- data-quality checks ------------------------------------------------------
def check_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_orphans(*curated_inputs(spark, tables_dir))


def check_payment_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_payment_domain(curate.curate_transactions(_raw(spark, tables_dir).ticket_transactions))


def check_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_date_range(_raw(spark, tables_dir).ticket_transactions)


def check_required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_required_fields(_raw(spark, tables_dir).click_log)


def check_metric_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, transactions, cat = curated_inputs(spark, tables_dir)
    return quality.check_metric_invariants(
        metrics.funnel_daily(clicks, sort=False), metrics.event_rank(clicks, transactions, cat, sort=False)
    )


def check_duplicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicate_transactions(_raw(spark, tables_dir).ticket_transactions)


def check_duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicate_log_lines(_raw(spark, tables_dir).click_log)


def check_published_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_published_invalid(_raw(spark, tables_dir).show_catalog)


def check_unknown_campaign_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return quality.check_unknown_campaign_tags(
        curate.curate_clickstream(raw.click_log, DEFAULT_TENANT), curate.curate_campaigns(raw.ad_campaigns)
    )


def check_day_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return quality.check_day_mismatch(clicks)


def curation_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return quality.curation_reject_report(
        raw.click_log, raw.show_catalog, raw.ad_campaigns, raw.ticket_transactions, DEFAULT_TENANT
    )


def check_log_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return quality.check_log_delivery(raw.collector_requests, raw.server_log_lines)


# --- collector ------------------------------------------------------------------
def validate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.validate_payloads(_raw(spark, tables_dir).collector_requests)


def normalize_client_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.normalize_client_rows(_raw(spark, tables_dir).collector_requests)


def server_request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.server_request_rows(_raw(spark, tables_dir).collector_requests)


def client_ip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.client_ip(_raw(spark, tables_dir).collector_requests)


def url_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.url_parts(_raw(spark, tables_dir).collector_requests)


def local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.local_day(_raw(spark, tables_dir).collector_requests)


def json_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collector.json_extras(_raw(spark, tables_dir).collector_requests)


# --- catalog --------------------------------------------------------------------
PUBLISHED_AT = "2026-04-01T00:00:00+00:00"


# --- jobs -----------------------------------------------------------------------
def _raw_inputs(spark: SparkSession, tables_dir: str) -> jobs.RawInputs:
    raw = _raw(spark, tables_dir)
    return jobs.RawInputs(raw.click_log, raw.show_catalog, raw.ad_campaigns, raw.ticket_transactions)


def _job_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A stable folder per job and input folder, so a rerun overwrites its
    own output and different jobs never write into each other's tables."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, f"{digest}/{name}")


def curation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curates the raw tables into the shared folder; rows written per table."""
    base = _job_dir(spark, tables_dir, "curation-job/curated")
    return jobs.run_curation(spark, _raw_inputs(spark, tables_dir), base, DEFAULT_TENANT)


def analytics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curates, then writes the analytics tables; rows written per analytics table."""
    curated = _job_dir(spark, tables_dir, "analytics-job/curated")
    jobs.run_curation(spark, _raw_inputs(spark, tables_dir), curated, DEFAULT_TENANT).collect()
    return jobs.run_analytics(spark, curated, _job_dir(spark, tables_dir, "analytics-job/analytics"))


def raw_to_serving_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curation, analytics and (without a connection, no) serving load."""
    return jobs.run_raw_to_serving(
        spark,
        _raw_inputs(spark, tables_dir),
        _job_dir(spark, tables_dir, "chain/curated"),
        _job_dir(spark, tables_dir, "chain/analytics"),
        DEFAULT_TENANT,
    )


def serving_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving load with no database connection configured: loads
    nothing and returns no rows."""
    clicks, transactions, cat = curated_inputs(spark, tables_dir)
    products = {
        "funnel_daily": metrics.funnel_daily(clicks, sort=False),
        "event_rank": metrics.event_rank(clicks, transactions, cat, sort=False),
        "anomalies": metrics.anomalies(clicks, transactions),
    }
    return jobs.load_serving_tables(spark, products, None)


RETENTION_AS_OF = "2026-04-01T00:00:00Z"


def log_retention_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the tenant's curated log, expires rows older than 14 days as of
    the end of the period, and returns the stored rows."""
    store = fresh_dir(spark, "live-log")
    clicks = curate.curate_clickstream(_raw(spark, tables_dir).click_log, DEFAULT_TENANT)
    write_table(clicks, store, schemas.CURATED_TABLES["clickstream"][1])
    return jobs.expire_log(spark, store, RETENTION_AS_OF)


# --- further products -------------------------------------------------------------
def checkout_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return metrics.checkout_abandonment(clicks)


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return metrics.hourly_traffic_profile(clicks)


def show_interest_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return metrics.show_interest_conversion(clicks)


def bot_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.bot_sessions(_raw(spark, tables_dir).click_log)


def checkout_leak_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return metrics.checkout_leak_paths(clicks)


# --- sessions -----------------------------------------------------------------------
def session_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the session table in a new folder and returns the stored rows."""
    clicks, transactions, _ = curated_inputs(spark, tables_dir)
    table = sessions.session_table(clicks, transactions)
    return sessions.store_session_table(spark, table, fresh_dir(spark, "sessions"))


def landing_page_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, _, _ = curated_inputs(spark, tables_dir)
    return sessions.landing_page_performance(clicks)


def campaign_sales_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, transactions, _ = curated_inputs(spark, tables_dir)
    campaigns = curate.curate_campaigns(_raw(spark, tables_dir).ad_campaigns)
    return sessions.campaign_sales_by_session(clicks, transactions, campaigns)


def traffic_source_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    clicks, transactions, _ = curated_inputs(spark, tables_dir)
    return sessions.traffic_source_review(metrics.anomalies_keyed(clicks, transactions), clicks, transactions)


def curation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the raw rows that curation rejects and returns which they are
    and which of their fields are at fault."""
    return jobs.quarantine(spark, _raw_inputs(spark, tables_dir), _job_dir(spark, tables_dir, "quarantine"), DEFAULT_TENANT)
