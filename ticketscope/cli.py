"""Command line for ``spark-submit``.

Ship the package with ``--py-files ticketscope.zip`` and run this file;
``SUBMIT`` stands for ``spark-submit --py-files ticketscope.zip ticketscope/cli.py``.
Examples::

    $SUBMIT curate --tenant tn-0417 \\
        --click-log s3a://raw/clickstream/*.jsonl --catalog s3a://raw/events.csv \\
        --campaigns s3a://raw/campaigns.csv --transactions s3a://raw/transactions.csv \\
        --curated s3a://lake/curated
    $SUBMIT analytics --curated s3a://lake/curated --analytics s3a://lake/analytics \\
        --jdbc-url jdbc:mysql://db/shop --jdbc-user app --jdbc-password-env SHOP_DB_PASSWORD
    $SUBMIT ingest --tenant tn-0417 --source s3a://raw/live/ \\
        --store s3a://lake/live/clickstream --checkpoint s3a://lake/checkpoints/ingest
    $SUBMIT refresh --metric log_suspected_bots --source s3a://raw/live/ \\
        --lines s3a://lake/live/lines --dest s3a://lake/live/bots --checkpoint s3a://lake/checkpoints/bots
    $SUBMIT compact --live-store s3a://lake/live/clickstream --store s3a://lake/log/clickstream --day 2026-03-31
    $SUBMIT expire --store s3a://lake/log/clickstream --as-of 2026-04-01T00:00:00Z

(``python -m ticketscope ...`` works the same in a local session.)
"""

from __future__ import annotations

import argparse
import os

from ticketscope.plans import jobs
from ticketscope.session import build_session
from ticketscope.sources import raw as raw_sources
from ticketscope.sources.sinks import JdbcTarget
from ticketscope.streaming import live


def _jdbc(args) -> JdbcTarget | None:
    if not getattr(args, "jdbc_url", None):
        return None
    password = os.environ.get(args.jdbc_password_env) if args.jdbc_password_env else None
    return JdbcTarget(args.jdbc_url, args.jdbc_user, password, args.jdbc_driver)


def _raw_inputs(spark, args) -> jobs.RawInputs:
    return jobs.RawInputs(
        raw_sources.read_click_log(spark, args.click_log, args.log_format),
        raw_sources.read_catalog(spark, args.catalog, args.export_format),
        raw_sources.read_campaigns(spark, args.campaigns, args.export_format),
        raw_sources.read_transactions(spark, args.transactions, args.export_format),
    )


def _add_raw(p: argparse.ArgumentParser) -> None:
    p.add_argument("--tenant", required=True)
    p.add_argument("--click-log", required=True)
    p.add_argument("--catalog", required=True)
    p.add_argument("--campaigns", required=True)
    p.add_argument("--transactions", required=True)
    p.add_argument("--log-format", default="json")
    p.add_argument("--export-format", default="csv")


def _add_jdbc(p: argparse.ArgumentParser) -> None:
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-user")
    p.add_argument("--jdbc-password-env", help="environment variable holding the password")
    p.add_argument("--jdbc-driver")


def parser() -> argparse.ArgumentParser:
    ap = argparse.ArgumentParser(prog="ticketscope")
    sub = ap.add_subparsers(dest="command", required=True)

    p = sub.add_parser("curate", help="raw exports to curated tables")
    _add_raw(p)
    p.add_argument("--curated", required=True)

    p = sub.add_parser("analytics", help="curated tables to analytics tables (and the serving database)")
    p.add_argument("--curated", required=True)
    p.add_argument("--analytics", required=True)
    _add_jdbc(p)

    p = sub.add_parser("run", help="curation, analytics and serving load in one application")
    _add_raw(p)
    p.add_argument("--curated", required=True)
    p.add_argument("--analytics", required=True)
    _add_jdbc(p)

    p = sub.add_parser("compact", help="copy days of the live ingestion store into a compact batch-written store")
    p.add_argument("--live-store", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--day", action="append", help="day to copy (repeatable); all days when absent")

    p = sub.add_parser("expire", help="drop rows outside the retention window from a batch-written log store")
    p.add_argument("--store", required=True)
    p.add_argument("--as-of", required=True)
    p.add_argument("--days", type=int, default=14)

    for name, helptext in (("ingest", "tail the live log into the curated store"),
                           ("refresh", "keep a saved log query current")):
        p = sub.add_parser(name, help=helptext)
        p.add_argument("--source", required=True)
        p.add_argument("--format", default="json")
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process what is available, then stop")
        p.add_argument("--every", default="5 seconds")
        if name == "ingest":
            p.add_argument("--tenant", required=True)
            p.add_argument("--store", required=True)
        else:
            p.add_argument("--metric", required=True, choices=sorted(live.LIVE_METRICS))
            p.add_argument("--lines", required=True)
            p.add_argument("--dest", required=True)
    return ap


def main(argv=None) -> None:
    args = parser().parse_args(argv)
    spark = build_session(f"ticketscope-{args.command}")
    if args.command == "curate":
        jobs.run_curation(spark, _raw_inputs(spark, args), args.curated, args.tenant).show(truncate=False)
    elif args.command == "analytics":
        jobs.run_analytics(spark, args.curated, args.analytics, _jdbc(args)).show(truncate=False)
    elif args.command == "run":
        jobs.run_raw_to_serving(
            spark, _raw_inputs(spark, args), args.curated, args.analytics, args.tenant, _jdbc(args)
        ).show(truncate=False)
    elif args.command == "compact":
        jobs.compact_log(spark, args.live_store, args.store, args.day)
    elif args.command == "expire":
        jobs.expire_log(spark, args.store, args.as_of, args.days)
    else:
        stream = live.read_log_stream(spark, args.source, args.format)
        if args.command == "ingest":
            query = live.ingest(stream, args.store, args.checkpoint, args.tenant, args.once, args.every)
        else:
            query = live.refresh(stream, args.metric, args.lines, args.dest, args.checkpoint, args.once, args.every)
        query.awaitTermination()


if __name__ == "__main__":
    main()
