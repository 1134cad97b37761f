"""Spark session settings for the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on.  Times are parsed and rendered in UTC, AQE
# re-plans joins and shuffle widths from runtime sizes and splits skewed
# partitions, and checkpoint files of intermediate results (one per
# micro-batch in a live refresh) are removed once no longer referenced.
JOB_SETTINGS = {
    # Of a repeated key in a tracking payload the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str, extra: dict | None = None) -> SparkSession:
    """Session for a submitted job; the cluster manager supplies the master."""
    builder = SparkSession.builder.appName(app_name)
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
