"""Readers for the raw inputs.

Each reader takes a path (any Hadoop URI or glob) and a format.  The shop's
own exports are JSON lines (the click log) and CSV with a header (business
tables); the same tables may also arrive as Parquet.  Whatever the format,
the reader returns the declared columns in declared types, ignoring unknown
fields, so downstream plans see one shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketscope import schemas
from ticketscope.functions.casts import to_double, to_long

def _conform(df: DataFrame, schema) -> DataFrame:
    """Declared columns in declared order and types; absent columns are NULL."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_click_log(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Raw log lines with the twenty declared fields.

    JSON lines are read with every field as text (a number reads as its
    digits) and then converted leniently, so a malformed value becomes NULL
    without losing the rest of the line.
    """
    if fmt == "json":
        text = spark.read.schema(schemas.RAW_CLICK_LOG_TEXT).option("mode", "PERMISSIVE").json(path)
        typed = text.select(
            *[
                (to_long(F.col(f)) if f in ("event_id", "status_code") else to_double(F.col(f))).alias(f)
                if f in ("event_id", "status_code", "amount", "latency_ms")
                else F.col(f)
                for f in schemas.LOG_FIELDS
            ]
        )
        return typed
    return _conform(spark.read.format(fmt).load(path), schemas.RAW_CLICK_LOG)


def read_export(spark: SparkSession, path: str, schema, fmt: str = "csv", by_name: bool = True) -> DataFrame:
    """A business export with every column as text; an empty CSV field reads
    as NULL.

    ``by_name`` binds CSV columns by their header names (any order, unknown
    columns ignored, absent ones NULL); otherwise the header line is skipped
    and the declared columns are bound by position.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
        if by_name:
            # Without a schema and without inference every column is text.
            return _conform(reader.csv(path), schema)
        return reader.schema(schema).csv(path)
    return _conform(spark.read.format(fmt).load(path), schema)


def read_catalog(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Show catalog export: ten text columns bound by position."""
    return read_export(spark, path, schemas.RAW_CATALOG, fmt, by_name=False)


def read_campaigns(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Campaign export: columns bound by header name."""
    return read_export(spark, path, schemas.RAW_CAMPAIGNS, fmt)


def read_transactions(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """Sales export: columns bound by header name."""
    return read_export(spark, path, schemas.RAW_TRANSACTIONS, fmt)


def read_collector_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _conform(spark.read.format(fmt).load(path), schemas.COLLECTOR_REQUESTS)


def read_server_log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return _conform(spark.read.format(fmt).load(path), schemas.SERVER_LOG_LINES)


def read_catalog_feed(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Published catalog documents (one JSON document per file, or rows)."""
    if fmt == "json":
        return spark.read.schema(schemas.CATALOG_FEED).option("multiLine", True).json(path)
    return _conform(spark.read.format(fmt).load(path), schemas.CATALOG_FEED)


class RawTables:
    """The raw inputs of one shop, exported as Parquet files in one folder.

    ``RawTables(spark, folder).click_log`` reads ``folder/click_log.parquet``
    with the declared schema.  Reads are lazy; nothing is scanned until a
    plan runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def click_log(self) -> DataFrame:
        return read_click_log(self.spark, self.path("click_log"), "parquet")

    @property
    def show_catalog(self) -> DataFrame:
        return read_catalog(self.spark, self.path("show_catalog"), "parquet")

    @property
    def ad_campaigns(self) -> DataFrame:
        return read_campaigns(self.spark, self.path("ad_campaigns"), "parquet")

    @property
    def ticket_transactions(self) -> DataFrame:
        return read_transactions(self.spark, self.path("ticket_transactions"), "parquet")

    @property
    def collector_requests(self) -> DataFrame:
        return read_collector_requests(self.spark, self.path("collector_requests"), "parquet")

    @property
    def server_log_lines(self) -> DataFrame:
        return read_server_log_lines(self.spark, self.path("server_log_lines"), "parquet")

    @property
    def catalog_feed(self) -> DataFrame:
        return read_catalog_feed(self.spark, self.path("catalog_feed"), "parquet")
