"""Readers and writers: raw exports in, partitioned Parquet, JSON lines and
JDBC out."""

from ticketscope.sources.raw import (
    RawTables,
    read_campaigns,
    read_catalog,
    read_catalog_feed,
    read_click_log,
    read_collector_requests,
    read_export,
    read_transactions,
)
from ticketscope.sources.tables import (
    fresh_dir,
    read_analytics,
    read_curated,
    read_table,
    row_counts,
    shared_dir,
    write_analytics,
    write_curated,
    write_table,
)

__all__ = [
    "RawTables",
    "fresh_dir",
    "read_analytics",
    "read_campaigns",
    "read_catalog",
    "read_catalog_feed",
    "read_click_log",
    "read_collector_requests",
    "read_curated",
    "read_export",
    "read_table",
    "read_transactions",
    "row_counts",
    "shared_dir",
    "write_analytics",
    "write_curated",
    "write_table",
]
