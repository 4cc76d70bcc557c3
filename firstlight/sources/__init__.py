"""Readers and writers for logs, catalogs and derived tables."""

from firstlight.sources.catalog import (
    CATALOG_COLUMNS,
    CATALOG_SCHEMA,
    read_catalog,
    read_catalog_json,
)
from firstlight.sources.logs import (
    LOG_SCHEMA,
    read_log,
    read_log_stream,
    read_log_text,
    read_logs,
)
from firstlight.sources.sinks import (
    read_buckets,
    read_csv,
    write_buckets,
    write_csv,
    write_table,
)
from firstlight.sources.tables import ArchiveTables

__all__ = [
    "ArchiveTables",
    "CATALOG_COLUMNS",
    "CATALOG_SCHEMA",
    "LOG_SCHEMA",
    "read_buckets",
    "read_catalog",
    "read_catalog_json",
    "read_csv",
    "read_log",
    "read_log_stream",
    "read_log_text",
    "read_logs",
    "write_buckets",
    "write_csv",
    "write_table",
]
