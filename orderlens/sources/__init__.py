"""Readers for the raw marketplace tables (Parquet or CSV) with declared schemas."""

from orderlens.sources.raw import (
    SCHEMAS,
    TABLE_NAMES,
    RawTables,
    csv_scan,
    load_tables,
    raw_ingest,
    read_table,
    table_shapes,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "RawTables",
    "csv_scan",
    "load_tables",
    "raw_ingest",
    "read_table",
    "table_shapes",
]
