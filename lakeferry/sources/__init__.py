"""Readers: Parquet, JSON lines, CSV, database tables, object listings and HTTP."""

from lakeferry.sources.files import file_manifest, read_csv, read_json, read_parquet, read_source_table
from lakeferry.sources.jdbc import JdbcConnection, read_table

__all__ = [
    "JdbcConnection",
    "file_manifest",
    "read_csv",
    "read_json",
    "read_parquet",
    "read_source_table",
    "read_table",
]
