"""Declared schemas, table and file readers, and the versioned table store."""

from lumbung.sources.address_files import read_address_files, read_daily_address_file, read_daily_csv
from lumbung.sources.schemas import RAW_SCHEMAS
from lumbung.sources.store import TableStore, write_table
from lumbung.sources.tables import MissingColumnError, conform, read_jdbc, read_raw, read_table, write_jdbc

__all__ = [
    "RAW_SCHEMAS",
    "MissingColumnError",
    "TableStore",
    "conform",
    "read_address_files",
    "read_daily_address_file",
    "read_daily_csv",
    "read_jdbc",
    "read_raw",
    "read_table",
    "write_jdbc",
    "write_table",
]
