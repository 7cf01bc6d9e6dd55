"""Raw-table readers and writers, and the storage location for stored tables."""

from orderlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES, column_names
from orderlens.sources.store import (
    StorageNotConfigured,
    new_table_path,
    storage_root,
    write_parquet,
)
from orderlens.sources.tables import (
    load_as_stored,
    read_as_stored,
    read_if_stored,
    MissingColumnError,
    conform,
    load_raw_tables,
    read_raw_table,
    table_path,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "MissingColumnError",
    "StorageNotConfigured",
    "column_names",
    "conform",
    "load_raw_tables",
    "new_table_path",
    "read_if_stored",
    "read_raw_table",
    "storage_root",
    "table_path",
    "write_parquet",
]
