"""Raw feed readers, declared schemas, ingestion and sinks."""

from eventide.sources.schemas import RAW_SCHEMAS, RAW_TABLES, TYPED_SCHEMAS
from eventide.sources.tables import (
    read_raw,
    read_raw_csv,
    read_raw_lines,
    table_path,
    with_stored_position,
)

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "TYPED_SCHEMAS",
    "read_raw",
    "read_raw_csv",
    "read_raw_lines",
    "table_path",
    "with_stored_position",
]
