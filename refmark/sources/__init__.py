"""Table sources and sinks."""

from refmark.sources.tables import (
    POSITION,
    TABLE_NAMES,
    Catalog,
    read_raw,
    storage_position,
    table_path,
    write_csv,
)

__all__ = ["POSITION", "TABLE_NAMES", "Catalog", "read_raw", "storage_position", "table_path", "write_csv"]
