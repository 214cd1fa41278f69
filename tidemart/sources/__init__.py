"""Raw sources: declared-schema readers and landing of raw tables."""

from tidemart.sources.raw import (
    RawSources,
    read_csv_sources,
    read_csv_table,
    read_raw_table,
    read_sources,
    table_path,
)

__all__ = [
    "RawSources",
    "read_csv_sources",
    "read_csv_table",
    "read_raw_table",
    "read_sources",
    "table_path",
]
