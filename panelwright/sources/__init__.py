"""Declared schemas, source readers and table sinks."""

from panelwright.sources.readers import MissingColumnsError, Sources, read_csv
from panelwright.sources.sinks import (
    read_csv_folder,
    read_table,
    write_csv_folder,
    write_table,
)

__all__ = [
    "MissingColumnsError",
    "Sources",
    "read_csv",
    "read_csv_folder",
    "read_table",
    "write_csv_folder",
    "write_table",
]
