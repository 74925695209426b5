"""Sources and sinks: feeds in row order, CSV exports, Parquet tables, JSON."""

from .csv import LAYOUTS, feeds_from_csv, read_csv_by_header, read_csv_by_position, with_csv_row_number
from .csv_text import feeds_from_texts
from .io import commit_tables, is_committed, read_feed, read_json, read_tables, with_row_number, write_json, write_tables

__all__ = [
    "LAYOUTS",
    "commit_tables",
    "feeds_from_csv",
    "feeds_from_texts",
    "is_committed",
    "read_csv_by_header",
    "read_csv_by_position",
    "read_feed",
    "read_json",
    "read_tables",
    "with_csv_row_number",
    "with_row_number",
    "write_json",
    "write_tables",
]
