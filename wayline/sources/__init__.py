"""Readers of the feed tables and landed CSV files, and writers of stored tables."""

from wayline.sources.tables import (
    read_landed_files,
    read_region_areas,
    read_trip_lines,
    table_path,
)
from wayline.sources.store import (
    merge_into_days,
    overwrite_days,
    read_fact_table,
    read_summary_table,
    write_fact_table,
    write_summary_table,
)

__all__ = [
    "read_trip_lines",
    "read_landed_files",
    "read_region_areas",
    "table_path",
    "write_fact_table",
    "read_fact_table",
    "write_summary_table",
    "read_summary_table",
    "overwrite_days",
    "merge_into_days",
]
