"""Reading raw landing tables and writing published ones."""

from shoplens.sources.tables import RAW_SCHEMAS, read_landing, read_raw
from shoplens.sources.sinks import append_results, publish_table, publish_tables, publish_view

__all__ = [
    "RAW_SCHEMAS",
    "append_results",
    "publish_table",
    "publish_tables",
    "publish_view",
    "read_landing",
    "read_raw",
]
