"""Reading raw exports and reference tables, writing result tables."""

from itinera.sources.raw import drop_header_rows, read_export, read_table
from itinera.sources.sinks import write_table

__all__ = ["drop_header_rows", "read_export", "read_table", "write_table"]
