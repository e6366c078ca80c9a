"""Table schemas, readers, sinks and work-folder handling."""

from tillsight.sources.tables import RAW_SCHEMAS, read_table
from tillsight.sources.sinks import work_dir, write_csv, write_table

__all__ = ["RAW_SCHEMAS", "read_table", "work_dir", "write_csv", "write_table"]
