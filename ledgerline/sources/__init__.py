"""Sources and sinks: raw readers, staging projections, views and reporting tables."""

from .raw import RAW_SCHEMAS, RawTables, read_raw, raw_schema, table_path
from .sinks import publish_view, read_table, write_table
from .staging import STAGING_SPECS, StagedTables, read_staged, stage, staged_ddl

__all__ = [
    "RAW_SCHEMAS", "RawTables", "read_raw", "raw_schema", "table_path",
    "publish_view", "read_table", "write_table",
    "STAGING_SPECS", "StagedTables", "read_staged", "stage", "staged_ddl",
]
