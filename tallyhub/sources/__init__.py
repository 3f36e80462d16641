"""Reading and writing tables: declared schemas, Parquet, CSV and nested JSON."""

from tallyhub.sources.tables import TABLE_SCHEMAS, read_table, stream_table

__all__ = ["TABLE_SCHEMAS", "read_table", "stream_table"]
