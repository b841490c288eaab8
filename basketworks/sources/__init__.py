"""Sources and sinks: Parquet tables, catalog tables and text folders."""

from basketworks.sources.tables import read_table, table_overwrite, table_scan, text_scan, write_text

__all__ = ["read_table", "table_overwrite", "table_scan", "text_scan", "write_text"]
