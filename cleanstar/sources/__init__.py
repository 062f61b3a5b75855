"""Table readers with declared schemas (Parquet and JDBC)."""

from cleanstar.sources.tables import lookup_scan, read_input, source_scan, table_path

__all__ = ["lookup_scan", "read_input", "source_scan", "table_path"]
