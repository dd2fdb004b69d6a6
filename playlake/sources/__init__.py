"""Sources and sinks: raw feeds (Parquet, CSV, JDBC) and the layered lake tables."""

from playlake.sources.raw import read_raw_csv, read_raw_table, read_raw_tables

__all__ = ["read_raw_csv", "read_raw_table", "read_raw_tables"]
