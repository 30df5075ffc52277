"""Readers and writers at the edges of the jobs: raw tables, CSV files,
stored model tables and JDBC warehouses."""

from roastlab.sources.raw import RawTables, read_raw_table, read_raw_tables

__all__ = ["RawTables", "read_raw_table", "read_raw_tables"]
