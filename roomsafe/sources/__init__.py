"""Typed readers and writers for the workplace tables."""

from roomsafe.sources.changes import load_changes, save_changes
from roomsafe.sources.tables import SCHEMAS, STATE_TABLES, Tables, load_tables, read_table, write_tables

__all__ = ["SCHEMAS", "STATE_TABLES", "Tables", "load_changes", "load_tables", "read_table", "save_changes", "write_tables"]
