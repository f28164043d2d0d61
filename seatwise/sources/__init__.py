"""Readers and writers: relational tables, raw document exports, JDBC, CSV, tables of changes."""

from seatwise.sources.tables import Snapshot, read_table

__all__ = ["Snapshot", "read_table"]
