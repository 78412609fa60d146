"""Readers for the project's tables, raw files, message topics and snapshots."""

from cardwatch.sources.tables import read_table

__all__ = ["read_table"]
