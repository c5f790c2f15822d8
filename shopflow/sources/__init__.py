"""Readers and writers: typed table loading, snapshots and raw-table ingest."""

from shopflow.sources.tables import Tables, load_table, load_tables

__all__ = ["Tables", "load_table", "load_tables"]
