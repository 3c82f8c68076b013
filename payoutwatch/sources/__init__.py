"""Readers for the ledger, the lookups, the rule parameters and the patron directory."""

from payoutwatch.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
