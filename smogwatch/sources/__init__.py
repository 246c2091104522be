"""Readers for the monitoring tables and for export files kept as plain text."""

from smogwatch.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
