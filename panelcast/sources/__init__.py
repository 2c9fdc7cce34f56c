"""Typed readers and versioned writers for the price and forecast stores."""

from panelcast.sources.tables import read_table

__all__ = ["read_table"]
