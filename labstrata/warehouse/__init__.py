"""Declarative tables stored as Parquet folders on any file system that Spark supports."""

from labstrata.warehouse.store import StoredTable, Warehouse
from labstrata.warehouse.table import Layer, Table

__all__ = ["Layer", "StoredTable", "Table", "Warehouse"]
