"""Declared schemas, table readers and the locations jobs write to."""

from tessera.sources.schemas import SCHEMAS
from tessera.sources.tables import read_table, read_stream, table_path

__all__ = ["SCHEMAS", "read_table", "read_stream", "table_path"]
