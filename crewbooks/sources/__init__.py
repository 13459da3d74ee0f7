"""Typed table schemas, readers and writers."""

from crewbooks.sources.schemas import SCHEMAS, schema_of
from crewbooks.sources.tables import (
    INPUT_TABLES,
    LOADED_TABLES,
    load_tables,
    read_table,
    write_table,
)

__all__ = [
    "SCHEMAS",
    "schema_of",
    "INPUT_TABLES",
    "LOADED_TABLES",
    "load_tables",
    "read_table",
    "write_table",
]
