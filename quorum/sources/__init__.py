"""Declared schemas, readers and report publishing."""

from quorum.sources.schemas import SCHEMAS
from quorum.sources.tables import (
    SchemaMismatch,
    check_schema,
    literal_table,
    read_jdbc_query,
    read_jdbc_table,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "SCHEMAS",
    "SchemaMismatch",
    "check_schema",
    "literal_table",
    "read_jdbc_query",
    "read_jdbc_table",
    "read_table",
    "read_tables",
    "table_path",
]
