"""Schemas, readers and writers."""

from fieldrev.sources.schemas import TABLES, TICKET_TEXT_COLUMNS
from fieldrev.sources.tables import (
    read_csv,
    read_table,
    table_path,
    write_csv,
    write_key_list,
    write_table,
)

__all__ = [
    "TABLES", "TICKET_TEXT_COLUMNS", "read_csv", "read_table", "table_path",
    "write_csv", "write_key_list", "write_table",
]
