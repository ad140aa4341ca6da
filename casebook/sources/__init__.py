"""Reading inputs and storing results."""

from casebook.sources.schemas import SCHEMAS
from casebook.sources.store import conform, publish, read_stored, write_table
from casebook.sources.tables import read_table, read_tables, table_path
from casebook.sources.text import cast_text, load_typed

__all__ = [
    "SCHEMAS", "cast_text", "conform", "load_typed", "publish", "read_stored", "read_table",
    "read_tables", "table_path", "write_table",
]
