"""Sources: declared schemas and readers for the tables the jobs receive."""

from fieldwork.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
