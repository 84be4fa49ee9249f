"""Reading and writing tables."""

from dashprep.sources.files import read_table, write_table
from dashprep.sources.tables import TableSet, table_path

__all__ = ["read_table", "write_table", "TableSet", "table_path"]
