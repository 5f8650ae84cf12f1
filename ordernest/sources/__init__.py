"""Sources: Parquet tables, delimited text files and JDBC databases."""

from ordernest.sources.delimited import scan_delimited, scan_text, split_fields, write_delimited
from ordernest.sources.jdbc import extract_orders, scan_jdbc
from ordernest.sources.tables import load_star_schema, read_table, read_tables, table_path

__all__ = [
    "extract_orders", "load_star_schema", "read_table", "read_tables", "scan_delimited", "scan_jdbc",
    "scan_text", "split_fields", "table_path", "write_delimited",
]
