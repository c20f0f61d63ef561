"""Readers for landed tables and raw JSON document folders."""

from matchframe.sources.json_files import landed_json_tables, read_json_files
from matchframe.sources.tables import landed_documents, load_landings, load_table

__all__ = ["landed_documents", "landed_json_tables", "load_landings", "load_table", "read_json_files"]
