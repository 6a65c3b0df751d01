"""Readers for the catalog's inputs: stored tables, raw sheet exports and image files."""

from easel.sources.tables import SCHEMAS, read_table, table_path
from easel.sources.sheets import read_sheet_csv, read_tag_csv
from easel.sources.files import read_image_files

__all__ = ["SCHEMAS", "read_table", "table_path", "read_sheet_csv", "read_tag_csv", "read_image_files"]
