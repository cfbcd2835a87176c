"""Readers for the input tables and for delivered files, always with explicit schemas."""

from fleetlens.sources.files import (
    read_approval_pages,
    read_bucket_export,
    read_inventory_files,
    read_inventory_lines,
    read_merge_request_pages,
    read_split_inventory_files,
)
from fleetlens.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path", "read_inventory_files", "read_split_inventory_files", "read_inventory_lines",
           "read_bucket_export", "read_merge_request_pages", "read_approval_pages"]
