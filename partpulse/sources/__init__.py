"""Readers and writers of the stored tables."""

from partpulse.sources.tables import (append_table, read_document_export,
                                      read_snapshots, read_table, stream_table,
                                      table_path, write_new_table)
from partpulse.sources.csv_sink import append_inventory_csv, read_inventory_csv

__all__ = ["append_table", "read_document_export", "read_snapshots", "read_table",
           "stream_table", "table_path",
           "write_new_table", "append_inventory_csv", "read_inventory_csv"]
