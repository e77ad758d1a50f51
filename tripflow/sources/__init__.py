"""Readers, writers and the shared working folder."""

from tripflow.sources.readers import (
    read_table,
    read_trip_csv_text,
    scan_csv,
    scan_csv_glob,
    scan_first_available,
    type_trip_csv_rows,
)
from tripflow.sources.storage import new_run_dir, shared_root
from tripflow.sources.writers import (
    file_manifest,
    write_csv,
    write_csv_chunks,
    write_parquet,
    write_single_csv,
)

__all__ = [
    "file_manifest", "new_run_dir", "read_table", "read_trip_csv_text", "scan_csv",
    "scan_csv_glob", "scan_first_available", "shared_root", "type_trip_csv_rows",
    "write_csv", "write_csv_chunks", "write_parquet", "write_single_csv",
]
