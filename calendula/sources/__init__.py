"""Readers, date spines and the table sink."""

from calendula.sources.spine import date_spine, spine_between, spine_of
from calendula.sources.tables import (
    SCHEMAS, read_input, read_table, work_root, write_table, new_run_folder,
)

__all__ = ["date_spine", "spine_between", "spine_of", "SCHEMAS", "read_input",
           "read_table", "work_root", "write_table", "new_run_folder"]
