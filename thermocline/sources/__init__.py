"""Inputs and outputs: source tables, landed text files and the layer store."""

from thermocline.sources.tables import load_table
from thermocline.sources.layers import read_table, write_table, verify_table, table_path
from thermocline.sources.formats import read_csv, read_json, skip_preamble

__all__ = [
    "load_table",
    "read_table",
    "write_table",
    "verify_table",
    "table_path",
    "read_csv",
    "read_json",
    "skip_preamble",
]
