"""Readers and writers: the project tables, raw text layouts and report sinks."""

from fundflow.sources.tables import read_table, register_tables, stream_table, table_path
from fundflow.sources.raw import (
    read_export_lines,
    read_headlines_csv,
    read_ledger_csv,
    read_profiles_csv,
    read_stop_words_csv,
    read_yields_csv,
)
from fundflow.sources.text import read_csv, read_keyed_text, read_positional, read_stop_words
from fundflow.sources.sinks import write_csv, write_keyed_text, write_lines

__all__ = [
    "read_table",
    "register_tables",
    "stream_table",
    "table_path",
    "read_csv",
    "read_export_lines",
    "read_headlines_csv",
    "read_keyed_text",
    "read_ledger_csv",
    "read_profiles_csv",
    "read_yields_csv",
    "read_positional",
    "read_stop_words",
    "read_stop_words_csv",
    "write_csv",
    "write_keyed_text",
    "write_lines",
]
