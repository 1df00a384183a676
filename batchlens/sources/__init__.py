"""Sources and sinks: line tables, whole files, file listings and text writers."""
from batchlens.sources.lines import explode_lines, read_lines, read_table, scan_text_lines, scan_whole_files
from batchlens.sources.sinks import write_delimited_text, write_table, write_tuple_text

__all__ = [
    "read_lines",
    "read_table",
    "write_delimited_text",
    "write_table",
    "write_tuple_text",
]
