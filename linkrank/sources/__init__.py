"""Readers: the input tables, raw dump files and saved rank states."""

from linkrank.sources.tables import read_table
from linkrank.sources.text import parse_rank_state_lines, read_lines, read_rank_state, scan_lines, scan_records

__all__ = ["parse_rank_state_lines", "read_lines", "read_rank_state", "read_table", "scan_lines", "scan_records"]
