"""Text writers in the line formats that the rank, link-list and count jobs produce."""

from linkrank.sinks.text import (
    counts_tsv_lines,
    counts_tuple_lines,
    link_list_lines,
    rank_state_lines,
    sorted_shards,
    write_counts_tsv,
    write_counts_tuple,
    write_lines,
    write_link_list,
    write_rank_state,
)

__all__ = [
    "counts_tsv_lines",
    "counts_tuple_lines",
    "link_list_lines",
    "rank_state_lines",
    "sorted_shards",
    "write_counts_tsv",
    "write_counts_tuple",
    "write_lines",
    "write_link_list",
    "write_rank_state",
]
