"""Link-list job and the text round trips of rank states and link lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import links as L
from linkrank.plans.dump import PARSED_CTE, occurrences
from linkrank.plans.ranking import pagerank_rounds
from linkrank.session import checkpoint_root, scratch_dir
from linkrank.sinks.text import link_list_lines as format_link_lists
from linkrank.sinks.text import rank_state_lines as format_rank_state
from linkrank.sinks.text import write_lines
from linkrank.sources.text import read_lines, read_rank_state


# Reference SQL (DuckDB) for the link lists: distinct links without self-links.
LINK_LISTS_SQL = "WITH" + PARSED_CTE + """
SELECT src AS title, coalesce(list_sort(list_distinct(list(dst) FILTER (WHERE dst IS NOT NULL))), []::VARCHAR[]) AS links
FROM occ WHERE dst IS NULL OR dst <> src GROUP BY src
"""


LINK_LIST_LINES_SQL = (
    "SELECT title || chr(9) || coalesce(list_aggregate(list_transform(links, lambda x: x || ','), 'string_agg', ''), '') "
    "AS value "
    "FROM (" + LINK_LISTS_SQL + ")"
)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return (out_dir or scratch_dir(spark, label)).rstrip("/")


def link_list_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.adjacency_without_self_links(occurrences(spark, tables_dir))


def link_lists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each page's distinct out-links over all revisions, self-links removed.

    Saved as ``title TAB link,link,`` lines, one per title.
    """
    checkpoint_root(spark)
    adj = link_list_table(spark, tables_dir).checkpoint()
    write_lines(format_link_lists(adj), _out(spark, out_dir, "link-lists"))
    return adj


def link_list_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The link lists written as text and read back: one ``value`` row per line."""
    out = _out(spark, out_dir, "link-list-lines")
    write_lines(format_link_lists(link_list_table(spark, tables_dir)), out)
    return read_lines(spark, out)


def rank_state_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The final rank state written as ``title TAB rank TAB links`` text, read back.

    Reading the lines back with the saved-state parser returns the ranking.
    """
    out = _out(spark, out_dir, "rank-state-lines")
    write_lines(format_rank_state(pagerank_rounds(spark, tables_dir)), out)
    return read_rank_state(spark, out)
