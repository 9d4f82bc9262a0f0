"""Link occurrences, self-link removal and per-page link sets.

An edge row is ``(src, dst)``; a null ``dst`` marks a revision whose link
section is empty (a bare ``MAIN``), so that page still exists as a source.
Titles compare as written (binary collation): case and Unicode form matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def link_occurrences(revisions: DataFrame) -> DataFrame:
    """One row per link of every revision with a link section; ``[]`` gives one marker row."""
    return revisions.where(F.col("links").isNotNull()).select(
        F.col("title").alias("src"), F.explode_outer("links").alias("dst")
    )


def drop_self_links(edges: DataFrame) -> DataFrame:
    """Remove edges from a page to itself, keeping marker rows."""
    return edges.where(F.col("dst").isNull() | (F.col("dst") != F.col("src")))


def adjacency(edges: DataFrame) -> DataFrame:
    """Distinct links per source page, sorted by code point: ``title, links``.

    ``collect_set`` drops the null markers, so a page with only markers gets ``[]``.
    The set is built with partial aggregation, so repeated links of a hot page are
    collapsed on the map side before the shuffle.
    """
    return edges.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("links")).withColumnRenamed(
        "src", "title"
    )


def adjacency_without_self_links(edges: DataFrame) -> DataFrame:
    """The link-list job: self-links removed before grouping.

    A page whose only links were self-links, and that never had a bare ``MAIN``,
    has no rows left and so gets no link list.
    """
    return adjacency(drop_self_links(edges))


def distinct_edges(adj: DataFrame) -> DataFrame:
    """``src, dst`` for every link of a link set (already distinct per page)."""
    return adj.select(F.col("title").alias("src"), F.explode("links").alias("dst"))


def remove_self_from_links(adj: DataFrame) -> DataFrame:
    """Drop a page's own title from its link set; the page keeps its row."""
    return adj.withColumn("links", F.filter("links", lambda x: x != F.col("title")))
