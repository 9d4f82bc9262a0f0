"""Gapless numbers for the titles of a graph, in code point order, without a single-task sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.links import distinct_edges
from linkrank.operators.propagate import maybe_broadcast
from linkrank.session import checkpoint_root, shuffle_partitions


def number_titles(titles: DataFrame) -> DataFrame:
    """``node_id, title`` for the distinct, non-null ``title`` values, numbered from 0 in code point order.

    The titles are dealt out by range and sorted within each partition; a title's number is its
    place there plus the size of all partitions before it.  Only those sizes, one number a
    partition, reach the driver.  Numbers depend on the titles alone, not on their order or layout.
    """
    spark = titles.sparkSession
    checkpoint_root(spark)
    ranges = titles.select("title").where(F.col("title").isNotNull()).distinct().repartitionByRange(
        shuffle_partitions(spark), "title").sortWithinPartitions("title")
    part = F.spark_partition_id()
    placed = ranges.select("title", part.alias("part"), (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("place")).checkpoint()
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    before = accumulate((n for _, n in sizes), initial=0)
    offsets = spark.createDataFrame([(p, b) for (p, _), b in zip(sizes, before, strict=False)], "part int, before long")
    return placed.join(maybe_broadcast(offsets, len(sizes)), on="part").select((F.col("before") + F.col("place")).alias("node_id"), "title")


def numbered_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """``a, b``: the ``src, dst`` titles of ``edges`` replaced by their numbers; edges with a null end are left out.

    Both tables should come from checkpoints, so that the links of a hub are split over tasks.
    """
    a, b = (numbers.select(F.col("title").alias(end), F.col("node_id").alias(name)) for end, name in (("src", "a"), ("dst", "b")))
    return edges.select("src", "dst").join(a, on="src").join(b, on="dst").select("a", "b")


def numbered_graph(adj: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node_id, title`` of all titles of ``adj (title, links)`` and their link targets, and the edges ``a, b`` by number."""
    checkpoint_root(adj.sparkSession)
    adj = adj.checkpoint()
    edges = distinct_edges(adj).checkpoint()
    numbers = number_titles(adj.select("title").unionByName(edges.select(F.col("dst").alias("title")))).checkpoint()
    return numbers, numbered_edges(edges, numbers).checkpoint()
