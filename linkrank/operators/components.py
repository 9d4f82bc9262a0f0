"""Connected components of any undirected graph, by alternating star contraction.

Every round rewires each node to the smallest node it can see: first its larger
neighbours (large star), then its smaller ones (small star), until every component
is one star around its smallest node.  The number of rounds grows with the
logarithm of the component size, not with its diameter.

Each half round takes a minimum per node, which Spark combines before the shuffle,
and joins it back to the edges.  The minima are checkpointed first, so both join
sides reach the join by a plain exchange and adaptive execution can split the
partition of a hub that holds a large share of all edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root


def _rewire(links: DataFrame) -> DataFrame:
    """``u, v`` (each u with neighbours v) to ``v, m``: v beside the smallest node around u."""
    nearest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
    return links.join(nearest, on="u")


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def component_stars(edges: DataFrame) -> DataFrame:
    """``a, b`` edges to ``node, component``: each linked node with the smallest node it reaches.

    Direction, repeats, self-links and null ends do not matter.  Nodes without an edge
    to another node are not listed; an edgeless table gives an empty result.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = _signature(pairs)
    while before[0]:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _rewire(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct().checkpoint()
        small = _rewire(large)
        pairs = small.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            small.select(F.col("u").alias("a"), F.col("m").alias("b"))).where(F.col("a") != F.col("b"))
        pairs = pairs.distinct().checkpoint()
        after = _signature(pairs)
        if after == before:
            break
        before = after
    nodes = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
