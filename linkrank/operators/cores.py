"""Core numbers: how deep each node lies in the densely linked heart of a graph.

Every node starts with the number of its neighbours.  Each round it takes the greatest k for which k
of its neighbours have k or more, until no value falls.  What is left are the core numbers that peeling
off the node with fewest neighbours, one after the other, would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.flow import Splits, lay_out, rounds_in_place
from linkrank.operators.propagate import DEFAULT_PER_SLICE
from linkrank.session import checkpoint_root, shuffle_partitions


def core_numbers(edges: DataFrame, per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """``node, neighbours, core`` for every node of ``edges (a, b)`` that has a neighbour.

    Directions and repeats do not count, nor do edges from a node to itself or with a null end.  A
    node's neighbours are counted by value before they meet, so even a hub brings together only as many
    rows as there are different values: at most twice the square root of the number of edges.
    """
    checkpoint_root(edges.sparkSession)
    linked = edges.where("a != b")
    both = linked.select("a", "b").union(linked.select("b", "a")).distinct().checkpoint()
    size = (both.agg(F.max("a")).first()[0] or 0) + 1
    as_high = Window.partitionBy("node").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with rounds_in_place(both) as keep:
        splits = Splits(both, "a", per_slice)
        laid_out = keep(lay_out(both, size, splits, splits), "a")
        start = both.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("neighbours"))
        nodes = splits.copied(start.select("node", "neighbours", F.col("neighbours").alias("core"), F.lit(True).alias("fell")), "node", size)
        nodes = nodes.repartition(shuffle_partitions(edges.sparkSession), "node").checkpoint()
        while not nodes.where("fell").isEmpty():
            sent = nodes.select(F.col("node").alias("a"), "core").hint("shuffle_hash")
            seen = laid_out.join(sent, on="a").groupBy(F.col("b").alias("node"), "core").agg(F.count(F.lit(1)).alias("n"))
            supported = seen.select("node", F.least("core", F.sum("n").over(as_high)).alias("k")).groupBy("node").agg(F.max("k").alias("k"))
            nodes = nodes.join(supported.hint("shuffle_hash"), on="node").select(
                "node", "neighbours", F.least("core", "k").alias("core"), (F.col("k") < F.col("core")).alias("fell")).checkpoint()
    return nodes.where(F.col("node") < size).select("node", "neighbours", "core")
