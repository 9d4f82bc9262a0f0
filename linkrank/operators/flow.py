"""Rounds of values along a numbered graph, several rounds in one Spark job.

Edges lie partitioned by the node they start from.  The sums of a round come out of their shuffle
partitioned in the same way, so the next round goes on where they are: a round costs one shuffle of
partial sums and no job of its own.  A node with very many edges is split into several, each of which
gets all that flows into the node and holds a share of its edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.propagate import DEFAULT_PER_SLICE, maybe_broadcast
from linkrank.session import checkpoint_root, fixed_plans, shuffle_partitions

# Edges that one partition holds.  Fewer partitions make fewer partial sums for each node.
EDGES_PER_PART = 1 << 22
# Rounds planned as one job.
ROUNDS_PER_JOB = 10


class Splits:
    """Into how many parts the nodes with over ``per_slice`` edges are split, by ``column`` of ``edges``."""

    def __init__(self, edges: DataFrame, column: str, per_slice: int = DEFAULT_PER_SLICE):
        slices = F.ceil(F.count(F.lit(1)) / F.lit(per_slice)).cast("int")
        self.table = edges.groupBy(F.col(column).alias("split")).agg(slices.alias("slices")).where("slices > 1").checkpoint()
        self.rows = self.table.count()

    def of(self, df: DataFrame, column: str) -> DataFrame:
        """``df`` with ``slices`` for the node in ``column``."""
        if not self.rows:
            return df.withColumn("slices", F.lit(1))
        found = df.join(maybe_broadcast(self.table, self.rows), F.col(column) == F.col("split"), "left")
        return found.drop("split").withColumn("slices", F.coalesce("slices", F.lit(1)))

    def copied(self, df: DataFrame, column: str, nodes: int) -> DataFrame:
        """``df`` with a row for every part of the node in ``column``: part k has the number node + k * ``nodes``."""
        if not self.rows:
            return df
        every = self.of(df, column).withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        return every.withColumn(column, F.col(column) + F.col("slice") * F.lit(nodes)).drop("slice", "slices")


def parts_for(edges: DataFrame) -> int:
    """Partitions for ``edges``: one per core at least, if the session asks for that many, and more for a large graph."""
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(min(cores, shuffle_partitions(edges.sparkSession)), ceil(edges.count() / EDGES_PER_PART))


def lay_out(edges: DataFrame, nodes: int, starts: Splits, ends: Splits) -> DataFrame:
    """``edges (a, b, weight)`` with the parts of split nodes in place of the nodes.

    ``starts`` splits the nodes that edges start from, ``ends`` those that the next round starts from.
    """
    if starts.rows:
        mine = F.pmod(F.xxhash64("b"), F.col("slices")) * F.lit(nodes)
        edges = starts.of(edges, "a").withColumn("a", F.col("a") + mine).drop("slices")
    return ends.copied(edges, "b", nodes)


def flow(values: DataFrame, edges: DataFrame, columns: list[str], **more: Column) -> DataFrame:
    """``node, columns..``: what arrives at each node if every row of ``values`` goes along its edges.

    ``more`` are further aggregates over the rows on their way, by name.
    """
    sent = edges.join(values.withColumnRenamed("node", "a").hint("shuffle_hash"), on="a")
    sums = [F.sum(F.col(c) * F.col("weight")).alias(c) for c in columns]
    return sent.groupBy(F.col("b").alias("node")).agg(*sums, *[how.alias(name) for name, how in more.items()])


@contextmanager
def rounds_in_place(edges: DataFrame) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Plans within keep the layout of the edges from round to round.

    Gives a function that partitions a table by a column and keeps it at hand, in memory as far as it fits, until the end.
    """
    spark, kept = edges.sparkSession, []
    checkpoint_root(spark)

    def keep(df: DataFrame, column: str) -> DataFrame:
        kept.append(df.repartition(shuffle_partitions(spark), column).persist())
        return kept[-1]

    with fixed_plans(spark, parts_for(edges)):
        try:
            yield keep
        finally:
            for df in kept:
                df.unpersist()
