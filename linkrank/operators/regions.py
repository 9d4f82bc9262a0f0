"""Groups of nodes that can all reach one another along directed edges, and what leads into or out of them.

Each pass over the remaining edges

* removes nodes without an edge in or without one out, which are groups of their own;
* takes nodes with one edge in and one out off their path, so that long paths and cycles shrink by
  a constant share a time instead of being walked step by step;
* lets every node take the strongest colour that reaches it.  A node has its own colour at first, and
  nodes with many edges are the strongest, so the largest group is found in the first pass.  The nodes
  of a colour that also reach back to the node it started from are one group.

Edges between colours cannot lie in a group and are dropped, as are edges of groups found, until none
is left.  Nodes taken off a path are put back at the end: they belong to the group on both sides, if it
is the same one.  The graph is always a table; each step is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.propagate import DEFAULT_PER_SLICE, salt_edges
from linkrank.session import checkpoint_root, scratch_dir

# Trimming and shortening go on while a step removes at least this share of the edges.
WORTH_A_STEP = 0.05


def reachable(edges: DataFrame, start: DataFrame, per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """``node`` for every node that ``start (node)`` reaches along ``edges (a, b)``, itself included.

    Each round follows only the edges of nodes reached in the round before; a node with over
    ``per_slice`` edges is split over tasks.
    """
    spark = edges.sparkSession
    folder, step = scratch_dir(spark, "reached"), 0
    laid_out = salt_edges(edges, key="a", target="b", per_slice=per_slice)
    kind = edges.schema["a"].dataType.simpleString()
    start.select("node").distinct().write.parquet(f"{folder}/step=0")
    while not (newest := spark.read.schema(f"node {kind}").parquet(f"{folder}/step={step}")).isEmpty():
        reached = spark.read.schema(f"node {kind}, step int").parquet(folder).select("node")
        sent = laid_out.values_by_slice(newest.select(F.col("node").alias("a")), [])
        found = laid_out.edges.join(sent.hint("shuffle_hash"), on=laid_out.join_keys).select(F.col("b").alias("node"))
        step += 1
        found.distinct().join(reached, on="node", how="left_anti").write.parquet(f"{folder}/step={step}")
    return spark.read.schema(f"node {kind}, step int").parquet(folder).select("node")


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges from nodes that have an edge in to nodes that have one out."""
    sources, targets = edges.select(F.col("a").alias("b")).distinct(), edges.select(F.col("b").alias("a")).distinct()
    return edges.join(targets, on="a", how="left_semi").join(sources, on="b", how="left_semi").select("a", "b")


def _shortened(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges with some pass-through nodes bridged, and those nodes: ``node, before, after``.

    A node is bridged if its hash is below those of both neighbours, so no two neighbours go at once.
    """
    into = edges.groupBy("b").agg(F.count(F.lit(1)).alias("n"), F.first("a").alias("before")).where("n = 1")
    out = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"), F.first("b").alias("after")).where("n = 1")
    through = into.select(F.col("b").alias("node"), "before").join(out.select(F.col("a").alias("node"), "after"), on="node")
    own = F.xxhash64("node")
    bridged = through.where((own < F.xxhash64("before")) & (own < F.xxhash64("after"))).checkpoint()
    rest = edges.join(bridged.select(F.col("node").alias("a")), on="a", how="left_anti").join(
        bridged.select(F.col("node").alias("b")), on="b", how="left_anti").select("a", "b")
    bridges = bridged.where("before != after").select(F.col("before").alias("a"), F.col("after").alias("b"))
    return rest.unionByName(bridges).distinct(), bridged


def _coloured(edges: DataFrame, per_slice: int) -> DataFrame:
    """``node, colour``: the strongest node that reaches each node, nodes with more edges being stronger."""
    ends = edges.select(F.explode(F.array("a", "b")).alias("node"))
    colour = ends.groupBy("node").agg(F.count(F.lit(1)).alias("n")).select("node", F.struct((-F.col("n")).alias("weak"), "node").alias("colour"))
    colours = colour.withColumn("new", F.lit(True)).checkpoint()
    laid_out = salt_edges(edges, key="a", target="b", per_slice=per_slice)
    while not (new := colours.where("new")).isEmpty():
        sent = laid_out.values_by_slice(new.select(F.col("node").alias("a"), "colour"), ["colour"])
        arriving = laid_out.edges.join(sent.hint("shuffle_hash"), on=laid_out.join_keys).groupBy(F.col("b").alias("node")).agg(
            F.min("colour").alias("other"))
        better = F.coalesce(F.col("other") < F.col("colour"), F.lit(False))
        colours = colours.join(arriving, on="node", how="left").select(
            "node", F.when(better, F.col("other")).otherwise(F.col("colour")).alias("colour"), better.alias("new")).checkpoint()
    return colours.select("node", F.col("colour.node").alias("colour"))


def _group_of(column: str, groups: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """``nodes`` with the group of the node in ``column`` as ``name``: itself if it has no other."""
    known = groups.select(F.col("node").alias(column), F.col("group").alias(name))
    group: Column = F.coalesce(name, column)
    return nodes.join(known, on=column, how="left").withColumn(name, group)


def strong_groups(edges: DataFrame, per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """``node, group`` for the nodes of ``edges (a, b)`` that form groups with others.

    ``group`` is one node of the group, the same for all.  Two nodes are in one group if each can be
    reached from the other.  Nodes that are not listed are groups of their own.  Repeated edges, edges
    from a node to itself and edges with a null end change nothing.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.select("a", "b").where("a != b").distinct().checkpoint()
    groups = edges.select(F.col("a").alias("node"), F.col("b").alias("group")).limit(0)
    off_path: list[DataFrame] = []
    left = edges.count()
    while left:
        for shrink in (_trimmed, _shortened):
            before = None
            while left and (before is None or left < (1 - WORTH_A_STEP) * before):
                before, result = left, shrink(edges)
                if shrink is _shortened:
                    result, bridged = result
                    off_path.append(bridged)
                edges = result.checkpoint()
                left = edges.count()
        if not left:
            break
        colours = _coloured(edges, per_slice).checkpoint()
        both = edges.join(colours.withColumnRenamed("node", "a"), on="a").join(
            colours.select(F.col("node").alias("b"), F.col("colour").alias("other")), on="b").where("colour = other").select("a", "b").checkpoint()
        roots = colours.where("node = colour").select("node")
        back = reachable(both.select(F.col("b").alias("a"), F.col("a").alias("b")), roots, per_slice)
        found = colours.join(back, on="node", how="left_semi").select("node", F.col("colour").alias("group")).checkpoint()
        groups = groups.unionByName(found)
        done = found.select("node")
        edges = both.join(done.withColumnRenamed("node", "a"), on="a", how="left_anti").join(
            done.withColumnRenamed("node", "b"), on="b", how="left_anti").select("a", "b").checkpoint()
        left = edges.count()
    groups = groups.checkpoint()
    for bridged in reversed(off_path):
        if not bridged.isEmpty():
            sides = _group_of("after", groups, _group_of("before", groups, bridged, "g"), "h")
            groups = groups.unionByName(sides.where("g = h").select("node", F.col("g").alias("group"))).unionByName(
                sides.where("g = h").select(F.col("g").alias("node"), F.col("g").alias("group"))).distinct().checkpoint()
    return groups
