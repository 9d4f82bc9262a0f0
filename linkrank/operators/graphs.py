"""Iterative and structural graph operators on ``src, dst`` edge tables.

Every loop writes its state with a reliable ``checkpoint()`` each round (the
session's shared checkpoint folder), so plans stay one round deep and a lost
executor only costs the current round.  Driver-side work is limited to one scalar
per round (a count or a norm) to decide whether to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import component_stars
from linkrank.operators.flow import ROUNDS_PER_JOB, Splits, flow, lay_out, rounds_in_place
from linkrank.operators.numbering import number_titles, numbered_edges
from linkrank.operators.propagate import DEFAULT_PER_SLICE, salt_edges
from linkrank.session import checkpoint_root, scratch_dir


def hop_distances(edges: DataFrame, start: str, max_hops: int | None = None,
                  per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """Least number of links from ``start`` to every page it reaches: ``title, hops``.

    Breadth-first: each round joins only the newest frontier with the edges and
    drops titles already reached, so every edge is expanded at most once.  The edges
    stay where they are laid out, those of a page with over ``per_slice`` links in
    several slices, and each round appends its titles to a table of its own run.
    """
    spark = edges.sparkSession
    folder = scratch_dir(spark, "hops")
    e = salt_edges(edges.select("src", "dst").where(F.col("dst").isNotNull()).distinct(),
                   key="src", target="dst", per_slice=per_slice)
    spark.range(1).select(F.lit(start).alias("title")).write.parquet(f"{folder}/hops=0")
    hops = 0
    while max_hops is None or hops < max_hops:
        reached = spark.read.schema("title string, hops int").parquet(folder)
        newest = reached.where(F.col("hops") == hops).select(F.col("title").alias("src"))
        found = e.edges.join(e.values_by_slice(newest, []).hint("shuffle_hash"), on=e.join_keys)
        found = found.select(F.col("dst").alias("title")).distinct().join(reached.select("title"), on="title", how="left_anti")
        hops += 1
        path = f"{folder}/hops={hops}"
        found.write.parquet(path)
        if spark.read.schema("title string").parquet(path).isEmpty():
            break
    return spark.read.schema("title string, hops int").parquet(folder)


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Each unordered pair of different titles joined by a link, once, as ``a < b``."""
    e = edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
    return e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weakly connected components: ``title, component`` (the smallest title in it)."""
    stars = component_stars(edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))).checkpoint()
    titles = nodes.select("title").distinct()
    return titles.join(stars, F.col("title") == F.col("node"), "left").select(
        "title", F.coalesce("component", "title").alias("component"))


def hits(edges: DataFrame, rounds: int = 20, per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """Hub and authority scores, ``title, hub, authority``, each vector of Euclidean norm 1.

    Edges are laid out twice -- by source for the authority step and by target for the hub step -- so
    neither step shuffles edges.  A norm only scales what follows from it, so the vectors are divided
    by theirs once in a few rounds, before they grow too large, and at the end.
    """
    if rounds < 1:
        raise ValueError(f"rounds must be at least 1, got {rounds}")
    checkpoint_root(edges.sparkSession)
    e = edges.select("src", "dst").distinct().checkpoint()
    numbers = number_titles(e.select(F.col("src").alias("title")).unionByName(e.select(F.col("dst").alias("title")))).checkpoint()
    links = numbered_edges(e, numbers).withColumn("weight", F.lit(1.0)).checkpoint()
    nodes = numbers.count()
    with rounds_in_place(links) as keep:
        sources, targets = Splits(links, "a", per_slice), Splits(links, "b", per_slice)
        forward = keep(lay_out(links, nodes, sources, targets), "a")
        back = links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight")
        backward = keep(lay_out(back, nodes, targets, sources), "a")
        hub = keep(sources.copied(numbers.select(F.col("node_id").alias("node"), F.lit(1.0).alias("score")), "node", nodes), "node")
        for k in range(1, rounds + 1):
            authority = flow(hub, forward, ["score"])
            if k == rounds:
                authority = _unit(authority, nodes)
            hub = flow(authority, backward, ["score"])
            if k == rounds or k % (ROUNDS_PER_JOB // 2) == 0:
                hub = _unit(hub, nodes)
    scores = numbers
    for name, vector in (("hub", hub), ("authority", authority)):
        scores = scores.join(vector.where(F.col("node") < nodes).select(F.col("node").alias("node_id"), F.col("score").alias(name)), on="node_id", how="left")
    return scores.select("title", F.coalesce("hub", F.lit(0.0)).alias("hub"), F.coalesce("authority", F.lit(0.0)).alias("authority"))


def _unit(vector: DataFrame, nodes: int) -> DataFrame:
    """``node, score`` divided by the Euclidean norm; parts of split nodes, numbered from ``nodes``, do not count."""
    vector = vector.checkpoint()
    norm = vector.where(F.col("node") < nodes).agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0]
    return vector.select("node", (F.col("score") / F.lit(norm)).alias("score")) if norm else vector


def triangles_per_node(edges: DataFrame) -> DataFrame:
    """Triangles of the undirected simple graph per node with at least one edge.

    Each edge is oriented from the lower to the higher (degree, title) end; a
    triangle is found once, at its lowest corner, by intersecting the two
    oriented neighbour lists of an oriented edge.  Oriented lists are short even
    around hubs (at most about the square root of the edge count), so no hub's
    neighbour pairs are ever enumerated.  Edges whose upper end has no such list, as
    most edges into a hub, are dropped before any list is attached.

    Degrees and lists are checkpointed: both sides of each join then arrive by a plain
    exchange, and adaptive execution can split the edges of a hub over several tasks.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    und = undirected_simple(edges).checkpoint()
    deg = und.select(F.col("a").alias("t")).unionByName(und.select(F.col("b").alias("t"))).groupBy("t").agg(
        F.count(F.lit(1)).alias("d")
    ).checkpoint()
    da = deg.select(F.col("t").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("t").alias("b"), F.col("d").alias("db"))
    with_deg = und.join(da, on="a").join(db, on="b")
    a_first = F.struct("da", "a") < F.struct("db", "b")
    oriented = with_deg.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
    ).checkpoint()
    out_lists = oriented.groupBy("lo").agg(F.collect_list("hi").alias("nbrs")).checkpoint()
    lo_lists = out_lists.select(F.col("lo"), F.col("nbrs").alias("lo_nbrs"))
    hi_lists = out_lists.select(F.col("lo").alias("hi"), F.col("nbrs").alias("hi_nbrs"))
    closing = oriented.join(hi_lists.select("hi"), on="hi", how="left_semi")
    paired = closing.join(lo_lists, on="lo").join(hi_lists, on="hi")
    tri = paired.select("lo", "hi", F.explode(F.array_intersect("lo_nbrs", "hi_nbrs")).alias("w"))
    corners = tri.select(F.explode(F.array("lo", "hi", "w")).alias("title"))
    counts = corners.groupBy("title").agg(F.count(F.lit(1)).alias("triangles"))
    nodes = deg.select(F.col("t").alias("title"))
    return nodes.join(counts, on="title", how="left").select(
        "title", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )
