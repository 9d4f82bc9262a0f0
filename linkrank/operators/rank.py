"""Rank rounds over a link graph.

Semantics, with ``S`` the pages that have a link section and ``out(u)`` their
distinct links (self-links kept unless removed beforehand)::

    round 0      nodes = S                     r(v) = 1.0
    round k + 1  nodes = S + all link targets  r(v) = (1 - d) + d * sum r(u) / |out(u)|

There is no division by the node count and rank held by pages without links is
not redistributed.  A title that is only linked to becomes a node at round 1.

Each round moves only ``(title, rank)`` rows: the edges are laid out once by
:func:`linkrank.operators.propagate.salt_edges`.  Every round is written to a
:class:`RoundStore` folder and read back, so the plan never grows with the number
of rounds and a restarted run resumes at the first round not yet written.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.flow import ROUNDS_PER_JOB, Splits, flow, lay_out, rounds_in_place
from linkrank.operators.numbering import number_titles, numbered_graph
from linkrank.operators.propagate import DEFAULT_PER_SLICE, SaltedEdges, salt_edges
from linkrank.session import checkpoint_laid_out, checkpoint_root, path_exists, shuffle_partitions

DAMPING = 0.85
INITIAL_RANK = 1.0
# Topics whose ranks travel in one row.
TOPICS_AT_ONCE = 8


@dataclass
class RankGraph:
    """A link graph prepared for rank rounds."""

    adjacency: DataFrame  # title, links -- the pages of S
    nodes: DataFrame  # title -- S plus every link target (nodes from round 1)
    edges: SaltedEdges  # src -> dst with weight 1 / |out(src)|


def build_rank_graph(adj: DataFrame, per_slice: int = DEFAULT_PER_SLICE) -> RankGraph:
    """Prepare ``title, links`` link sets for ranking; links must be distinct per title."""
    spark = adj.sparkSession
    checkpoint_root(spark)
    parts = shuffle_partitions(spark)
    adj_laid = checkpoint_laid_out(adj.select("title", "links").repartition(parts, "title").sortWithinPartitions("title"))
    edges = adj_laid.where(F.size("links") > 0).select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.lit(1.0) / F.size("links")).alias("weight"),
    )
    degree = adj_laid.select(F.col("title").alias("src"), F.size("links").alias("degree"))
    salted = salt_edges(edges, key="src", target="dst", weight="weight", per_slice=per_slice, degree=degree)
    targets = salted.edges.select(F.col("dst").alias("title"))
    # The distinct is hash-partitioned by title over the session's partition
    # count already, which is the layout the rounds need.
    nodes = checkpoint_laid_out(adj_laid.select("title").unionByName(targets).distinct().sortWithinPartitions("title"))
    return RankGraph(adjacency=adj_laid, nodes=nodes, edges=salted)


def teleport(damping: float) -> float:
    """``1 - d`` without binary noise, so d = 0.85 gives exactly 0.15."""
    return float(f"{1.0 - damping:.12g}")


def rank_step(graph: RankGraph, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One synchronous round: ``title, rank`` for every node of the graph."""
    inflow = graph.edges.propagate(ranks.select(F.col("title").alias("src"), "rank"), "rank", "inflow")
    joined = graph.nodes.join(inflow.withColumnRenamed("dst", "title").hint("shuffle_hash"), on="title", how="left")
    rank = F.lit(teleport(damping)) + F.lit(damping) * F.coalesce(F.col("inflow"), F.lit(0.0))
    return joined.select("title", rank.alias("rank"))


def rank_contributions(state: DataFrame) -> DataFrame:
    """``src, dst, share``: each state row sends rank / |links| along each link.

    Rows with no links send nothing.  Works on any ``title, rank, links`` state,
    such as one loaded from saved text lines.
    """
    return state.where(F.size("links") > 0).select(
        F.col("title").alias("src"), F.explode("links").alias("dst"), (F.col("rank") / F.size("links")).alias("share")
    )


def rank_inflow(contributions: DataFrame) -> DataFrame:
    """``title, inflow``: the sum of shares reaching each title (partial aggregation)."""
    return contributions.groupBy("dst").agg(F.sum("share").alias("inflow")).withColumnRenamed("dst", "title")


def attach_inflow(state: DataFrame, inflow: DataFrame) -> DataFrame:
    """Full match of link lists and inflow on title; missing inflow is 0, missing links []."""
    both = state.select("title", "links").join(inflow, on="title", how="full")
    return both.select(
        "title",
        F.coalesce(F.col("inflow"), F.lit(0.0)).alias("inflow"),
        F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links"),
    )


def init_ranks(adj: DataFrame) -> DataFrame:
    """Round 0 state: every page with a link set at rank 1.0."""
    return adj.select("title", F.lit(INITIAL_RANK).alias("rank"), "links")


def initial_ranks(graph: RankGraph) -> DataFrame:
    return graph.adjacency.select("title", F.lit(INITIAL_RANK).alias("rank"))


def attach_links(ranks: DataFrame, adj: DataFrame) -> DataFrame:
    """``title, rank, links``; titles without a link set get ``[]``."""
    joined = ranks.join(adj.select("title", "links"), on="title", how="left")
    return joined.select(
        *[c for c in ranks.columns],
        F.coalesce(F.col("links"), F.array().cast("array<string>")).alias("links"),
    )


class RoundStore:
    """Rounds saved as Parquet under ``<path>/iteration=<k>``.

    A round counts as written only when Spark's commit marker is present, so a run
    stopped mid-write recomputes that round and nothing else.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def round_path(self, k: int) -> str:
        return f"{self.path}/iteration={k}"

    def has(self, k: int) -> bool:
        return path_exists(self.spark, f"{self.round_path(k)}/_SUCCESS")

    def write(self, k: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.round_path(k))

    def read(self, k: int) -> DataFrame:
        return self.spark.read.parquet(self.round_path(k))

    def read_all(self, upto: int) -> DataFrame:
        frames = [self.read(k).withColumn("iteration", F.lit(k)) for k in range(upto + 1)]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def last_written(self, upto: int, first: int = 0) -> int:
        """Greatest round from ``first`` to ``upto`` already written, or -1."""
        for k in range(upto, first - 1, -1):
            if self.has(k):
                return k
        return -1


def run_rounds(graph: RankGraph, rounds: int, store: RoundStore, damping: float = DAMPING,
               start: DataFrame | None = None, on_round=None, first: int = 0) -> DataFrame:
    """Run ``rounds`` rounds from ``start`` (default: every page of S at 1.0).

    ``start`` is round ``first``.  Each round is written to ``store`` under its own number;
    rounds already there are not recomputed.  ``on_round(k, ranks)`` is called after each
    round is available (for exports), for the starting round only if it is round 0.
    Returns the ``title, rank`` rows of the last round.
    """
    if rounds < 0:
        raise ValueError(f"rounds must be at least 0, got {rounds}")
    done = store.last_written(first + rounds, first)
    if done < 0:
        store.write(first, start if start is not None else initial_ranks(graph))
        done = first
        if on_round and first == 0:
            on_round(0, store.read(0))
    for k in range(done + 1, first + rounds + 1):
        store.write(k, rank_step(graph, store.read(k - 1), damping))
        if on_round:
            on_round(k, store.read(k))
    return store.read(first + rounds)


def new_store(spark: SparkSession, path: str | None, label: str) -> RoundStore:
    from linkrank.session import scratch_dir

    return RoundStore(spark, path or scratch_dir(spark, label))


def pagerank(adj: DataFrame, rounds: int = 5, damping: float = DAMPING, state_dir: str | None = None,
             per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """Rank a ``title, links`` graph for ``rounds`` rounds: ``title, rank, links``."""
    graph = build_rank_graph(adj, per_slice=per_slice)
    store = new_store(adj.sparkSession, state_dir, "ranks")
    final = run_rounds(graph, rounds, store, damping)
    return attach_links(final, graph.adjacency)


def converged_ranks(adj: DataFrame, tolerance: float = 1e-6, max_rounds: int = 100, damping: float = DAMPING,
                    per_slice: int = DEFAULT_PER_SLICE) -> tuple[DataFrame, int]:
    """``title, rank`` after the first round that adds no title and moves no rank by ``tolerance``, and its number.

    Rounds run several to a job, and each reports its largest change on the way.  If one before the
    last of a job settled the ranks, the job is repeated up to that round.
    """
    numbers, edges = numbered_graph(adj)
    nodes = numbers.count()
    with rounds_in_place(edges) as keep:
        degree = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        splits = Splits(edges, "a", per_slice)
        links = lay_out(edges.join(degree, on="a").select("a", "b", (F.lit(1.0) / F.col("n")).alias("weight")), nodes, splits, splits)
        # An edge without weight brings each node its own rank, for the change.
        itself = splits.copied(numbers.select(F.col("node_id").alias("a")), "a", nodes).select("a", F.col("a").alias("b"), F.lit(None).cast("double").alias("weight"))
        links = keep(links.unionByName(itself), "a")
        pages = numbers.join(adj.select("title"), on="title", how="left_semi").select("node_id", F.lit(INITIAL_RANK).alias("rank"))
        start = numbers.select("node_id").join(pages, on="node_id", how="left").withColumnRenamed("node_id", "node")
        ranks = keep(splits.copied(start, "node", nodes), "node")
        done, settled = 0, max_rounds == 0
        while not settled:
            after, changes = _observed_rounds(ranks, links, damping, min(ROUNDS_PER_JOB, max_rounds - done))
            still = [k for k, c in enumerate(changes, 1) if not c["new"] and (c["most"] is None or c["most"] < tolerance)]
            if still and still[0] < len(changes):
                after, _ = _observed_rounds(ranks, links, damping, still[0])
            done += still[0] if still else len(changes)
            ranks, settled = after, bool(still) or done == max_rounds
    found = ranks.where((F.col("node") < nodes) & F.col("rank").isNotNull()).withColumnRenamed("node", "node_id")
    return numbers.join(found, on="node_id").select("title", "rank"), done


def _observed_rounds(ranks: DataFrame, links: DataFrame, damping: float, rounds: int) -> tuple[DataFrame, list[dict]]:
    """``rounds`` rounds in one job; for each, how many nodes were new and the largest change of a rank."""
    seen = []
    for _ in range(rounds):
        arrived = flow(ranks, links, ["rank"], before=F.max(F.when(F.col("weight").isNull(), F.col("rank"))))
        rank = F.lit(teleport(damping)) + F.lit(damping) * F.coalesce("rank", F.lit(0.0))
        seen.append(Observation())
        ranks = arrived.select("node", rank.alias("rank"), "before").observe(
            seen[-1], F.count(F.when(F.col("before").isNull(), 1)).alias("new"), F.max(F.abs(F.col("rank") - F.col("before"))).alias("most")
        ).select("node", "rank")
    return ranks.checkpoint(), [o.get for o in seen]


def topic_ranks(adj: DataFrame, jump: DataFrame, rounds: int, damping: float = DAMPING,
                per_slice: int = DEFAULT_PER_SLICE) -> DataFrame:
    """``topic, title, rank`` above 0 after ``rounds`` rounds whose random jump goes by ``jump (topic, title, p)``.

    The ranks of up to ``TOPICS_AT_ONCE`` topics travel side by side in one row for each page.  A node of
    its own for each topic holds 1 and sends the jump, so that a round is nothing but sums along edges.
    """
    numbers, edges = numbered_graph(adj)
    topics = number_titles(jump.select(F.col("topic").alias("title"))).select(F.col("node_id").alias("topic_id"), F.col("title").alias("topic")).checkpoint()
    pages, count = numbers.count(), topics.count()
    nodes, source = pages + count, F.col("topic_id") + pages
    jumps = jump.join(numbers, on="title").join(topics, on="topic").groupBy("topic_id", F.col("node_id").alias("node")).agg(F.sum("p").alias("p")).checkpoint()
    found = []
    with rounds_in_place(edges) as keep:
        degree = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        links = edges.join(degree, on="a").select("a", "b", (F.lit(damping) / F.col("n")).alias("weight")).unionByName(
            jumps.select(source.alias("a"), F.col("node").alias("b"), (F.lit(teleport(damping)) * F.col("p")).alias("weight"))).unionByName(
            topics.select(source.alias("a"), source.alias("b"), F.lit(1.0).alias("weight")))
        splits = Splits(links, "a", per_slice)
        links = keep(lay_out(links, nodes, splits, splits), "a")
        start = jumps.unionByName(topics.select("topic_id", source.alias("node"), F.lit(1.0).alias("p")))
        for first in range(0, max(count, 1), TOPICS_AT_ONCE):
            columns = {f"r{k}": k for k in range(first, max(min(first + TOPICS_AT_ONCE, count), first + 1))}
            ranks = start.where(F.col("topic_id").between(first, first + TOPICS_AT_ONCE - 1)).groupBy("node").agg(
                *[F.sum(F.when(F.col("topic_id") == k, F.col("p"))).alias(c) for c, k in columns.items()])
            ranks = splits.copied(ranks, "node", nodes).checkpoint()
            for k in range(1, rounds + 1):
                ranks = flow(ranks, links, list(columns))
                if k == rounds or k % ROUNDS_PER_JOB == 0:
                    ranks = ranks.checkpoint()
            each = F.array(*[F.struct(F.lit(k).cast("long").alias("topic_id"), F.col(c).alias("rank")) for c, k in columns.items()])
            found.append(ranks.where(F.col("node") < pages).select(F.col("node").alias("node_id"), F.inline(each)).where("rank > 0"))
    return reduce(DataFrame.unionByName, found).join(topics, on="topic_id").join(numbers, on="node_id").select("topic", "title", "rank")
