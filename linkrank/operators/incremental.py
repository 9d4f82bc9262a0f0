"""Ranks kept current while link sets grow.

Union link sets only ever gain links, so a stream of revisions changes the graph
by *adding* edges.  :class:`GrowingRankGraph` keeps

* the base graph laid out once (edges partitioned by source, see
  :func:`linkrank.operators.propagate.salt_edges`), never rewritten;
* an append-only log of edges that were new in each micro-batch;
* a log of source pages whose out-degree changed, and of titles that became
  nodes;

and runs rank rounds warm-started from the current ranks over base plus delta
edges.  A batch therefore costs work in proportion to its own size plus the
rounds it runs, instead of rebuilding and re-laying out the whole graph.
Shares are divided by the current out-degree on the value side, so the laid-out
base edges never need new weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linkrank.operators.propagate import DEFAULT_PER_SLICE, salt_edges
from linkrank.operators.rank import DAMPING, teleport
from linkrank.session import checkpoint_root


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class GrowingRankGraph:
    """A union link graph that grows by batches of revisions, with current ranks."""

    def __init__(self, spark: SparkSession, base_adj: DataFrame, base_ranks: DataFrame, state_dir: str,
                 damping: float = DAMPING, per_slice: int = DEFAULT_PER_SLICE):
        checkpoint_root(spark)
        self.spark = spark
        self.dir = state_dir.rstrip("/")
        self.damping = damping
        adj = base_adj.select("title", "links").checkpoint()
        self.base_adj = adj
        self.base_edges = salt_edges(adj.select(F.col("title").alias("src"), F.explode("links").alias("dst")),
                                     key="src", target="dst", per_slice=per_slice)
        self.base_degree = adj.select(F.col("title").alias("src"), F.size("links").cast("bigint").alias("degree"))
        self.base_nodes = adj.select("title").unionByName(
            self.base_edges.edges.select(F.col("dst").alias("title"))).distinct().checkpoint()
        self.base_ranks = base_ranks.select("title", "rank")

    # Logs -------------------------------------------------------------------------------

    def _log(self, name: str) -> DataFrame | None:
        return _read(self.spark, f"{self.dir}/{name}")

    def delta_edges(self) -> DataFrame | None:
        return self._log("edges")

    def degrees(self, excluding: int | None = None) -> DataFrame:
        """Current out-degree per source; ``excluding`` leaves one batch's entries out."""
        log = self._log("degree")
        base = self.base_degree
        if log is None:
            return base
        if excluding is not None:
            log = log.where(F.col("batch_id") != excluding)
        both = base.unionByName(log.select("src", "degree"))
        return both.groupBy("src").agg(F.max("degree").alias("degree"))

    def nodes(self) -> DataFrame:
        log = self._log("nodes")
        return self.base_nodes if log is None else self.base_nodes.unionByName(log.select("title"))

    def ranks(self) -> DataFrame:
        log = self._log("ranks")
        if log is None:
            return self.base_ranks
        last = log.agg(F.max("batch_id")).first()[0]
        return log.where(F.col("batch_id") == last).select("title", "rank")

    def adjacency(self) -> DataFrame:
        """Current link sets ``title, links``: base sets merged with new edges."""
        delta = self.delta_edges()
        if delta is None:
            return self.base_adj
        added = delta.groupBy(F.col("src").alias("title")).agg(F.collect_set("dst").alias("added"))
        sources = self._log("sources")
        merged = self.base_adj.join(added, on="title", how="full")
        if sources is not None:
            merged = merged.join(sources.select("title").distinct(), on="title", how="full")
        empty = F.array().cast("array<string>")
        links = F.array_sort(F.array_union(F.coalesce("links", empty), F.coalesce("added", empty)))
        return merged.select("title", links.alias("links"))

    # One micro-batch ------------------------------------------------------------------

    def apply(self, revisions: DataFrame, batch_id: int, rounds: int) -> None:
        """Merge a batch of ``title, links`` revisions and run ``rounds`` warm rounds.

        Each log entry is written under ``batch_id=<n>`` with overwrite, so a
        replayed batch replaces its own rows and never doubles them.
        """
        with_links = revisions.where(F.col("links").isNotNull()).select("title", "links")
        pairs = with_links.select(F.col("title").alias("src"), F.explode("links").alias("dst")).distinct()
        known = self.edges_from(with_links.select(F.col("title").alias("src")).distinct())
        delta = self.delta_edges()
        if delta is not None:
            known = known.unionByName(delta.where(F.col("batch_id") != batch_id).select("src", "dst"))
        fresh = pairs.join(known, on=["src", "dst"], how="left_anti").checkpoint()
        self._write(fresh, "edges", batch_id)
        grown = fresh.groupBy("src").agg(F.count(F.lit(1)).alias("added"))
        degree = self.degrees(excluding=batch_id).join(grown, on="src", how="right").select(
            "src", (F.coalesce("degree", F.lit(0)) + F.col("added")).alias("degree"))
        self._write(degree, "degree", batch_id)
        self._write(with_links.select("title").distinct(), "sources", batch_id)
        titles = with_links.select("title").unionByName(fresh.select(F.col("dst").alias("title"))).distinct()
        self._write(titles.join(self.nodes_before(batch_id), on="title", how="left_anti"), "nodes", batch_id)
        ranks = self.ranks_before(batch_id)
        degrees = self.degrees().where(F.col("degree") > 0).checkpoint()
        for _ in range(rounds):
            ranks = self.step(ranks, degrees).checkpoint()
        self._write(ranks, "ranks", batch_id)

    def edges_from(self, sources: DataFrame) -> DataFrame:
        """``src, dst`` of the base edges that leave ``sources (src)``, read where they are laid out."""
        e = self.base_edges
        wanted = e.values_by_slice(sources, []).hint("shuffle_hash")
        return e.edges.join(wanted, on=e.join_keys, how="left_semi").select("src", "dst")

    def nodes_before(self, batch_id: int) -> DataFrame:
        log = self._log("nodes")
        if log is None:
            return self.base_nodes
        return self.base_nodes.unionByName(log.where(F.col("batch_id") != batch_id).select("title"))

    def ranks_before(self, batch_id: int) -> DataFrame:
        log = self._log("ranks")
        if log is None:
            return self.base_ranks
        earlier = log.where(F.col("batch_id") < batch_id)
        last = earlier.agg(F.max("batch_id")).first()[0]
        return self.base_ranks if last is None else earlier.where(F.col("batch_id") == last).select("title", "rank")

    def _write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.dir}/{name}/batch_id={batch_id}")

    def step(self, ranks: DataFrame, degrees: DataFrame) -> DataFrame:
        """One round over base and new edges: ``title, rank`` for every node."""
        values = ranks.join(degrees.withColumnRenamed("src", "title"), on="title").select(
            F.col("title").alias("src"), (F.col("rank") / F.col("degree")).alias("share"))
        inflow = self.base_edges.propagate(values, "share", "inflow")
        delta = self.delta_edges()
        if delta is not None:
            extra = delta.select("src", "dst").join(values, on="src").groupBy("dst").agg(
                F.sum("share").alias("inflow"))
            inflow = inflow.unionByName(extra).groupBy("dst").agg(F.sum("inflow").alias("inflow"))
        joined = self.nodes().join(inflow.withColumnRenamed("dst", "title"), on="title", how="left")
        rank = F.lit(teleport(self.damping)) + F.lit(self.damping) * F.coalesce("inflow", F.lit(0.0))
        return joined.select("title", rank.alias("rank"))
