"""Plan checks: rank rounds shuffle neither edges nor nodes, run no Python, make
no cartesian products, and keep the same plan size whatever the round."""

from helpers import dump_folder
from pyspark.sql import functions as F

from linkrank.operators.graphs import hop_distances
from linkrank.operators.incremental import GrowingRankGraph
from linkrank.operators.rank import RoundStore, build_rank_graph, initial_ranks, rank_step
from linkrank.plans import approx, dump, graph_reports
from test_ranking_fixtures import SMALL_DUMP


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_round_plan(spark, tmp_dir):
    folder = dump_folder(SMALL_DUMP)
    graph = build_rank_graph(dump.union_adjacency(spark, folder))
    store = RoundStore(spark, tmp_dir)
    store.write(0, initial_ranks(graph))
    store.write(1, rank_step(graph, store.read(0)))
    store.write(2, rank_step(graph, store.read(1)))
    store.write(3, rank_step(graph, store.read(2)))
    # Plan as at scale, where no side of the round is small enough to broadcast.
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        first = _plan(rank_step(graph, store.read(1)))
        later = _plan(rank_step(graph, store.read(3)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in (first, later):
        assert plan.count("Exchange hashpartitioning") == 2, plan
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "EvalPython" not in plan
    # The edge scan feeds the join directly: no exchange between them.
    lines = first.splitlines()
    edge_scan = [i for i, line in enumerate(lines) if "Scan ExistingRDD" in line and "weight" in line]
    assert edge_scan
    above = lines[edge_scan[0] - 1]
    assert "Exchange" not in above and "Sort" not in above
    assert len(first.splitlines()) == len(later.splitlines())


def test_title_reports_read_the_dump_once(spark):
    folder = dump_folder(SMALL_DUMP)
    for job in (graph_reports.red_links, graph_reports.dangling_pages, approx.approx_distinct_titles):
        assert _plan(job(spark, folder)).count("FileScan parquet") == 1, job.__name__


def test_new_links_are_looked_up_where_the_edges_lie(spark, tmp_dir):
    """Only the batch's sources move; the laid-out edges are not shuffled."""
    adj = dump.union_adjacency(spark, dump_folder(SMALL_DUMP))
    ranks = adj.select("title", F.lit(1.0).alias("rank"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for per_slice in (1, 1000):
            graph = GrowingRankGraph(spark, adj, ranks, tmp_dir, per_slice=per_slice)
            lines = _plan(graph.edges_from(adj.select(F.col("title").alias("src")).checkpoint())).splitlines()
            scan = next(i for i, line in enumerate(lines) if "Scan ExistingRDD" in line and "weight" in line)
            assert not any("Exchange" in line for line in lines[:scan]), lines
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_hops_of_a_page_whose_links_are_split(spark):
    pairs = [("hub", f"p{i}") for i in range(10)] + [(f"p{i}", "end") for i in range(10)] + [("end", "hub"), ("far", "hub")]
    edges = spark.createDataFrame(pairs, "src string, dst string")
    want = {"hub": 0, "end": 2} | {f"p{i}": 1 for i in range(10)}
    for per_slice in (3, 1000):
        assert {r.title: r.hops for r in hop_distances(edges, "hub", per_slice=per_slice).collect()} == want
    assert {r.title for r in hop_distances(edges, "hub", max_hops=1).collect()} == set(want) - {"end"}
