"""Rounds that run several to a job: same ranks and scores when nodes are split, and few jobs."""

import uuid

import pytest

from linkrank.operators import graphs, rank
from linkrank.plans import graph_reports

LINKS = [("a", ["a", "b", "c", "d"]), ("b", ["a"]), ("c", ["a", "b", "e"]), ("d", []), ("f", ["c", "a", "b"])]


@pytest.fixture()
def adj(spark):
    return spark.createDataFrame(LINKS, "title string, links array<string>")


def jobs_of(spark, work):
    """Result of ``work`` and how many Spark jobs it took."""
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "counted")
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def plain_ranks(tolerance, most):
    nodes = {t for t, _ in LINKS} | {x for _, links in LINKS for x in links}
    now, k = {t: 1.0 for t, _ in LINKS}, 0
    while k < most:
        k += 1
        after = {n: 0.15 + 0.85 * sum(now[t] / len(links) for t, links in LINKS if n in links) for n in nodes}
        done = after.keys() == now.keys() and all(abs(after[n] - now[n]) < tolerance for n in nodes)
        now = after
        if done:
            break
    return now, k


@pytest.mark.parametrize("tolerance,most,per_slice", [(1e-6, 100, 100), (1e-6, 100, 2), (1e-2, 100, 100), (0.0, 13, 2), (1e-6, 0, 100)])
def test_converged_ranks(spark, adj, tolerance, most, per_slice):
    (ranks, rounds), jobs = jobs_of(spark, lambda: rank.converged_ranks(adj, tolerance, most, per_slice=per_slice))
    want, k = plain_ranks(tolerance, most)
    assert rounds == k
    assert {r.title: r.rank for r in ranks.collect()} == pytest.approx(want)
    assert jobs < 40 + k // 2 or per_slice == 2


def test_topics_travel_together(spark, adj, monkeypatch):
    jump = spark.createDataFrame([("x", "a", 1.0), ("y", "b", 0.5), ("y", "f", 0.5), ("z", "d", 0.25), ("z", "nowhere", 0.75)], "topic string, title string, p double")

    def ranks(rounds, per_slice=100):
        return {(r.topic, r.title): r.rank for r in rank.topic_ranks(adj, jump, rounds, per_slice=per_slice).collect()}

    want, few = jobs_of(spark, lambda: ranks(10))
    _, more = jobs_of(spark, lambda: ranks(20))
    assert more - few < 5
    assert want["z", "d"] == pytest.approx(0.15 * 0.25) and ("x", "f") not in want
    monkeypatch.setattr(rank, "TOPICS_AT_ONCE", 2)
    assert ranks(10, per_slice=2) == pytest.approx(want)


def test_scores_take_few_jobs(spark):
    edges = spark.createDataFrame([(t, x) for t, links in LINKS for x in links if x != t], "src string, dst string").checkpoint()
    _, few = jobs_of(spark, lambda: graphs.hits(edges, 10))
    _, more = jobs_of(spark, lambda: graphs.hits(edges, 20))
    assert more - few < 15


def test_triangles_are_found_by_number(spark, small_dir, monkeypatch):
    """Lists of neighbours travel as numbers, which take a fraction of the room of titles."""
    seen, found = [], graphs.triangles_per_node
    monkeypatch.setattr(graphs, "triangles_per_node", lambda edges: seen.append(edges.dtypes) or found(edges))
    assert graph_reports.link_triangles(spark, small_dir).columns == ["title", "triangles"]
    assert seen == [[("src", "bigint"), ("dst", "bigint")]]
