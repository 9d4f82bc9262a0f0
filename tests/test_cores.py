"""Core numbers against plain peeling."""

import random
from collections import defaultdict

import pytest

from linkrank.operators.cores import core_numbers
from linkrank.plans import dump, graph_shape


def peeled(edges):
    """``{node: (neighbours, core)}`` by taking off the node with fewest neighbours, one after the other."""
    near = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near[a].add(b)
            near[b].add(a)
    degree, left, core, k = {n: len(s) for n, s in near.items()}, {n: set(s) for n, s in near.items()}, {}, 0
    while left:
        node = min(left, key=lambda n: len(left[n]))
        k = max(k, len(left[node]))
        core[node] = k
        for other in left.pop(node):
            left[other].discard(node)
    return {n: (degree[n], core[n]) for n in core}


@pytest.mark.parametrize("seed,per_slice", [(1, 1 << 20), (2, 10)])
def test_random_graphs(spark, seed, per_slice):
    """A dense heart, thin branches, a hub, repeats, loops and null ends; once with the hub split over tasks."""
    rng = random.Random(seed)
    edges = [(rng.randrange(25), rng.randrange(25)) for _ in range(200)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(110)]
    edges += [(7, n) for n in range(40, 80)] + [(n, n + 1) for n in range(100, 112)] + edges[:20] + [(3, 3), (200, 200), (None, 4), (5, None)]
    got = {r.node: (r.neighbours, r.core) for r in core_numbers(spark.createDataFrame(edges, "a long, b long"), per_slice).collect()}
    assert got == peeled(edges)


def test_no_edges(spark):
    assert core_numbers(spark.createDataFrame([], "a long, b long")).count() == 0


def test_link_graph(spark, odd_dir):
    pages = dump.union_adjacency(spark, odd_dir).collect()
    edges = [(p.title, link) for p in pages for link in p.links]
    want = peeled(edges)
    want |= {t: (0, 0) for t in {p.title for p in pages} | {b for _, b in edges} if t not in want}
    rows = graph_shape.link_core_numbers(spark, odd_dir).collect()
    assert len(rows) == len(want) and {r.title: (r.neighbours, r.core) for r in rows} == want


def test_a_round_takes_few_jobs(spark):
    """The cores of a path settle from its ends, so a path twice as long takes twice the rounds."""
    def jobs(length):
        spark.sparkContext.setJobGroup(f"path-{length}", "counted")
        core_numbers(spark.createDataFrame([(n, n + 1) for n in range(length)], "a long, b long"))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"path-{length}"))

    few, more = jobs(12), jobs(24)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert more - few <= 24
