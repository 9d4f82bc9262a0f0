"""Pages reached within two links, counted in tiles."""

import random
from collections import defaultdict

import pytest

from helpers import dump_folder
from linkrank.operators.reach import reach_within_two
from linkrank.plans import graph_reports


@pytest.mark.parametrize("seed,links_per_tile", [(1, 1 << 23), (2, 40)])
def test_random_graphs(spark, seed, links_per_tile):
    """A hub that links to most nodes and is linked from many, and nodes without links of their own."""
    rng = random.Random(seed)
    edges = {(rng.randrange(120), rng.randrange(160)) for _ in range(300)} | {(5, n) for n in range(20, 150)} | {(n, 5) for n in range(60)}
    edges = {(a, b) for a, b in edges if a != b}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    want = {a: (len(near), len((near | {c for b in near for c in out.get(b, ())}) - {a})) for a, near in list(out.items())}
    got = reach_within_two(spark.createDataFrame(sorted(edges), "a long, b long"), 160, links_per_tile).collect()
    assert {r.node: (r.reach1, r.reach2) for r in got} == want


def test_a_hub_makes_no_row_for_each_pair(spark):
    """200 pages link to a hub that links to 200 others: 40,000 pairs, but only some rows for each link are shuffled."""
    pages = [f"REVISION {i} {i} p{i} 2006-05-17T07:47:46Z u 1\nMAIN hub" for i in range(200)]
    hub = "REVISION 900 900 hub 2006-05-17T07:47:46Z u 1\nMAIN " + " ".join(f"q{i}" for i in range(200))
    found = graph_reports.two_hop_reach(spark, dump_folder([*pages, hub]))
    assert {(r.title, r.reach1, r.reach2) for r in found.collect()} == {("hub", 200, 200)} | {(f"p{i}", 1, 201) for i in range(200)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan
