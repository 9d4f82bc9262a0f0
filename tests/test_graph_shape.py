"""Strong groups, regions and node numbers against plain versions on small graphs."""

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators.numbering import number_titles
from linkrank.operators.regions import strong_groups
from linkrank.plans import graph_shape


def reach(edges, start):
    found, todo = {start}, [start]
    while todo:
        for b in edges.get(todo.pop(), ()):
            if b not in found:
                found.add(b)
                todo.append(b)
    return found


def plain_groups(pairs):
    """Every node with the smallest one that it reaches and that reaches it."""
    edges = {}
    for a, b in pairs:
        edges.setdefault(a, set()).add(b)
    to = {n: reach(edges, n) for n in {x for pair in pairs for x in pair}}
    return {n: min(m for m in to[n] if n in to[m]) for n in to}


def smallest(groups):
    members = {}
    for node, group in groups:
        members.setdefault(group, set()).add(node)
    return {n: min(ms) for ms in members.values() for n in ms}


GRAPHS = {
    "sparse": [(a, b) for pick in [random.Random(1)] for a, b in ((pick.randrange(60), pick.randrange(60)) for _ in range(80))],
    "dense": [(a, b) for pick in [random.Random(2)] for a, b in ((pick.randrange(40), pick.randrange(40)) for _ in range(110))],
    "long cycle and path": [(i, (i + 1) % 400) for i in range(400)] + [(i, i + 1) for i in range(500, 700)] + [(3, 500), (900, 901), (901, 900)],
    "none": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_groups_equal_mutual_reach(spark, name):
    pairs = GRAPHS[name]
    edges = spark.createDataFrame([*pairs, (None, 1), (7, 7)], "a long, b long")
    found = smallest([(r["node"], r["group"]) for r in strong_groups(edges, per_slice=20).collect()])
    want = plain_groups([*pairs, (7, 7)])
    assert {n: found.get(n, n) for n in want} == want


def test_regions_around_the_core(spark):
    links = {"a": ["b"], "b": ["c", "out"], "c": ["a"], "in": ["a", "tendril"], "out": ["far", "out"], "x": ["y"], "y": ["x"], "Ä": []}
    rows = graph_shape.link_regions(spark.createDataFrame(list(links.items()), "title string, links array<string>")).collect()
    found = {r["title"]: (r["component"], r["size"], r["region"]) for r in rows}
    assert len(rows) == len(found) and found == {
        "a": ("a", 3, "core"), "b": ("a", 3, "core"), "c": ("a", 3, "core"), "in": ("in", 1, "in"), "tendril": ("tendril", 1, "other"),
        "out": ("out", 1, "out"), "far": ("far", 1, "out"), "x": ("x", 2, "other"), "y": ("x", 2, "other"), "Ä": ("Ä", 1, "other")}
    assert graph_shape.link_regions(spark.createDataFrame([], "title string, links array<string>")).isEmpty()


def test_numbers_follow_code_points_whatever_the_order(spark):
    titles = [*(f"page {i}" for i in range(300)), "Ä", "A", "é", "𐀀", "￮", "a", "a", None]
    want = sorted({t for t in titles if t is not None})
    for seed in range(2):
        random.Random(seed).shuffle(titles)
        rows = number_titles(spark.createDataFrame([(t,) for t in titles], "title string").repartition(seed + 3)).collect()
        assert [r["title"] for r in sorted(rows)] == want and sorted(r["node_id"] for r in rows) == list(range(len(want)))


def test_numbered_graph_is_saved_as_text(spark, small_dir, tmp_dir):
    rows = graph_shape.numbered_link_graph(spark, small_dir, f"{tmp_dir}/graph").collect()
    nodes = dict(r["value"].split("\t", 1) for r in spark.read.text(f"{tmp_dir}/graph/nodes", lineSep="\n").collect())
    assert nodes == {str(r["node_id"]): r["title"] for r in rows}
    edges = spark.read.text(f"{tmp_dir}/graph/edges").select(F.split("value", " ").alias("e")).collect()
    assert sorted(tuple(map(int, r["e"])) for r in edges) == sorted((r["node_id"], t) for r in rows for t in r["targets"])
