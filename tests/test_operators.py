"""Operators on small made-up inputs: salting, ordered lag, times, tokens, text sources."""

import os
import random

import pytest
from helpers import close

import brute as B
from linkrank.functions.times import epoch_ms_from_timestamp, iso_utc_from_epoch_ms, parse_iso8601_ms
from linkrank.operators import graphs as G
from linkrank.operators.ordered import lag_in_time_order
from linkrank.operators.rank import RoundStore, attach_links, build_rank_graph, run_rounds
from linkrank.operators.words import word_count, word_count_single_space
from linkrank.sources.text import scan_records
from pyspark.sql import functions as F


def _random_graph(seed=7, pages=30):
    rnd = random.Random(seed)
    titles = [f"P{i}" for i in range(pages)]
    adj = {}
    for t in titles[: pages - 5]:
        adj[t] = sorted(set(rnd.sample(titles, rnd.randint(0, 8))))
    adj["P0"] = sorted(set(titles))  # one page links to everything, itself included
    return adj


@pytest.mark.parametrize("per_slice", [2, 1 << 20])
def test_rank_rounds_with_and_without_salting(spark, tmp_dir, per_slice):
    adj = _random_graph()
    df = spark.createDataFrame(list(adj.items()), "title string, links array<string>")
    graph = build_rank_graph(df, per_slice=per_slice)
    assert (graph.edges.hot_rows > 0) == (per_slice == 2)
    final = run_rounds(graph, 4, RoundStore(spark, tmp_dir))
    got = {r.title: r.rank for r in attach_links(final, graph.adjacency).collect()}
    want = B.rank_rounds(adj, 4)[4]
    assert set(got) == set(want)
    assert all(close(got[t], v, 1e-12) for t, v in want.items())


def test_hits_with_salting(spark):
    adj = _random_graph(3)
    edges = spark.createDataFrame([(a, b) for a, ls in adj.items() for b in ls if a != b], "src string, dst string")
    small = {r.title: (r.hub, r.authority) for r in G.hits(edges, 5, per_slice=2).collect()}
    large = {r.title: (r.hub, r.authority) for r in G.hits(edges, 5).collect()}
    assert set(small) == set(large)
    assert all(close(small[t][0], large[t][0]) and close(small[t][1], large[t][1]) for t in large)


def test_lag_across_buckets(spark):
    rnd = random.Random(11)
    rows = []
    for key in range(4):
        n = 200 if key == 0 else rnd.randint(1, 20)  # key 0 is the hot one
        for i in range(n):
            rows.append((key, rnd.randint(0, 50) * 1_800_000, rnd.randint(0, 5), i))
    df = spark.createDataFrame(rows, "k int, t long, tie int, v int")
    got = {(r.k, r.t, r.tie, r.v): r.prev for r in
           lag_in_time_order(df, "k", "t", "tie", F.col("v"), "prev").collect()}
    for key in range(4):
        mine = sorted([r for r in rows if r[0] == key], key=lambda r: (r[1], r[2], r[3]))
        for i, r in enumerate(mine):
            prev = got[r]
            if i == 0:
                assert prev is None
            elif (mine[i - 1][1], mine[i - 1][2]) != (r[1], r[2]):
                assert prev == mine[i - 1][3]


def test_timestamps(spark):
    cases = {
        "2008-03-01T12:00:00Z": 1204372800000,
        "2008-03-01T13:00:00+01:00": 1204372800000,
        "2008-03-01T06:30:00-05:30": 1204372800000,
        "1969-12-31T23:59:59Z": -1000,
        "2008-03-01T12:00:00": None,
        "2008-03-01T12:00:00.123Z": None,
        "2008-03-01T13:00:00+0100": None,
        "2008-02-30T00:00:00Z": None,
        "2008-03-01T12:00:00Zjunk": None,
        "2008-03-01T12:00:00Z\n": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    got = {r.ts: r.ms for r in df.select("ts", parse_iso8601_ms("ts").alias("ms")).collect()}
    assert got == cases
    ms = spark.createDataFrame([(1204372800999,), (0,), (-1,), (None,)], "ms long")
    got = [r.iso for r in ms.select(iso_utc_from_epoch_ms("ms").alias("iso")).collect()]
    assert got == ["2008-03-01T12:00:00Z", "1970-01-01T00:00:00Z", "1969-12-31T23:59:59Z", None]


def test_iso_text_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.sql("SELECT TIMESTAMP '2008-03-01 21:00:00.999' AS ts")
        row = df.select(epoch_ms_from_timestamp("ts").alias("ms")).select("ms", iso_utc_from_epoch_ms("ms").alias("iso")).first()
        assert row.iso == "2008-03-01T12:00:00Z" and row.ms == 1204372800999
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_token_rules(spark):
    lines = ["a b  a", " a\tb ", "", "   ", "A a,", "x\x0by"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert {r.word: r.n for r in word_count(df).collect()} == dict(B.word_counts(lines))
    assert {r.word: r.n for r in word_count_single_space(df).collect()} == dict(B.word_counts_single_space(lines))
    assert {r.word: r.n for r in word_count_single_space(df).collect()}[""] == 3


def test_scan_records(spark, tmp_dir):
    lf = "REVISION 1 1 A t u 1\nMAIN B\n\nREVISION 2 2 B t u 1\nMAIN A\n"
    crlf = lf.replace("\n", "\r\n")
    os.makedirs(f"{tmp_dir}/lf")
    os.makedirs(f"{tmp_dir}/crlf")
    with open(f"{tmp_dir}/lf/part-0.txt", "w", newline="") as f:
        f.write(lf)
    with open(f"{tmp_dir}/crlf/part-0.txt", "w", newline="") as f:
        f.write(crlf)
    recs = scan_records(spark, f"{tmp_dir}/lf").orderBy("record_id").collect()
    assert [r.value.split("\n")[0] for r in recs] == ["REVISION 1 1 A t u 1", "REVISION 2 2 B t u 1"]
    recs = scan_records(spark, f"{tmp_dir}/crlf").orderBy("record_id").collect()
    assert len(recs) == 2 and all(r.file_name.endswith("part-0.txt") for r in recs)


def test_sessions_across_buckets(spark):
    from linkrank.operators.ordered import sessions_in_time_order

    rnd = random.Random(5)
    rows = []
    for key in ["hot", "a", "b"]:
        t = 0
        for _ in range(300 if key == "hot" else 20):
            t += rnd.choice([60_000, 600_000, 1_800_000, 1_800_001, 7_200_000])
            rows.append((key, t))
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.start_ms, r.end_ms, r.rows) for r in sessions_in_time_order(df, "k", "t", 1_800_000).collect()}
    want = set()
    for key in ["hot", "a", "b"]:
        ts = sorted(t for k, t in rows if k == key)
        start = last = ts[0]
        n = 1
        for t in ts[1:]:
            if t - last <= 1_800_000:
                last, n = t, n + 1
            else:
                want.add((key, start, last, n))
                start = last = t
                n = 1
        want.add((key, start, last, n))
    assert got == want


def test_growing_graph_matches_rounds_on_union(spark, tmp_dir):
    from linkrank.operators.incremental import GrowingRankGraph

    base = {"A": ["B", "C"], "B": ["C"], "C": ["A"], "D": []}
    start = {"A": 1.0, "B": 0.5, "C": 2.0, "D": 1.0}
    adj_df = spark.createDataFrame(list(base.items()), "title string, links array<string>")
    ranks_df = spark.createDataFrame(list(start.items()), "title string, rank double")
    g = GrowingRankGraph(spark, adj_df, ranks_df, tmp_dir, per_slice=1)
    batch1 = spark.createDataFrame([("A", ["D", "B"]), ("E", ["A", "E"]), ("F", None)], "title string, links array<string>")
    g.apply(batch1, 0, rounds=2)
    union1 = {"A": ["B", "C", "D"], "B": ["C"], "C": ["A"], "D": [], "E": ["A", "E"]}
    want = B.rank_rounds(union1, 2, start=start)[2]
    got = {r.title: r.rank for r in g.ranks().collect()}
    assert set(got) == set(want) and all(close(got[t], v, 1e-12) for t, v in want.items())
    batch2 = spark.createDataFrame([("A", ["X"]), ("D", ["A"])], "title string, links array<string>")
    g.apply(batch2, 1, rounds=3)
    union2 = dict(union1, A=["B", "C", "D", "X"], D=["A"])
    want = B.rank_rounds(union2, 3, start=got)[3]
    got = {r.title: r.rank for r in g.ranks().collect()}
    assert set(got) == set(want) and all(close(got[t], v, 1e-12) for t, v in want.items())
    assert {r.title: r.links for r in g.adjacency().collect()} == union2
    # A replayed batch replaces its own log entries.
    g.apply(batch2, 1, rounds=3)
    again = {r.title: r.rank for r in g.ranks().collect()}
    assert all(close(again[t], v, 1e-12) for t, v in got.items())
