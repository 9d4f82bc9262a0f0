"""Properties of the ranking: resume equals running on, rank floor, rank-sum law,
cycles, and independence from record order, repeats and partitioning."""

import random

from helpers import SNAPSHOT_SCHEMA, close, dump_folder, tables_folder
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkrank.plans import ranking


def _dump(adj):
    return [f"REVISION {i} {100 + i} {t} 2008-01-01T00:00:00Z u 1\nMAIN {' '.join(ls)}".rstrip()
            for i, (t, ls) in enumerate(sorted(adj.items()))]


def test_resume_from_saved_text_equals_running_on(spark, tmp_dir):
    rnd = random.Random(3)
    titles = [f"T{i}" for i in range(25)]
    adj = {t: rnd.sample(titles, rnd.randint(0, 6)) for t in titles[:20]}
    folder = dump_folder(_dump(adj))
    straight = {r.title: r.rank for r in ranking.pagerank_rounds(spark, folder, rounds=5).collect()}
    ranking.pagerank_rounds(spark, folder, rounds=2, out_dir=tmp_dir)
    lines = spark.read.text(f"{tmp_dir}/iter02").collect()
    snap = tables_folder(rank_snapshot=(SNAPSHOT_SCHEMA, [(i, "iter02/part-0", r.value) for i, r in enumerate(lines)]))
    resumed = {r.title: r.rank for r in ranking.pagerank_resume(spark, snap, rounds=3).collect()}
    assert set(resumed) == set(straight)
    assert all(close(resumed[t], v, 1e-12) for t, v in straight.items())


def test_cycle_stays_at_one(spark):
    folder = dump_folder(_dump({"A": ["B"], "B": ["C"], "C": ["A"]}))
    rows = ranking.pagerank_rounds(spark, folder, rounds=7).collect()
    assert all(close(r.rank, 1.0, 1e-12) for r in rows)


graphs = st.dictionaries(
    st.sampled_from([f"P{i}" for i in range(8)]),
    st.lists(st.sampled_from([f"P{i}" for i in range(10)]), max_size=5),
    min_size=1,
    max_size=8,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(adj=graphs, seed=st.integers(0, 1000))
def test_laws_on_random_graphs(spark, adj, seed):
    records = _dump(adj)
    hist = ranking.pagerank_history(spark, dump_folder(records), rounds=3).collect()
    by = {}
    for r in hist:
        by.setdefault(r.iteration, {})[r.title] = (r.rank, r.links)
    for k in range(3):
        nxt = by[k + 1]
        assert all(v[0] >= 0.15 - 1e-12 for v in nxt.values())
        sending = sum(v[0] for v in by[k].values() if v[1])
        assert close(sum(v[0] for v in nxt.values()), 0.15 * len(nxt) + 0.85 * sending, 1e-9)
    # Shuffled and repeated records give the same ranks.
    rnd = random.Random(seed)
    shuffled = records + rnd.sample(records, len(records) // 2)
    rnd.shuffle(shuffled)
    other = ranking.pagerank_rounds(spark, dump_folder(shuffled), rounds=3).collect()
    assert {r.title for r in other} == set(by[3])
    assert all(close(r.rank, by[3][r.title][0], 1e-12) for r in other)
