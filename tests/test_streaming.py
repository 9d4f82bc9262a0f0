"""Streaming jobs: final tables against a brute-force model, and restarts."""

import os
import tempfile
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from conftest import read_rows

import brute as B
from linkrank.plans import streams
from linkrank.streaming import feed_streams as S

HOUR_MS = 3_600_000


def _ms(ts):
    from datetime import timezone

    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return int(ts.timestamp() * 1_000_000) // 1000


@pytest.fixture(scope="module")
def feed_case(data_root):
    d = str(data_root / "odd")
    rows = read_rows(f"{d}/revision_feed.parquet")
    best = {}
    for r in rows:
        key = (r["arrival_ts"], r["event_id"])
        if r["rev_id"] not in best or key < (best[r["rev_id"]]["arrival_ts"], best[r["rev_id"]]["event_id"]):
            best[r["rev_id"]] = r
    for r in best.values():
        r["epoch_ms"] = B.epoch_ms(r["ts_raw"])
    return d, best


def test_dedup(spark, feed_case):
    d, best = feed_case
    got = {r.rev_id: (r.event_id, r.epoch_ms, r.links) for r in streams.stream_revision_dedup(spark, d).collect()}
    assert got == {k: (v["event_id"], v["epoch_ms"], v["links"]) for k, v in best.items()}


def test_counts_and_windows(spark, feed_case):
    d, best = feed_case
    per = defaultdict(list)
    for r in best.values():
        per[r["article_id"]].append(r)
    got = {r.article_id: (r.revisions, r.last_arrival) for r in streams.stream_article_edit_counts(spark, d).collect()}
    assert got == {a: (len(rs), max(x["arrival_ts"] for x in rs).replace(tzinfo=None)) for a, rs in per.items()}

    ontime = [r for r in best.values() if r["epoch_ms"] is not None and _ms(r["arrival_ts"]) - r["epoch_ms"] <= 2 * HOUR_MS]
    win = defaultdict(list)
    for r in ontime:
        win[r["epoch_ms"] // HOUR_MS * HOUR_MS].append(r)
    got = {_ms(r.window_start): (r.revisions, r.articles, r.editors) for r in streams.stream_hourly_edits(spark, d).collect()}
    want = {w: (len(rs), len({x["article_id"] for x in rs}), len({x["user_name"] for x in rs if x["user_name"] is not None}))
            for w, rs in win.items()}
    assert got == want

    late = {}
    for r in best.values():
        if r["epoch_ms"] is None:
            late[r["rev_id"]] = ("bad_time", None)
        elif _ms(r["arrival_ts"]) - r["epoch_ms"] > 2 * HOUR_MS:
            late[r["rev_id"]] = ("late", _ms(r["arrival_ts"]) - r["epoch_ms"])
    got = {r.rev_id: (r.reason, r.delay_ms) for r in streams.stream_late_quarantine(spark, d).collect()}
    assert got == late

    by_editor = defaultdict(list)
    for r in ontime:
        ed = str(r["user_id"]) if r["user_id"] is not None else r["user_name"]
        if ed is not None:
            by_editor[ed].append(r["epoch_ms"])
    want = set()
    for ed, ts in by_editor.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last <= 30 * 60 * 1000:
                last, n = t, n + 1
            else:
                want.add((ed, start, last, n))
                start, last, n = t, t, 1
        want.add((ed, start, last, n))
    got = {(r.editor, _ms(r.session_start), _ms(r.session_end), r.revisions)
           for r in streams.stream_editor_sessions(spark, d).collect()}
    assert got == want


def test_links(spark, feed_case):
    d, best = feed_case
    cand = [r for r in best.values() if r["links"] is not None and r["epoch_ms"] is not None]
    latest = {}
    for r in cand:
        if r["title"] not in latest or (r["epoch_ms"], r["rev_id"]) > (latest[r["title"]]["epoch_ms"], latest[r["title"]]["rev_id"]):
            latest[r["title"]] = r
    got = {r.title: (r.rev_id, r.links) for r in streams.stream_latest_links_upsert(spark, d).collect()}
    assert got == {t: (r["rev_id"], sorted(set(r["links"]))) for t, r in latest.items()}
    per = defaultdict(list)
    for r in cand:
        per[r["article_id"]].append(r)
    want = {}
    for rs in per.values():
        rs.sort(key=lambda r: (r["epoch_ms"], r["rev_id"]))
        prev = set()
        for r in rs:
            cur = set(r["links"])
            want[r["rev_id"]] = (sorted(cur - prev), sorted(prev - cur))
            prev = cur
    got = {r.rev_id: (r.added, r.removed) for r in streams.stream_link_churn(spark, d).collect()}
    assert got == want


def test_restart_resumes_exactly_once(spark, feed_case):
    """Feed split by arrival into three files; the stream stops after the first and
    resumes when the rest arrive.  The result equals one run over everything."""
    d, best = feed_case
    table = pq.read_table(f"{d}/revision_feed.parquet").sort_by("arrival_ts")
    src = tempfile.mkdtemp(prefix="linkrank-feed-")
    base = tempfile.mkdtemp(prefix="linkrank-stream-")
    third = table.num_rows // 3
    chunks = [table.slice(0, third), table.slice(third, third), table.slice(2 * third)]
    schema = spark.read.parquet(f"{d}/revision_feed.parquet").schema
    pq.write_table(chunks[0], os.path.join(src, "part-0.parquet"))
    S.run(S.start_dedup(S.feed_stream(spark, src, schema, files_per_trigger=1), base))
    S.run(S.start_article_counts(spark, base, schema))
    for i, c in enumerate(chunks[1:], start=1):
        pq.write_table(c, os.path.join(src, f"part-{i}.parquet"))
    S.run(S.start_dedup(S.feed_stream(spark, src, schema, files_per_trigger=1), base))
    S.run(S.start_dedup(S.feed_stream(spark, src, schema, files_per_trigger=1), base))
    S.run(S.start_article_counts(spark, base, schema))
    revs = S.read_revisions(spark, base).collect()
    assert len(revs) == len(best)
    assert {r.rev_id: r.event_id for r in revs} == {k: v["event_id"] for k, v in best.items()}
    counts = S.read_upsert_log(spark, base, "article_counts", ["article_id"]).collect()
    per = defaultdict(int)
    for r in best.values():
        per[r["article_id"]] += 1
    assert {r.article_id: r.revisions for r in counts} == dict(per)


def test_stop_between_publishing_and_commit_adds_no_rows(spark, feed_case, tmp_dir):
    """The last batch runs again when its commit is missing; followers see no changed file."""
    d, best = feed_case
    schema = spark.read.parquet(f"{d}/revision_feed.parquet").schema

    def dedup():
        S.run(S.start_dedup(S.feed_stream(spark, f"{d}/revision_feed.parquet*", schema), tmp_dir))
        return {p: p.stat().st_mtime_ns for p in Path(tmp_dir, "revisions").rglob("*.parquet")}

    files = dedup()
    for name in ("0", ".0.crc"):
        Path(tmp_dir, "_checkpoints/revisions/commits", name).unlink()
    assert dedup() == files
    assert Path(tmp_dir, "_checkpoints/revisions/commits/0").exists()
    assert S.read_revisions(spark, tmp_dir).count() == len(best)


def test_new_revisions_run_without_python(spark):
    columns = "rev_id long, event_id string, arrival_ts long"
    batch = spark.createDataFrame([(5, "b", 2), (5, "a", 2), (5, "c", 3), (None, "d", 1), (None, "e", 2), (1, "f", 9), (7, "g", 1)],
                                  columns)
    known = spark.createDataFrame([(1, "x", 0), (6, "y", 0)], columns)
    new = S.new_revisions(batch, known)
    assert {tuple(r) for r in new.collect()} == {(5, "a", 2), (None, "d", 1), (7, "g", 1)}
    assert "Python" not in new._jdf.queryExecution().executedPlan().toString()
    again = S.new_revisions(batch, new.unionByName(known))
    assert again.count() == 0


def test_incremental_rank(spark, feed_case, data_root):
    """Warm-started ranks cover the union graph of dump and feed, and every
    rank keeps the floor of one minus the damping."""
    from linkrank.plans import feed

    d, _ = feed_case
    inc = {r.title: (r.rank, r.links) for r in streams.stream_incremental_rank(spark, d).collect()}
    full = {r.title: r.links for r in feed.pagerank_with_feed(spark, d).collect()}
    assert set(inc) == set(full)
    assert all(links == full[t] for t, (_, links) in inc.items())
    assert all(rank >= 0.15 - 1e-12 for rank, _ in inc.values())


def test_upsert_log_snapshots(spark, feed_case, monkeypatch):
    """With a snapshot every batch, the served table equals the one without."""
    d, best = feed_case
    table = pq.read_table(f"{d}/revision_feed.parquet").sort_by("arrival_ts")
    src = tempfile.mkdtemp(prefix="linkrank-feed-")
    base = tempfile.mkdtemp(prefix="linkrank-stream-")
    step = table.num_rows // 4 + 1
    schema = spark.read.parquet(f"{d}/revision_feed.parquet").schema
    monkeypatch.setattr(S, "SNAPSHOT_EVERY", 1)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), os.path.join(src, f"part-{i}.parquet"))
        S.run(S.start_dedup(S.feed_stream(spark, src, schema, files_per_trigger=1), base))
        S.run(S.start_latest_links(spark, base, schema))
    assert S.read_table_or_none(spark, f"{base}/latest_links_snapshots") is not None
    got = {r.title: r.rev_id for r in S.read_latest_links(spark, base).collect()}
    cand = [r for r in best.values() if r["links"] is not None and r["epoch_ms"] is not None]
    latest = {}
    for r in cand:
        if r["title"] not in latest or (r["epoch_ms"], r["rev_id"]) > latest[r["title"]]:
            latest[r["title"]] = (r["epoch_ms"], r["rev_id"])
    assert got == {t: v[1] for t, v in latest.items()}
