"""Each job against the brute-force model, on the small and the odd tables."""

from collections import Counter, defaultdict

import pytest
from conftest import read_rows
from helpers import close

import brute as B
from linkrank.plans import activity, counts, dump, exports, feed, graph_reports, quality, ranking

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request, data_root):
    d = str(data_root / request.param)
    records = read_rows(f"{d}/revision_dump.parquet")
    revs = B.revisions(records)
    return d, records, revs


def test_revisions_parsed(spark, case):
    d, _, revs = case
    got = Counter((r.record_id, r.article_id, r.rev_id, r.title, r.ts_raw, tuple(r.links) if r.links is not None else None)
                  for r in dump.revisions_parsed(spark, d).collect())
    want = Counter((r["record_id"], r["article_id"], r["rev_id"], r["title"], r["ts_raw"],
                    tuple(r["links"]) if r["links"] is not None else None) for r in revs)
    assert got == want


def test_link_tables(spark, case):
    d, _, revs = case
    occ = B.occurrences(revs)
    assert Counter(tuple(r) for r in dump.link_occurrences(spark, d).collect()) == Counter(occ)
    no_self = [(s, t) for s, t in occ if t is None or t != s]
    assert Counter(tuple(r) for r in dump.edges_without_self_links(spark, d).collect()) == Counter(no_self)
    adj = B.adjacency(occ)
    assert {r.title: r.links for r in dump.adjacency_all_links(spark, d).collect()} == adj
    lists = B.adjacency(no_self)
    assert {r.title: r.links for r in exports.link_lists(spark, d).collect()} == lists
    lines = {r.value for r in exports.link_list_lines(spark, d).collect()}
    assert lines == {t + "\t" + "".join(x + "," for x in ls) for t, ls in lists.items()}


def _check_ranks(got_rows, want):
    got = {r.title: r.rank for r in got_rows}
    assert set(got) == set(want)
    for t, v in want.items():
        assert close(got[t], v, 1e-9), (t, got[t], v)


def test_pagerank_rounds(spark, case):
    d, _, revs = case
    adj = B.adjacency(B.occurrences(revs))
    hist = B.rank_rounds(adj, 5)
    rows = ranking.pagerank_rounds(spark, d).collect()
    _check_ranks(rows, hist[5])
    assert all(r.links == adj.get(r.title, []) for r in rows)
    # the text round trip reads back the same state
    back = exports.rank_state_lines(spark, d).collect()
    _check_ranks(back, hist[5])
    summary = {r.iteration: r for r in ranking.pagerank_round_summary(spark, d).collect()}
    for k in range(6):
        assert summary[k].nodes == len(hist[k])
        assert close(summary[k].rank_sum, sum(hist[k].values()), 1e-9)
        if k:
            keys = set(hist[k]) | set(hist[k - 1])
            diffs = [abs(hist[k].get(t, 0.0) - hist[k - 1].get(t, 0.0)) for t in keys]
            assert close(summary[k].l1_change, sum(diffs), 1e-9)
            assert close(summary[k].max_change, max(diffs), 1e-9)
        else:
            assert summary[k].l1_change is None


def test_pagerank_variants(spark, case):
    d, _, revs = case
    adj = B.adjacency(B.occurrences(revs))
    _check_ranks(ranking.pagerank_damping(spark, d).collect(), B.rank_rounds(adj, 5, 0.9)[5])
    no_self = {t: [x for x in ls if x != t] for t, ls in adj.items()}
    _check_ranks(ranking.pagerank_no_self_links(spark, d).collect(), B.rank_rounds(no_self, 5)[5])
    cutoff = B.epoch_ms("2007-01-01T00:00:00Z")
    early = [r for r in revs if B.epoch_ms(r["ts_raw"]) is not None and B.epoch_ms(r["ts_raw"]) < cutoff]
    _check_ranks(ranking.pagerank_as_of(spark, d).collect(), B.rank_rounds(B.adjacency(B.occurrences(early)), 5)[5])
    latest = {}
    for r in revs:
        ms = B.epoch_ms(r["ts_raw"])
        if r["links"] is None or ms is None:
            continue
        key = (ms, int(r["rev_id"]))
        if r["title"] not in latest or key > latest[r["title"]][0]:
            latest[r["title"]] = (key, r["links"])
    adj_latest = {t: sorted(set(v[1])) for t, v in latest.items()}
    _check_ranks(ranking.pagerank_latest_links(spark, d).collect(), B.rank_rounds(adj_latest, 5)[5])


def test_pagerank_converged(spark, case):
    d, _, revs = case
    adj = B.adjacency(B.occurrences(revs))
    hist = B.rank_rounds(adj, 100)
    k = next(k for k in range(1, 101) if k == 100 or (
        set(hist[k]) == set(hist[k - 1]) and all(abs(hist[k][t] - hist[k - 1][t]) < 1e-6 for t in hist[k])))
    rows = ranking.pagerank_converged(spark, d).collect()
    assert {r.rounds for r in rows} == {k}
    _check_ranks(rows, hist[k])


def test_counts(spark, case):
    d, records, revs = case
    values = [r["value"] for r in records]
    assert {r.word: r.n for r in counts.word_counts(spark, d).collect()} == B.word_counts(values)
    assert {r.word: r.n for r in counts.word_counts_single_space(spark, d).collect()} == B.word_counts_single_space(values)
    heads = Counter()
    for v in values:
        for line in B.lines_any(v):
            tok = line.split(" ")
            if tok[0] == "REVISION" and len(tok) >= 2:
                heads[tok[1]] += 1
    assert {r.article_id: r.n for r in counts.revision_counts(spark, d).collect()} == heads
    assert {r.value for r in counts.count_tsv_lines(spark, d).collect()} == {f"{k}\t{n}" for k, n in heads.items()}
    tuples = {f"({w},{n})" for w, n in B.word_counts_single_space(values).items()}
    assert {r.value for r in counts.count_tuple_lines(spark, d).collect()} == tuples


def test_sorted_shards(spark, case):
    d, records, _ = case
    rows = counts.sorted_shard_layout(spark, d).collect()
    wc = B.word_counts([r["value"] for r in records])
    assert {r.word: r.n for r in rows} == wc
    shards = defaultdict(list)
    for r in rows:
        assert 0 <= r.shard < 24
        shards[r.shard].append((r.position, r.word))
    for items in shards.values():
        items.sort()
        assert [p for p, _ in items] == list(range(len(items)))
        words = [w for _, w in items]
        assert words == sorted(words)


def test_times(spark, case):
    d, _, revs = case
    rows = dump.revision_times_utc(spark, d).collect()
    want = Counter((r["record_id"], r["rev_id"], r["ts_raw"], B.epoch_ms(r["ts_raw"]), B.iso_utc(B.epoch_ms(r["ts_raw"])))
                   for r in revs)
    assert Counter(tuple(r) for r in rows) == want


def test_feed_times(spark, data_root):
    d = str(data_root / "odd")
    feed_rows = read_rows(f"{d}/revision_feed.parquet")
    got = Counter(tuple(r) for r in feed.timestamp_epoch_ms(spark, d).collect())
    assert got == Counter((r["event_id"], r["ts_raw"], B.epoch_ms(r["ts_raw"])) for r in feed_rows)
    iso = {r.event_id: (r.epoch_ms, r.iso_utc) for r in feed.timestamp_iso_utc(spark, d).collect()}
    for r in feed_rows:
        ms = int(r["arrival_ts"].timestamp() * 1_000_000) // 1000
        assert iso[r["event_id"]] == (ms, B.iso_utc(ms))


def test_graph_reports(spark, case):
    d, _, revs = case
    occ = B.occurrences(revs)
    adj = B.adjacency(occ)
    known = {r["title"] for r in revs}
    pairs = defaultdict(set)
    occ_n = Counter()
    for s, t in occ:
        if t is not None and t != s:
            pairs[t].add(s)
            occ_n[t] += 1
    got = {r.title: (r.linking_pages, r.occurrences) for r in graph_reports.in_degree(spark, d).collect()}
    assert got == {t: (len(v), occ_n[t]) for t, v in pairs.items()}
    hist = Counter(len(v) for v in adj.values())
    assert {r.out_degree: r.pages for r in graph_reports.out_degree_histogram(spark, d).collect()} == hist
    red = defaultdict(set)
    for s, t in occ:
        if t is not None and t not in known:
            red[t].add(s)
    assert {r.title: r.linking_pages for r in graph_reports.red_links(spark, d).collect()} == {k: len(v) for k, v in red.items()}
    recip = {(a, b) for a, ls in adj.items() for b in ls if a < b and a in adj.get(b, [])}
    assert {(r.page_a, r.page_b) for r in graph_reports.reciprocal_links(spark, d).collect()} == recip
    dang = {t: sum(1 for r in revs if r["title"] == t and r["links"] is not None) for t, ls in adj.items() if not ls}
    assert {r.title: r.revisions for r in graph_reports.dangling_pages(spark, d).collect()} == dang
    # two-hop reach
    out = {t: {x for x in ls if x != t} for t, ls in adj.items()}
    want = {}
    for t in adj:
        r1 = out[t]
        r2 = set(r1)
        for m in r1:
            r2 |= out.get(m, set())
        r2.discard(t)
        want[t] = (len(r1), len(r2))
    assert {r.title: (r.reach1, r.reach2) for r in graph_reports.two_hop_reach(spark, d).collect()} == want


def test_graph_algorithms(spark, case):
    d, _, revs = case
    adj = B.adjacency(B.occurrences(revs))
    und = defaultdict(set)
    for a, ls in adj.items():
        for b in ls:
            if a != b:
                und[a].add(b)
                und[b].add(a)
    tri = {v: sum(1 for x in nb for y in nb if x < y and y in und[x]) for v, nb in und.items()}
    assert {r.title: r.triangles for r in graph_reports.link_triangles(spark, d).collect()} == tri
    nodes = set(adj) | {x for ls in adj.values() for x in ls}
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        stack, seen = [n], {n}
        while stack:
            u = stack.pop()
            for v in und.get(u, ()):
                if v not in seen:
                    seen.add(v)
                    stack.append(v)
        for u in seen:
            comp[u] = (min(seen), len(seen))
    assert {r.title: (r.component, r.size) for r in graph_reports.connected_components(spark, d).collect()} == comp
    start = "Sandbox_Commons"
    dist = {start: 0}
    frontier = [start]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj.get(u, []):
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    assert {r.title: r.hops for r in graph_reports.link_distance_from_seed(spark, d).collect()} == dist


def test_activity(spark, case):
    d, _, revs = case
    uniq = B.unique_revisions(revs)
    for r in uniq:
        r["ms"] = B.epoch_ms(r["ts_raw"])
    monthly = defaultdict(lambda: [0, set()])
    for r in uniq:
        if r["ms"] is not None:
            m = B.iso_utc(r["ms"])[:7]
            monthly[(r["article_id"], m)][0] += 1
            monthly[(r["article_id"], m)][1].add(r["title"])
    got = {(r.article_id, r.month): (r.revisions, r.titles) for r in activity.monthly_revisions(spark, d).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in monthly.items()}
    eds = defaultdict(list)
    for r in uniq:
        if r["editor"] is not None:
            eds[r["editor"]].append(r)
    want = {}
    for e, rs in eds.items():
        ms = [r["ms"] for r in rs if r["ms"] is not None]
        want[e] = (e.startswith("ip:"), len(rs), len({r["article_id"] for r in rs}), min(ms) if ms else None,
                   max(ms) if ms else None)
    got = {r.editor: (r.anonymous, r.revisions, r.articles, r.first_ms, r.last_ms)
           for r in activity.editor_revision_counts(spark, d).collect()}
    assert got == want
    cats = defaultdict(lambda: [set(), 0])
    for r in uniq:
        for c in set(B.tag_tokens(r["lines"], "CATEGORY") or []):
            cats[c][0].add(r["title"])
            cats[c][1] += 1
    got = {r.category: (r.pages, r.revisions) for r in activity.category_page_counts(spark, d).collect()}
    assert got == {c: (len(v[0]), v[1]) for c, v in cats.items()}
    words = defaultdict(lambda: [0, set()])
    for r in uniq:
        for line in r["lines"]:
            if B.tag(line) == "COMMENT":
                for tok in B.word_counts([line[8:]]).elements():
                    f = B.fold(tok)
                    words[f][0] += 1
                    words[f][1].add(r["rev_id"])
    got = {r.word: (r.n, r.revisions) for r in activity.comment_word_counts(spark, d).collect()}
    assert got == {w: (v[0], len(v[1])) for w, v in words.items()}


def test_quality(spark, case):
    d, records, revs = case
    stats = quality.graph_statistics(spark, d).first()
    occ = B.occurrences(revs)
    links = [(s, t) for s, t in occ if t is not None]
    adj = B.adjacency(occ)
    assert stats.revisions == len(revs)
    assert stats.link_occurrences == len(links)
    assert stats.distinct_edges == len(set(links))
    assert stats.self_links == len({(s, t) for s, t in links if s == t})
    assert stats.nodes_round0 == len(adj)
    assert stats.nodes_without_links == sum(1 for v in adj.values() if not v)
    assert stats.nodes_round1 == len(set(adj) | {t for _, t in links})
    groups = defaultdict(list)
    for r in records:
        if r["value"].strip() != "" or not r["value"].isspace() and r["value"] != "":
            if r["value"].strip(" \t\n\r\f\v") != "":
                groups[r["value"]].append(r)
    want = {min(x["record_id"] for x in g): (len(g), sorted({x["file_name"] for x in g})) for g in groups.values() if len(g) > 1}
    got = {r.first_record_id: (r.copies, r.files) for r in quality.duplicate_records(spark, d).collect()}
    assert got == want


def test_rank_change_and_initial_state(spark, case):
    d, _, revs = case

    def as_of(cutoff):
        cut = B.epoch_ms(cutoff)
        kept = [r for r in revs if B.epoch_ms(r["ts_raw"]) is not None and B.epoch_ms(r["ts_raw"]) < cut]
        return B.rank_rounds(B.adjacency(B.occurrences(kept)), 5)[5]

    before, after = as_of("2007-01-01T00:00:00Z"), as_of("2008-01-01T00:00:00Z")
    got = {r.title: (r.rank_before, r.rank_after, r.change) for r in ranking.rank_change_between_dates(spark, d).collect()}
    assert set(got) == set(before) | set(after)
    for t, (rb, ra, ch) in got.items():
        assert close(rb, before.get(t)) and close(ra, after.get(t))
        assert close(ch, after[t] - before[t] if t in before and t in after else None)
    adj = B.adjacency(B.occurrences(revs))
    init = {r.title: (r.rank, r.links) for r in dump.initial_rank_state(spark, d).collect()}
    assert init == {t: (1.0, ls) for t, ls in adj.items()}
