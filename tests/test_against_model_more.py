"""More jobs against the brute-force model: saved states, revision table, reports."""

import math
from collections import Counter, defaultdict

import pytest
from conftest import read_rows
from helpers import close

import brute as B
from linkrank.plans import activity, approx, counts, dump, feed, graph_reports, quality, ranking, revision_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_root):
    d = str(data_root / request.param)
    records = read_rows(f"{d}/revision_dump.parquet")
    return d, records, B.revisions(records)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def snap(request, data_root):
    d = str(data_root / request.param)
    lines = read_rows(f"{d}/rank_snapshot.parquet")
    state = {}
    bad = {}
    for l in lines:
        parsed, reason = B.parse_state_line(l["value"])
        if parsed:
            state[parsed[0]] = (parsed[1], parsed[2])
        else:
            bad[l["line_id"]] = reason
    return d, lines, state, bad


def test_state_jobs(spark, snap):
    d, lines, state, bad = snap
    got = {r.title: (r.rank, r.links) for r in ranking.rank_state_parse(spark, d).collect()}
    assert got == state
    assert {r.line_id: r.reason for r in ranking.rank_state_quarantine(spark, d).collect()} == bad
    contrib = Counter()
    for t, (r, ls) in state.items():
        for x in ls:
            contrib[(t, x)] += r / len(ls)
    got = {(r.src, r.dst): r.share for r in ranking.rank_contributions(spark, d).collect()}
    assert set(got) == set(contrib) and all(close(got[k], v) for k, v in contrib.items())
    inflow = defaultdict(float)
    for (s, t), v in contrib.items():
        inflow[t] += v
    got = {r.title: r.inflow for r in ranking.rank_inflow(spark, d).collect()}
    assert set(got) == set(inflow) and all(close(got[k], v) for k, v in inflow.items())
    titles = set(state) | set(inflow)
    got = {r.title: (r.inflow, r.links) for r in ranking.rank_with_links(spark, d).collect()}
    assert set(got) == titles
    for t in titles:
        assert close(got[t][0], inflow.get(t, 0.0)) and got[t][1] == state.get(t, (0, []))[1]
    step = {r.title: r.rank for r in ranking.pagerank_step(spark, d).collect()}
    assert all(close(step[t], 0.15 + 0.85 * inflow.get(t, 0.0)) for t in titles)
    adj = {t: ls for t, (_, ls) in state.items()}
    hist = B.rank_rounds(adj, 2, start={t: r for t, (r, _) in state.items()})
    got = ranking.pagerank_resume(spark, d).collect()
    assert {r.title for r in got} == set(hist[2])
    assert all(close(r.rank, hist[2][r.title]) for r in got)
    per_file = defaultdict(lambda: [0, 0, 0, 0.0, 0])
    for l in lines:
        parsed, _ = B.parse_state_line(l["value"])
        f = per_file[l["file_name"]]
        f[0] += 1
        if parsed:
            f[1] += 1
            f[3] += parsed[1]
            f[4] += 0 if parsed[2] else 1
        else:
            f[2] += 1
    got = {r.file_name: r for r in ranking.rank_snapshot_report(spark, d).collect()}
    assert set(got) == set(per_file)
    for k, v in per_file.items():
        g = got[k]
        assert (g.lines, g.good, g.bad, g.dangling) == (v[0], v[1], v[2], v[4]) and close(g.rank_sum, v[3])


def test_history_laws(spark, case):
    d, _, revs = case
    hist = B.rank_rounds(B.adjacency(B.occurrences(revs)), 5)
    rows = ranking.pagerank_history(spark, d).collect()
    by = defaultdict(dict)
    for r in rows:
        by[r.iteration][r.title] = r.rank
    for k in range(6):
        assert set(by[k]) == set(hist[k])
        assert all(close(by[k][t], hist[k][t]) for t in hist[k])


def test_revision_table(spark, case, tmp_dir):
    d, records, revs = case
    uniq = {r["rev_id"]: r for r in B.unique_revisions(revs)}
    got = {r.rev_id: (r.record_id, r.title, r.links, r.epoch_ms)
           for r in revision_table.revision_table_ingest(spark, d, table_dir=tmp_dir).collect()}
    assert got == {k: (r["record_id"], r["title"], r["links"], B.epoch_ms(r["ts_raw"])) for k, r in uniq.items()}
    again = revision_table.revision_table_ingest(spark, d, table_dir=tmp_dir).count()
    assert again == len(uniq)
    feed_rows = read_rows(f"{d}/revision_feed.parquet")
    best = {}
    for r in feed_rows:
        if r["rev_id"] not in best or (r["arrival_ts"], r["event_id"]) < (best[r["rev_id"]]["arrival_ts"], best[r["rev_id"]]["event_id"]):
            best[r["rev_id"]] = r
    merged = {r.rev_id: r.source for r in revision_table.revision_table_merge(spark, d, table_dir=tmp_dir).collect()}
    want = {k: "dump" for k in uniq}
    want.update({str(k): "feed" for k in best})
    assert merged == want
    twice = {r.rev_id: r.source for r in revision_table.revision_table_merge(spark, d, table_dir=tmp_dir).collect()}
    assert twice == want
    sample = revision_table.revision_sample(spark, d).collect()
    n = len(uniq)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert {r.rev_id for r in sample} == {r.rev_id for r in revision_table.revision_sample(spark, d).collect()}


def test_record_jobs(spark, case):
    d, records, revs = case
    want = set()
    for r in records:
        v = r["value"]
        lines = B.lines_lf(v)
        heads = [i for i, l in enumerate(lines) if B.tag(l) == "REVISION"]
        blank = v.strip(" \t\n\r\f\v") == ""
        if blank:
            want.add((r["record_id"], "blank"))
        before = lines[: heads[0]] if heads else lines
        if not blank and any(l.strip(" \t\n\r\f\v") != "" for l in before):
            want.add((r["record_id"], "no_header"))
        if any(len(lines[i].split(" ")) < 4 for i in heads):
            want.add((r["record_id"], "short_header"))
        if len(heads) >= 2:
            want.add((r["record_id"], "multiple_revisions"))
    got = {(r.record_id, r.reason) for r in quality.malformed_record_quarantine(spark, d).collect()}
    assert got == want
    lines = Counter()
    heads = Counter()
    for r in records:
        for i, l in enumerate(B.lines_any(r["value"])):
            lines[(r["record_id"], i, l)] += 1
            t = l.split(" ")
            if t[0] == "REVISION" and len(t) >= 2:
                heads[(r["record_id"], t[1])] += 1
    assert Counter(tuple(r) for r in dump.dump_lines(spark, d).collect()) == lines
    assert Counter(tuple(r) for r in dump.revision_header_ids(spark, d).collect()) == heads
    wc = B.word_counts([r["value"] for r in records])
    top = sorted(wc.items(), key=lambda x: (-x[1], x[0]))[:100]
    assert [(r.position, r.word, r.n) for r in counts.top_words(spark, d).collect()] == [
        (i + 1, w, n) for i, (w, n) in enumerate(top)]


def test_more_activity(spark, case):
    d, _, revs = case
    uniq = B.unique_revisions(revs)
    for r in uniq:
        r["ms"] = B.epoch_ms(r["ts_raw"])
    per = defaultdict(Counter)
    for r in uniq:
        if r["editor"] is not None:
            per[r["article_id"]][r["editor"]] += 1
    want = {(a, i + 1, e, n) for a, c in per.items()
            for i, (e, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:3])}
    assert {tuple(r) for r in activity.top_editors_per_article(spark, d).collect()} == want
    timed = defaultdict(list)
    for r in uniq:
        if r["ms"] is not None:
            timed[r["article_id"]].append(r)
    want = {}
    for a, rs in timed.items():
        rs.sort(key=lambda r: (r["ms"], int(r["rev_id"])))
        want[a] = (rs[0]["rev_id"], rs[0]["ms"], rs[0]["title"], rs[-1]["rev_id"], rs[-1]["ms"], rs[-1]["title"], len(rs))
    got = {r.article_id: tuple(r)[1:] for r in activity.article_first_last_revision(spark, d).collect()}
    assert got == want
    titles = defaultdict(lambda: defaultdict(list))
    for r in uniq:
        titles[r["article_id"]][r["title"]].append(r["ms"])
    want = set()
    for a, ts in titles.items():
        if len(ts) >= 2:
            for t, ms in ts.items():
                vals = [m for m in ms if m is not None]
                want.add((a, t, len(ms), min(vals) if vals else None, max(vals) if vals else None))
    assert {tuple(r) for r in activity.article_title_history(spark, d).collect()} == want
    hosts = defaultdict(lambda: [0, set()])
    for r in uniq:
        for tok in B.tag_tokens(r["lines"], "EXTERNAL") or []:
            if "://" in tok:
                h = tok.split("://", 1)[1].split("/", 1)[0].lower()
                hosts[h][0] += 1
                hosts[h][1].add(r["title"])
    got = {r.host: (r.links, r.pages) for r in activity.external_link_hosts(spark, d).collect()}
    assert got == {h: (v[0], len(v[1])) for h, v in hosts.items()}
    months = defaultdict(lambda: [0, 0])
    for r in uniq:
        if r["ms"] is not None:
            m = B.iso_utc(r["ms"])[:7]
            months[m][0] += 1
            months[m][1] += 1 if (r["editor"] or "").startswith("ip:") else 0
    got = {r.month: (r.revisions, r.anonymous, r.share) for r in activity.anonymous_edit_share(spark, d).collect()}
    assert got == {m: (v[0], v[1], v[1] / v[0]) for m, v in months.items()}


def test_rank_reports(spark, case):
    d, _, revs = case
    adj = B.adjacency(B.occurrences(revs))
    final = B.rank_rounds(adj, 5)[5]
    top = sorted(final.items(), key=lambda x: (-x[1], x[0]))[:100]
    got = ranking.top_ranked_pages(spark, d).collect()
    assert [(r.position, r.title) for r in got] == [(i + 1, t) for i, (t, _) in enumerate(top)]
    cats = defaultdict(set)
    for r in revs:
        for c in B.tag_tokens(r["lines"], "CATEGORY") or []:
            if r["title"] in final:
                cats[c].add(r["title"])
    got = {r.category: (r.pages, r.mean_rank, r.max_rank) for r in activity.rank_by_category(spark, d).collect()}
    assert set(got) == set(cats)
    for c, ts in cats.items():
        ranks = [final[t] for t in ts]
        assert got[c][0] == len(ts) and close(got[c][1], sum(ranks) / len(ranks)) and close(got[c][2], max(ranks))


def test_personalized_and_hits(spark, case):
    d, _, revs = case
    adj = B.adjacency(B.occurrences(revs))
    nodes = set(adj) | {x for ls in adj.values() for x in ls}
    seeds = read_rows(f"{d}/rank_seeds.parquet")
    want = {}
    for topic in {s["topic"] for s in seeds}:
        ss = [s for s in seeds if s["topic"] == topic]
        tot = sum(s["weight"] for s in ss)
        p = {s["title"]: s["weight"] / tot for s in ss if s["title"] in nodes}
        r = dict(p)
        for _ in range(20):
            inflow = defaultdict(float)
            for u, ls in adj.items():
                if ls and r.get(u, 0.0):
                    for v in ls:
                        inflow[v] += r[u] / len(ls)
            r = {v: 0.15 * p.get(v, 0.0) + 0.85 * inflow.get(v, 0.0) for v in set(p) | set(inflow)}
            r = {k: v for k, v in r.items() if v > 0}
        for t, v in r.items():
            want[(topic, t)] = v
    got = {(r.topic, r.title): r.rank for r in graph_reports.personalized_pagerank(spark, d).collect()}
    assert set(got) == set(want) and all(close(got[k], v) for k, v in want.items())
    edges = {(a, b) for a, ls in adj.items() for b in ls if a != b}
    hn = {x for e in edges for x in e}
    hub = {n: 1.0 for n in hn}
    for _ in range(20):
        auth = {n: 0.0 for n in hn}
        for a, b in edges:
            auth[b] += hub[a]
        hub = {n: 0.0 for n in hn}
        for a, b in edges:
            hub[a] += auth[b]
        for vec in (hub, auth):
            norm = math.sqrt(sum(v * v for v in vec.values()))
            if norm:
                for k in vec:
                    vec[k] /= norm
    got = {r.title: (r.hub, r.authority) for r in graph_reports.hits_scores(spark, d).collect()}
    assert set(got) == hn
    assert all(close(got[n][0], hub[n]) and close(got[n][1], auth[n]) for n in hn)


def test_feed_reports(spark, case):
    d, _, revs = case
    feed_rows = read_rows(f"{d}/revision_feed.parquet")
    best = {}
    for r in feed_rows:
        if r["rev_id"] not in best or (r["arrival_ts"], r["event_id"]) < (best[r["rev_id"]]["arrival_ts"], best[r["rev_id"]]["event_id"]):
            best[r["rev_id"]] = r
    known = {r["title"] for r in revs}
    fresh = defaultdict(list)
    for r in best.values():
        if r["title"] not in known:
            fresh[r["title"]].append(r)
    want = {t: (min(rs, key=lambda r: (r["arrival_ts"], r["event_id"]))["article_id"], len(rs)) for t, rs in fresh.items()}
    assert {r.title: (r.article_id, r.revisions) for r in feed.new_titles_in_feed(spark, d).collect()} == want
    timed = [dict(r, ms=B.epoch_ms(r["ts_raw"])) for r in best.values()]
    timed = [r for r in timed if r["ms"] is not None]
    end = max(r["ms"] for r in timed)
    day = [r for r in timed if end - 86_400_000 < r["ms"] <= end]
    per = defaultdict(list)
    for r in day:
        per[r["article_id"]].append(r)
    ranked = sorted(per.items(), key=lambda x: (-len(x[1]), x[0]))[:10]
    want = [(i + 1, a, len(rs), max(rs, key=lambda r: (r["ms"], r["rev_id"]))["title"]) for i, (a, rs) in enumerate(ranked)]
    assert [tuple(r) for r in feed.hot_articles_last_day(spark, d).collect()] == want
    union = list(revs) + [dict(title=r["title"], links=r["links"]) for r in best.values()]
    adj = B.adjacency(B.occurrences(union))
    final = B.rank_rounds(adj, 5)[5]
    got = {r.title: r.rank for r in feed.pagerank_with_feed(spark, d).collect()}
    assert set(got) == set(final) and all(close(got[t], v) for t, v in final.items())


def test_approximations(spark, case):
    d, records, revs = case
    uniq = B.unique_revisions(revs)
    eds = defaultdict(set)
    for r in uniq:
        if r["editor"] is not None:
            eds[r["article_id"]].add(r["editor"])
    got = {r.article_id: r.editors_est for r in approx.approx_distinct_editors(spark, d).collect()}
    assert set(got) == set(eds)
    for a, s in eds.items():
        if len(s) <= 100:
            assert got[a] == len(s)
        assert abs(got[a] - len(s)) <= 0.2 * len(s)
    occ = B.occurrences(revs)
    exact = len({s for s, _ in occ} | {t for _, t in occ if t is not None})
    est = approx.approx_distinct_titles(spark, d).first().titles_est
    assert abs(est - exact) <= 0.02 * exact
    degs = sorted(len(v) for v in B.adjacency(occ).values())
    for r in approx.approx_out_degree_quantiles(spark, d).collect():
        positions = [i for i, x in enumerate(degs) if x == r.degree]
        target = r.p * len(degs)
        assert positions and min(abs(i - target) for i in range(positions[0], positions[-1] + 2)) <= 0.01 * len(degs) + 1
    wc = B.word_counts([r["value"] for r in records])
    total = sum(wc.values())
    got = {r.word: r.n_est for r in approx.approx_top_words(spark, d).collect()}
    for w, n in wc.items():
        if n > 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert wc[w] <= est <= wc[w] + 0.0001 * total


def test_title_variants(spark, case):
    d, _, revs = case
    known = {r["title"] for r in revs}
    folds = defaultdict(set)
    for t in known:
        folds[B.fold(t)].add(t)
    pages = defaultdict(set)
    for s, t in B.occurrences(revs):
        if t is not None and t not in known and B.fold(t) in folds:
            pages[t].add(s)
    want = {t: (sorted(folds[B.fold(t)]), len(p)) for t, p in pages.items()}
    got = {r.link: (r.matches, r.linking_pages) for r in graph_reports.title_variant_links(spark, d).collect()}
    assert got == want


def test_renamed_articles(spark):
    from helpers import dump_folder

    # Made-up dump: article 1 is renamed from A to A2, article 2 keeps its title.
    folder = dump_folder([
        "REVISION 1 11 A 2008-01-01T00:00:00Z u 5\nMAIN B",
        "REVISION 1 12 A2 2008-02-01T00:00:00Z u 5\nMAIN B",
        "REVISION 1 13 A2 2008-03-01T00:00:00Z u 6\nMAIN B",
        "REVISION 2 21 B 2008-01-01T00:00:00Z u 5\nMAIN A",
        "REVISION 1 12 A2 2008-02-01T00:00:00Z u 5\nMAIN B",
    ])
    rows = {tuple(r) for r in activity.article_title_history(spark, folder).collect()}
    assert rows == {("1", "A", 1, 1199145600000, 1199145600000), ("1", "A2", 2, 1201824000000, 1204329600000)}
    first_last = activity.article_first_last_revision(spark, folder).collect()
    assert {(r.article_id, r.first_title, r.last_title, r.revisions) for r in first_last} == {
        ("1", "A", "A2", 3), ("2", "B", "B", 1)}
