"""Link periods and editor ranks against plain loops."""

import random

import pytest

from linkrank.plans import history

HOUR = 3_600_000


def revisions(seed, n=250):
    """Made-up revisions: few titles and links, many in one hour, some at the same time or without time or links."""
    pick = random.Random(seed)
    return [("T" + pick.choice("aaab"), str(pick.randrange(10**6)), None if pick.random() < 0.03 else pick.randrange(40) * HOUR // 8,
             None if pick.random() < 0.05 else pick.choices("TaTbxyz", k=pick.randint(0, 5)), pick.choice(["1", "2", "3", "ip:4", None])) for _ in range(n)]


def test_the_graph_of_any_date_can_be_read_off(spark):
    rows = revisions(1)
    table = spark.createDataFrame(rows, "title string, rev_id string, epoch_ms long, links array<string>, link string")
    periods = history.link_periods(table).collect()
    kept = sorted((title, ms, rev, links) for title, rev, ms, links, _ in rows if ms is not None and links is not None)
    by_time = {(title, ms): set(links) for title, ms, _, links in kept}
    for moment in range(-1, 41 * HOUR // 8, HOUR // 16):
        latest = {title: links for (title, ms), links in by_time.items() if ms <= moment}
        stood = {(p["title"], p["link"]) for p in periods if p["valid_from"] <= moment and (p["valid_to"] is None or p["valid_to"] > moment)}
        assert stood == {(title, x) for title, links in latest.items() for x in links}
    for p in periods:
        inside = [ms for (title, ms), links in by_time.items() if title == p["title"] and p["valid_from"] <= ms < (p["valid_to"] or 10**12)]
        assert p["revisions"] == len(inside)
    assert len({(p["title"], p["link"], p["valid_from"]) for p in periods}) == len(periods)


def test_editors_are_ranked_by_votes(spark):
    rows = [(title, rev, ms, editor) for title, rev, ms, _, editor in revisions(2)]
    found = {r["editor"]: r for r in history.rank_editors(spark.createDataFrame(rows, "article_id string, rev_id string, epoch_ms long, editor string")).collect()}
    votes, last = {}, {}
    timed = sorted((a, ms, rev, e) for a, rev, ms, e in rows if ms is not None and e is not None)
    for article, _, _, editor in timed:
        if last.get(article, editor) != editor:
            votes[editor, last[article]] = votes.get((editor, last[article]), 0) + 1
        last[article] = editor
    editors = {e for *_, e in timed}
    given = {e: sum(n for (b, _), n in votes.items() if b == e) for e in editors}
    ranks = dict.fromkeys(editors, 1.0)
    for _ in range(5):
        ranks = {a: 0.15 + 0.85 * sum(ranks[b] * n / given[b] for (b, to), n in votes.items() if to == a) for a in editors}
    assert {e: r["rank"] for e, r in found.items()} == pytest.approx(ranks)
    assert {e: r["votes_given"] for e, r in found.items()} == given
    assert sum(r["votes_received"] for r in found.values()) == sum(given.values())


def test_empty_history(spark):
    table = spark.createDataFrame([], "title string, rev_id string, epoch_ms long, links array<string>, article_id string, editor string")
    assert history.link_periods(table).isEmpty() and history.rank_editors(table).isEmpty()
