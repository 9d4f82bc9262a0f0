"""Embedding groups, URL verdicts and page texts against plain computations."""

import time

import numpy as np
import pytest

from linkrank.llm import host_reputation, main_text, vector_dedup


def test_vector_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 20)  # so that small buckets are cut into blocks too
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 32))
    near = [c + rng.standard_normal(32) * 0.12 for c in centres for _ in range(12)]
    vectors = [*map(list, near), *[list(near[0])] * 70, list(np.multiply(near[0], 3.0))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0]]
    rows = list(enumerate([*vectors, *odd]))
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(vectors))
    while (new := np.array([group[row].min() for row in linked])).tolist() != group.tolist():
        group = new
    frame = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v in rows],
                                  "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_dedup.link_vectors(frame.unionByName(frame.limit(3))).collect()}
    assert [found[i]["n_links"] for i in range(len(vectors))] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(len(vectors))] == group.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(len(vectors), len(rows)))


def test_rules_come_before_reputation(spark):
    rules = [host_reputation.Rule("com/", "allow"), host_reputation.Rule("shop.com/en/", "block")]
    urls = ["https://a.com/x", "http://m.shop.com/en/1?q=/", "http://shop.com/fr/", "http://BAD.org/1#x", "http://new.bad.org/",
            "http://good.org", "http://other.net/", None, "no scheme", "://", "http://xshop.com/en/"]
    outcomes = [("bad.org", True)] * 60 + [("good.org", False)] * 60 + [("once.org", True), ("good.org", None), (None, True)]
    rows = host_reputation.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "host long, url string").withColumnRenamed("host", "page_id"),
        spark.createDataFrame(outcomes, "host string, bad boolean"), rules).collect()
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert found[0] == ("a.com", "/x", "com/", "allow")
    assert found[1] == ("m.shop.com", "/en/1", "shop.com/en/", "block")
    assert found[2][2:] == ("com/", "allow") and found[10][2:] == ("com/", "allow")
    assert found[3] == ("bad.org", "/1", None, "block") and found[5] == ("good.org", "", None, "allow")
    assert found[7] == found[8] == found[9] == ("", "", None, "allow")
    assert len(rows) == len(urls)


PAGE = """<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li>Menu</ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>News &amp; more {0}</h1><p>First<br>line &lt;b&gt; of\n page {0}<p><b>Second</b> block<div class="ad">Buy</div>
<form>Mail <input></form><section id="comments"><p>Nice!</section></article>
<aside>Related</aside><footer>&copy; Site</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.page_text(PAGE.format(1)) == "News & more 1\nFirst line <b> of page 1\nSecond block"
    assert main_text.page_text(None) == main_text.page_text("") == main_text.page_text("<nav>x</nav>") == ""
    assert main_text.page_text("plain  text") == "plain text"


@pytest.mark.parametrize("copies", [1, 5])
def test_text_that_repeats_over_a_site_is_template(spark, copies):
    page = "<body><div class='x1'>Our motto</div><div class='body'><p>Story number {0} is new</p></div></body>"
    pages = [(i, "http://a.org/", page.format(i)) for i in range(12)] * copies + [(99, "http://b.org/", page.format(99)), (100, None, None)]
    found = {r["page_id"]: r["main_text"] for r in main_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3] == "Story number 3 is new"
    assert found[99] == "Our motto\nStory number 99 is new"
    assert found[100] == ""


def texts_of(spark, pages):
    rows = [(i, url, html) for i, (url, html) in enumerate(pages)]
    found = main_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["main_text"] for r in sorted(found, key=lambda r: r["page_id"])]


def test_important_branches_of_an_article_stay_whatever_their_name(spark):
    page = ("<article><div class='article-header'><h1>Title {0}</h1></div><div class='text-widget'><p>Story {0} is new</p></div>"
            "<div class='related'>Read our other stories</div></article>")
    found = texts_of(spark, [("http://a.org/", page.format(i)) for i in range(12)])
    assert found == [f"Title {i}\nStory {i} is new" for i in range(12)]


def test_small_hosts_lose_their_template_too(spark):
    page = "<body><div class='x1'>Our motto</div><div class='body'><p>Story number {0} is new</p></div></body>"
    small = [("http://small.org/", page.format(i)) for i in range(4)]
    shared = [(f"http://h{i}.shared.org/", page.format(i)) for i in range(8)]
    assert texts_of(spark, small + shared) == [f"Story number {i} is new" for i in (*range(4), *range(8))]


# Made up for the test: pages that nest deeply, leave things open or hold malformed declarations.
DIFFICULT = {
    "<div>" * 5_000 + "deep text" + "</div>" * 5_000: "deep text",
    "<div>a " * 5_000: "\n".join(["a"] * 5_000),
    "<b>x " * 20_000: " ".join(["x"] * 20_000),
    "<p>one</p><![foo bar><p>two</p>": "one\ntwo",
    "<p>one</p><![foo bar": "one",
    "<![endif]--><p>one</p><![if !IE]><p>two</p>": "one\ntwo",
    "<p>one</p>" + "<!--" * 20_000: "one",
    "<p>one</p>" + "<a " * 20_000: "one",
    "": "",
}


def test_difficult_pages_end_soon_and_keep_their_text():
    for html, text in DIFFICULT.items():
        start = time.monotonic()
        assert main_text.page_text(html) == text
        assert time.monotonic() - start < 2


def test_difficult_pages_among_others_and_empty_tables(spark):
    pages = [(i, "http://a.example/x", html, "clash") for i, html in enumerate([*DIFFICULT, None])]
    schema = "page_id long, url string, html string, main_text string"
    found = {r["page_id"]: r["main_text"] for r in main_text.extract_text(spark.createDataFrame(pages, schema)).collect()}
    assert found == dict(enumerate([*DIFFICULT.values(), ""]))
    assert main_text.extract_text(spark.createDataFrame([], schema)).isEmpty()
