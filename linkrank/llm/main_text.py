"""Main text of web pages, from a style tree per site.

Pages of one host share a template.  Their DOMs are merged into a style tree: elements with
the same path of tags and classes are one node, and every page adds the node's presentation
(its sequence of children) and content (its text).  The importance of a node is the larger
entropy of the two over the host's pages, from 0 (the same everywhere: template) to 1
(different on every page: content).  Extraction walks each page again and leaves out branches
of low importance.

A host with few pages borrows from its registered domain: each level counts the importance
on the level above as one more page, and above the domain everything counts as content.

Entropy cannot tell an advert that changes daily from an article, so what an element says
about itself by tag, role, class or id is added evidence.  A branch named by a word that may
also name a part of an article (header, related, widget) must be clearly important to stay
inside an article.  An advert, form or reader comments, and any branch so named outside
articles, stay only if they also hold most of the text, as a wrapper of the whole article
does.  The tags for menus and dialogs, and outside articles those for headers, footers and
asides, hold no main text.  A page that marks its article is read within that mark.

The tree is a grouped table, not an object: counts per (host, node, variant) are combined
before the shuffle, so a host with a third of all pages is spread over many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.host_reputation import host_domain, url_host
from linkrank.operators.propagate import maybe_broadcast
from linkrank.session import checkpoint_root

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
# An open element on the left ends where one on the right begins.
ENDED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# What these hold is not text of the page.
UNREAD = set("""audio button canvas datalist head iframe input math noscript object script select style svg template textarea
title video""".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
# Tags and words in names that speak against a branch; the second set also names parts of articles.
NAMES = set("""ad ads advert adverts advertisement advertisements advertising breadcrumb breadcrumbs comment comments consent
cookie cookies dialog disqus form menu modal nav navbar navigation newsletter popup replies respond signup sponsor sponsored
subscribe subscription toolbar""".split())
VAGUE_NAMES = set("""aside banner footer header masthead notice notices promo promotion related share sharing sidebar social
widget""".split())
# Branches of less importance are template; those with a telling name need more.
MIN_IMPORTANCE = 0.2
MIN_NAMED_IMPORTANCE = 0.6
# A branch that is surely named as something else stays from this share of the text on.
MIN_SHARE = 0.5
PLAIN, VAGUE, SURE, CERTAIN = range(4)


def _evidence(tag: str, attributes: dict[str, str | None], in_article: bool) -> int:
    """How surely an element says that it is not main text."""
    if tag in ("html", "body", "article", "main"):
        return PLAIN
    if tag in ("dialog", "menu", "nav") or (tag in ("aside", "footer", "header") and not in_article):
        return CERTAIN
    names = set() if tag == "header" else {tag}
    named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    if named != " ":
        names.update(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()))
    if (attributes.get("role") or "").lower() in ROLES or not NAMES.isdisjoint(names):
        return SURE
    if VAGUE_NAMES.isdisjoint(names):
        return PLAIN
    return VAGUE if in_article else SURE


class Element:
    """An open or closed element: its style node, what speaks against it, and the length of its text."""

    __slots__ = ("article", "content", "evidence", "left_out", "length", "node", "parent", "tag", "unread")

    def __init__(self, tag: str, node: int, parent: Element | None, evidence: int, article: str, unread: bool):
        self.tag, self.node, self.parent, self.evidence, self.article, self.unread = tag, node, parent, evidence, article, unread
        self.length = 0
        # Checksum of the text and of the elements inside, 0 without text.
        self.content = 0


class PageReader(HTMLParser):
    """Reads one page into text blocks, whose pieces know the element they stand in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, None, PLAIN, "", False)]
        # All elements in page order, so that a parent stands before what it holds.
        self.elements = self.open.copy()
        # Where the open elements of each tag stand in ``open``, and those that are blocks.
        self.places: dict[str, list[int]] = {}
        self.block_places = [0]
        self.pieces: list[tuple[str, Element]] = []
        self.blocks: list[tuple[str, list[tuple[str, Element]]]] = []
        # Presentation and content of each style node.
        self.children: dict[int, int] = {}
        self.contents: dict[int, int] = {}
        self.named: set[int] = set()
        # Length of the text inside articles, inside main parts and elsewhere.
        self.lengths = {"article": 0, "main": 0, "": 0}

    def end_block(self) -> None:
        if self.pieces:
            self.blocks.append((self.open[-1].article, self.pieces))
            self.pieces = []

    def close_to(self, depth: int) -> None:
        if self.block_places[-1] >= depth:
            self.end_block()
            while self.block_places[-1] >= depth:
                self.block_places.pop()
        for element in reversed(self.open[depth:]):
            element.parent.length += element.length
            self.places[element.tag].pop()
            if element.content:
                raw = element.content.to_bytes(4)
                element.parent.content = crc32(raw, element.parent.content)
                self.contents[element.node] = crc32(raw, self.contents.get(element.node, 0))
        del self.open[depth:]

    # The whole page is at hand, so a tag, comment or declaration without an end takes the rest of it, as in browsers.

    def or_rest(self, end: int) -> int:
        return end if end >= 0 else len(self.rawdata)

    def parse_starttag(self, i: int) -> int:
        return self.or_rest(super().parse_starttag(i))

    def parse_endtag(self, i: int) -> int:
        return self.or_rest(super().parse_endtag(i))

    def parse_pi(self, i: int) -> int:
        return self.or_rest(super().parse_pi(i))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return self.or_rest(super().parse_comment(i, report))

    def parse_html_declaration(self, i: int) -> int:
        """Read past a declaration; a marked section in any form ends at the next ``>``."""
        if self.rawdata.startswith("<![", i):
            return self.rawdata.find(">", i) + 1 or len(self.rawdata)
        return self.or_rest(super().parse_html_declaration(i))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # The innermost open element that this one ends; it lies within the innermost block or is that block.
        ended = [p[-1] for name, by in ENDED_BY.items() if tag in by and (p := self.places.get(name))]
        if ended and max(ended) >= self.block_places[-1]:
            self.close_to(max(ended))
        if tag in BLOCKS:
            self.end_block()
        elif tag in ("br", "td", "th", "img"):
            self.pieces.append((" ", self.open[-1]))
        if tag in VOID:
            return
        attributes = dict(attrs)
        parent = self.open[-1]
        node = crc32(f"{tag}.{attributes.get('class') or ''}#{'' if tag == 'a' else attributes.get('id') or ''}".encode(), parent.node)
        self.children[parent.node] = crc32(tag.encode(), self.children.get(parent.node, 0))
        evidence = _evidence(tag, attributes, bool(parent.article))
        if evidence:
            self.named.add(node)
        article = tag if tag in ("article", "main") and parent.article != "article" else parent.article
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.block_places.append(len(self.open))
        self.open.append(Element(tag, node, parent, evidence, article, parent.unread or tag in UNREAD))
        self.elements.append(self.open[-1])

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.places.get(tag):
            self.close_to(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.unread:
            self.pieces.append((data, element))
            length = len(data.strip())
            if length:
                element.length += length
                element.content = crc32(" ".join(data.split()).encode(errors="replace"), element.content)
                self.lengths[element.article] += length

    def read(self, html: str) -> PageReader:
        self.feed(html)
        self.close()
        self.end_block()
        self.close_to(1)
        return self

    def main_text(self, low: frozenset[int] = frozenset()) -> str:
        """Text blocks joined by line feeds, without branches at the nodes ``low`` or named as something else.

        Only the marked article counts, if the page marks one, else its main part, else all.
        """
        whole = sum(self.lengths.values())
        for element in self.elements:
            of = self.lengths[element.article] if element.article else whole
            element.left_out = (element.parent is not None and element.parent.left_out) or element.node in low or (
                element.evidence == CERTAIN) or (element.evidence == SURE and element.length < MIN_SHARE * of)
        found: dict[str, list[str]] = {"article": [], "main": [], "": []}
        for part, pieces in self.blocks:
            text = " ".join("".join(data for data, element in pieces if not element.left_out).split())
            if text:
                found[part].append(text)
        return "\n".join(found["article"] or found["main"] or found[""])


def page_text(html: str | None, low: frozenset[int] = frozenset()) -> str:
    """Main text of one page, without branches at the nodes ``low``."""
    return PageReader().read(html or "").main_text(low)


def _style_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"], strict=True):
            page = PageReader().read(html or "")
            whole = crc32(page.main_text().encode())
            rows += [(host, node, node in page.named, page.children.get(node, 0), text, whole) for node, text in page.contents.items()]
        yield pd.DataFrame(rows, columns=["host", "node", "named", "presentation", "content", "page"])


def _importance(counts: DataFrame, site: str) -> DataFrame:
    """``site, node, pages, importance``: the larger entropy of a node's variants; 1 where only one page has it."""
    total, n = F.sum("n"), F.col("n")
    sums = counts.groupBy(site, "node", "kind", "variant").agg(F.sum("n").alias("n")).groupBy(site, "node", "kind").agg(
        total.alias("pages"), F.sum(n * F.log(n)).alias("spread"))
    log = F.log("pages")
    entropy = F.when(F.col("pages") > 1, F.try_divide(log - F.col("spread") / F.col("pages"), log)).otherwise(1.0)
    return sums.groupBy(site, "node").agg(F.max("pages").alias("pages"), F.max(entropy).alias("importance"))


def template_nodes(pages: DataFrame) -> DataFrame:
    """``host, nodes``: the style nodes of each host of ``pages (host, html)`` that are template.

    Copies of one page count once, so a page saved many times does not look like a template.
    """
    seen = pages.select("host", "html").mapInPandas(
        _style_nodes, "host string, node long, named boolean, presentation long, content long, page long").distinct()
    kinds = F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).alias("variant")) for k in ("presentation", "content")))
    counts = seen.select("host", "node", "named", F.explode(kinds).alias("v")).groupBy(
        "host", "node", "named", "v.kind", "v.variant").agg(F.count(F.lit(1)).alias("n")).withColumn("domain", host_domain(F.col("host"))).checkpoint()
    # Each level counts the importance on the level above as that of one more page.
    domains = _importance(counts, "domain").select(
        "domain", "node", (((F.col("pages") - 1) * F.col("importance") + 1) / F.col("pages")).alias("above"))
    named = counts.groupBy("host", "domain", "node").agg(F.max("named").alias("named"))
    nodes = _importance(counts, "host").join(named, on=["host", "node"]).join(domains, on=["domain", "node"])
    importance = ((F.col("pages") - 1) * F.col("importance") + F.col("above")) / F.col("pages")
    low = nodes.where(importance < F.when(F.col("named"), MIN_NAMED_IMPORTANCE).otherwise(MIN_IMPORTANCE))
    return low.groupBy("host").agg(F.collect_list("node").alias("nodes"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of each ``html`` as ``main_text``; empty if there is none.

    ``url`` names the host.  Null pages and pages without text give an empty text; every row
    gives one row.
    """
    checkpoint_root(pages.sparkSession)
    template = template_nodes(pages.select(url_host(F.col("url")).alias("host"), "html"))
    template = template.withColumnRenamed("host", "site").checkpoint()
    rows = pages.select(F.struct(*pages.columns).alias("row"), url_host(F.col("url")).alias("host"))
    # A host has as many entries as its template has nodes.
    entries = template.agg(F.sum(F.size("nodes"))).first()[0] or 0
    known = rows.join(maybe_broadcast(template, entries), F.col("host") == F.col("site"), "left")

    @F.pandas_udf("string")
    def text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, nodes in batches:
            yield pd.Series([page_text(h, frozenset() if low is None else frozenset(low)) for h, low in zip(html, nodes)], dtype="object")

    return known.select(*(F.col("row")[c].alias(c) for c in pages.columns if c != "main_text"),
                        text(F.col("row.html"), F.col("nodes")).alias("main_text"))
