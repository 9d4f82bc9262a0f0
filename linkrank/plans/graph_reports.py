"""Structural reports and analyses of the union link graph of the dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.fold import with_fold
from linkrank.operators import graphs as G
from linkrank.operators import links as L
from linkrank.operators.numbering import numbered_graph
from linkrank.operators.rank import topic_ranks
from linkrank.operators.reach import reach_within_two
from linkrank.plans.dump import PARSED_CTE, occurrences, union_adjacency, wide_revisions
from linkrank.session import checkpoint_root
from linkrank.sources.tables import read_table


# Reference SQL (DuckDB) for the reports below, built on the parsing CTE.
IN_DEGREE_SQL = "WITH" + PARSED_CTE + """
SELECT dst AS title, count(DISTINCT src) AS linking_pages, count(*) AS occurrences
FROM occ WHERE dst IS NOT NULL AND dst <> src GROUP BY dst
"""

OUT_DEGREE_HISTOGRAM_SQL = "WITH" + PARSED_CTE + """
SELECT len(links)::INTEGER AS out_degree, count(*) AS pages FROM adj GROUP BY 1
"""

DANGLING_PAGES_SQL = "WITH" + PARSED_CTE + """
SELECT a.title, (SELECT count(*) FROM parsed p WHERE p.title = a.title AND p.links IS NOT NULL) AS revisions
FROM adj a WHERE len(a.links) = 0
"""

RED_LINKS_SQL = "WITH" + PARSED_CTE + """
SELECT dst AS title, count(DISTINCT src) AS linking_pages
FROM occ WHERE dst IS NOT NULL AND dst NOT IN (SELECT title FROM parsed) GROUP BY dst
"""

RECIPROCAL_LINKS_SQL = "WITH" + PARSED_CTE + """,
e AS (SELECT title AS src, unnest(links) AS dst FROM adj)
SELECT a.src AS page_a, a.dst AS page_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""


TWO_HOP_REACH_SQL = "WITH" + PARSED_CTE + """,
e AS (SELECT title AS src, unnest(links) AS dst FROM adj),
e1 AS (SELECT * FROM e WHERE src <> dst),
w AS (SELECT src, dst FROM e1 UNION SELECT a.src, b.dst FROM e1 a JOIN e1 b ON a.dst = b.src)
SELECT title, (SELECT count(*) FROM e1 WHERE e1.src = adj.title) AS reach1,
       (SELECT count(*) FROM w WHERE w.src = adj.title AND w.dst <> adj.title) AS reach2
FROM adj
"""

LINK_TRIANGLES_SQL = "WITH" + PARSED_CTE + """,
e AS (SELECT DISTINCT least(title, x) AS a, greatest(title, x) AS b
      FROM (SELECT title, unnest(links) AS x FROM adj) WHERE title <> x),
n AS (SELECT a AS t, b AS o FROM e UNION ALL SELECT b, a FROM e),
tri AS (SELECT e1.a, e1.b, e2.b AS c FROM e e1 JOIN e e2 ON e1.a = e2.a AND e1.b < e2.b
        JOIN e e3 ON e3.a = e1.b AND e3.b = e2.b)
SELECT t AS title, (SELECT count(*) FROM tri WHERE t IN (tri.a, tri.b, tri.c)) AS triangles
FROM (SELECT DISTINCT t FROM n)
"""


TITLE_VARIANT_LINKS_SQL = "WITH" + PARSED_CTE + """,
known AS (SELECT DISTINCT title, lower(nfc_normalize(title)) AS k FROM parsed),
unk AS (SELECT dst AS link, count(DISTINCT src) AS linking_pages FROM occ
        WHERE dst IS NOT NULL AND dst NOT IN (SELECT title FROM known) GROUP BY dst)
SELECT u.link, list_sort(list(DISTINCT kn.title)) AS matches, u.linking_pages
FROM unk u JOIN known kn ON lower(nfc_normalize(u.link)) = kn.k GROUP BY u.link, u.linking_pages
"""

LINK_DISTANCE_FROM_SEED_SQL = "WITH RECURSIVE" + PARSED_CTE + """,
e AS (SELECT title AS src, unnest(links) AS dst FROM adj),
bfs(title, hops) AS (
  SELECT 'Sandbox_Commons', 0
  UNION
  SELECT e.dst, b.hops + 1 FROM bfs b JOIN e ON e.src = b.title WHERE b.hops < (SELECT count(*) FROM adj))
SELECT title, min(hops)::INTEGER AS hops FROM bfs GROUP BY title
"""


def in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per link target: distinct linking pages and total link occurrences (self-links excluded).

    Counting per (target, source) first keeps a hub target's work spread over
    its sources before the final per-target sum.
    """
    occ = L.drop_self_links(occurrences(spark, tables_dir)).where(F.col("dst").isNotNull())
    per_pair = occ.groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy(F.col("dst").alias("title")).agg(
        F.count(F.lit(1)).alias("linking_pages"), F.sum("n").alias("occurrences")
    )


def out_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pages have each size of distinct link set (0 included)."""
    adj = union_adjacency(spark, tables_dir)
    return adj.groupBy(F.size("links").cast("int").alias("out_degree")).agg(F.count(F.lit(1)).alias("pages"))


def dangling_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with a link section but no links, with their revisions that have a link section."""
    revs = wide_revisions(spark, tables_dir).where(F.col("links").isNotNull())
    per_page = revs.groupBy("title").agg(F.count(F.lit(1)).alias("revisions"), F.max(F.size("links")).alias("most_links"))
    return per_page.where(F.col("most_links") == 0).select("title", "revisions")


def named_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every title that the dump names: ``title, linking_pages, known``.

    ``known`` titles have a revision; the others are only linked to.  One pass over the
    dump gives both.  (title, linking page) pairs are made distinct first, so a hub
    target is spread over its sources before the per-title count.
    """
    revs = wide_revisions(spark, tables_dir).select("title", "links")
    itself = F.array(F.struct(F.col("title"), F.lit(None).cast("string").alias("src")))
    linked = F.transform(F.coalesce("links", F.array().cast("array<string>")),
                         lambda x: F.struct(x.alias("title"), F.col("title").alias("src")))
    pairs = revs.select(F.explode(F.concat(itself, linked)).alias("p")).select("p.title", "p.src").distinct()
    return pairs.groupBy("title").agg(F.count("src").alias("linking_pages"), F.bool_or(F.col("src").isNull()).alias("known"))


def red_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link targets that never appear as a revision title, with distinct linking pages."""
    return named_titles(spark, tables_dir).where(~F.col("known")).select("title", "linking_pages")


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.distinct_edges(union_adjacency(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different pages that link to each other, as ``page_a < page_b``."""
    e = _edges(spark, tables_dir).where(F.col("src") != F.col("dst"))
    fwd = e.where(F.col("src") < F.col("dst")).select(F.col("src").alias("page_a"), F.col("dst").alias("page_b"))
    back = e.where(F.col("src") > F.col("dst")).select(F.col("dst").alias("page_a"), F.col("src").alias("page_b"))
    return fwd.join(back, on=["page_a", "page_b"], how="left_semi")


def link_distance_from_seed(spark: SparkSession, tables_dir: str, start: str = "Sandbox_Commons") -> DataFrame:
    """Fewest link hops from ``start`` to every page it reaches (0 for the start)."""
    return G.hop_distances(_edges(spark, tables_dir), start).select("title", F.col("hops").cast("int"))


def two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page with a link set: distinct pages reached within one and within two links.

    The (page, reached) pairs are far more than the links and are only counted, tile by tile.
    """
    checkpoint_root(spark)
    adj = union_adjacency(spark, tables_dir).checkpoint()
    numbers, edges = numbered_graph(adj)
    reach = reach_within_two(edges.where("a != b"), numbers.count()).withColumnRenamed("node", "node_id")
    pages = adj.select("title").join(numbers, on="title").join(reach, on="node_id", how="left")
    none = F.lit(0).cast("bigint")
    return pages.select("title", F.coalesce("reach1", none).alias("reach1"), F.coalesce("reach2", none).alias("reach2"))


def link_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles of the undirected link graph per page with at least one edge."""
    numbers, edges = numbered_graph(union_adjacency(spark, tables_dir))
    found = G.triangles_per_node(edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return found.withColumnRenamed("title", "node_id").join(numbers, on="node_id").select("title", "triangles")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components: ``title, component, size``."""
    adj = union_adjacency(spark, tables_dir)
    e = L.distinct_edges(adj)
    nodes = adj.select("title").unionByName(e.select(F.col("dst").alias("title"))).distinct()
    # Both sides of the join are read from checkpoints, so the giant component is split over tasks.
    comp = G.connected_components(e, nodes).checkpoint()
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return comp.join(sizes, on="component").select("title", "component", "size")


def hits_scores(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Hub and authority scores on the union link graph without self-links."""
    e = _edges(spark, tables_dir).where(F.col("src") != F.col("dst"))
    return G.hits(e, rounds)


def title_variant_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that miss a known page only by letter case or Unicode form."""
    checkpoint_root(spark)
    named = named_titles(spark, tables_dir).checkpoint()
    known = named.where("known").select("title")
    link_pages = named.where("not known").select(F.col("title").alias("link"), "linking_pages")
    folded_links = with_fold(link_pages, "link", "key")
    folded_known = with_fold(known, "title", "key")
    matched = folded_links.join(folded_known, on="key").groupBy("link", "linking_pages").agg(
        F.array_sort(F.collect_set("title")).alias("matches")
    )
    return matched.select("link", "matches", "linking_pages")


def personalized_pagerank(spark: SparkSession, tables_dir: str, rounds: int = 20, damping: float = 0.85) -> DataFrame:
    """Topic-sensitive ranks: the random jump returns only to each topic's seed pages."""
    checkpoint_root(spark)
    seeds = read_table(spark, tables_dir, "rank_seeds").select("topic", "title", "weight")
    total = seeds.groupBy("topic").agg(F.sum("weight").alias("total"))
    jump = seeds.join(total, on="topic").select("topic", "title", (F.col("weight") / F.col("total")).alias("p"))
    return topic_ranks(union_adjacency(spark, tables_dir), jump.checkpoint(), rounds, damping)
