"""The link graph with numbered nodes, and the regions it falls into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.cores import core_numbers
from linkrank.operators.numbering import numbered_graph
from linkrank.operators.regions import reachable, strong_groups
from linkrank.plans.dump import PARSED_CTE, union_adjacency
from linkrank.plans.ranking import latest_links_adjacency
from linkrank.session import scratch_dir
from linkrank.sinks.text import write_lines

# Reference SQL (DuckDB): every title and target numbered in code point order.
NUMBERED_LINK_GRAPH_SQL = "WITH" + PARSED_CTE + """,
e AS (SELECT title AS src, unnest(links) AS dst FROM adj),
n AS (SELECT t, row_number() OVER (ORDER BY encode(t)) - 1 AS id FROM (SELECT title AS t FROM adj UNION SELECT dst FROM e))
SELECT n.id AS node_id, n.t AS title,
       coalesce((SELECT list(m.id ORDER BY m.id) FROM e JOIN n m ON m.t = e.dst WHERE e.src = n.t), []::BIGINT[]) AS targets
FROM n
"""


def numbered_link_graph(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The union link graph with nodes numbered from 0 in code point order: ``node_id, title, targets``.

    Also saved as text, the form that graph tools load: ``edges`` holds a line ``from to`` for each
    link, ``nodes`` a line ``number TAB title`` for each page.
    """
    numbers, edges = numbered_graph(union_adjacency(spark, tables_dir))
    out = (out_dir or scratch_dir(spark, "numbered-graph")).rstrip("/")
    write_lines(edges.select(F.concat_ws(" ", "a", "b").alias("value")), f"{out}/edges")
    write_lines(numbers.select(F.concat_ws("\t", "node_id", "title").alias("value")), f"{out}/nodes")
    targets = edges.groupBy(F.col("a").alias("node_id")).agg(F.sort_array(F.collect_list("b")).alias("targets"))
    return numbers.join(targets, on="node_id", how="left").select(
        "node_id", "title", F.coalesce("targets", F.array().cast("array<bigint>")).alias("targets"))


def link_regions(adj: DataFrame) -> DataFrame:
    """``title, component, size, region`` of every title and link target of ``adj (title, links)``.

    Pages that can be reached from one another by links form a component, named by its smallest title.
    The largest one is the ``core``; ``in`` pages lead to it, it leads to ``out`` pages.
    """
    numbers, edges = numbered_graph(adj)
    groups = strong_groups(edges)
    # Numbers follow the titles, so the smallest number of a group has its smallest title.
    nodes = numbers.join(groups.withColumnRenamed("node", "node_id"), on="node_id", how="left").select(
        "node_id", "title", F.coalesce("group", "node_id").alias("group")).checkpoint()
    sizes = nodes.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("node_id", "title")).alias("least")).checkpoint()
    largest = sizes.orderBy(F.desc("size"), "least.node_id").select("group").first()
    core = nodes.where(F.col("group") == (largest["group"] if largest else None)).select(F.col("node_id").alias("node")).checkpoint()
    after = reachable(edges, core).withColumn("after", F.lit(True))
    before = reachable(edges.select(F.col("b").alias("a"), F.col("a").alias("b")), core).withColumn("before", F.lit(True))
    placed = nodes.join(sizes, on="group").withColumnRenamed("node_id", "node").join(after, on="node", how="left").join(before, on="node", how="left")
    region = F.when(F.col("after") & F.col("before"), "core").when(F.col("before"), "in").when(F.col("after"), "out").otherwise("other")
    return placed.select("title", F.col("least.title").alias("component"), "size", region.alias("region"))


def link_graph_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages readers can reach from one another by current links, and what leads into or out of that core."""
    return link_regions(latest_links_adjacency(spark, tables_dir))


def link_core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each page lies in the heart of the link graph: ``title, neighbours, core``.

    A page of core k belongs to a set of pages that each have k or more neighbours within it.
    """
    numbers, edges = numbered_graph(union_adjacency(spark, tables_dir))
    cores = core_numbers(edges).withColumnRenamed("node", "node_id")
    none = F.lit(0).cast("bigint")
    return numbers.join(cores, on="node_id", how="left").select(
        "title", F.coalesce("neighbours", none).alias("neighbours"), F.coalesce("core", none).alias("core"))
