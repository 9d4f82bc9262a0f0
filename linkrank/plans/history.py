"""What follows from the order of revisions: how long links stood, and whose work others build on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.ordered import lag_in_time_order, number_in_time_order
from linkrank.operators.propagate import salt_edges
from linkrank.operators.rank import RankGraph, new_store, run_rounds
from linkrank.plans.dump import UNIQUE_CTE, unique_revisions
from linkrank.session import checkpoint_root

# Reference SQL (DuckDB): neighbouring revisions numbered per page and per (page, link); the difference
# of both numbers is the same within a period.
LINK_VALIDITY_PERIODS_SQL = "WITH" + UNIQUE_CTE + """,
v AS (SELECT title, epoch_ms, list_distinct(links) AS links FROM uniq WHERE links IS NOT NULL AND epoch_ms IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY title, epoch_ms ORDER BY encode(rev_id) DESC) = 1),
o AS (SELECT *, row_number() OVER w AS n, lead(epoch_ms) OVER w AS following FROM v WINDOW w AS (PARTITION BY title ORDER BY epoch_ms)),
k AS (SELECT title, epoch_ms, following, n, unnest(links) AS link FROM o),
g AS (SELECT *, n - row_number() OVER (PARTITION BY title, link ORDER BY n) AS island FROM k)
SELECT title, link, min(epoch_ms) AS valid_from, arg_max(struct_pack(f := following), n).f AS valid_to, count(*) AS revisions
FROM g GROUP BY title, link, island
"""


def link_periods(revisions: DataFrame) -> DataFrame:
    """``title, link, valid_from, valid_to, revisions``: when each link stood on each page, without gaps.

    ``revisions`` has ``title, rev_id, epoch_ms, links``; rows with a null among these are left out, and of
    several at one time the greatest ``rev_id`` counts.  ``valid_to`` is the time of the first revision
    without the link, null while it still stands.

    Only changes are followed: a link that appears or vanishes between two neighbouring revisions.  A page with
    many revisions is ordered in parts, and one with many links is spread over them.
    """
    checkpoint_root(revisions.sparkSession)
    complete = revisions.select("title", "rev_id", "epoch_ms", "links").dropna()
    one = complete.groupBy("title", "epoch_ms").agg(F.max_by("links", "rev_id").alias("links")).select(
        "title", "epoch_ms", F.array_distinct("links").alias("links"))
    numbered = number_in_time_order(one, "title", "epoch_ms", "epoch_ms", "place").checkpoint()
    ordered = lag_in_time_order(numbered, "title", "epoch_ms", "place", F.col("links"), "before")
    none = F.array().cast("array<string>")
    before = F.coalesce("before", none)

    def changes(links, here: bool):
        return F.transform(links, lambda x: F.struct(x.alias("link"), F.lit(here).alias("here")))

    events = ordered.select("title", "epoch_ms", "place", F.inline(F.concat(
        changes(F.array_except("links", before), True), changes(F.array_except(before, "links"), False))))
    of_link = Window.partitionBy("title", "link").orderBy("place")
    ends = events.select("*", F.lead(F.struct("epoch_ms", "place")).over(of_link).alias("end")).where("here").checkpoint()
    totals = numbered.groupBy("title").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    return ends.join(totals, on="title").select(
        "title", "link", F.col("epoch_ms").alias("valid_from"), F.col("end.epoch_ms").alias("valid_to"),
        (F.coalesce("end.place", "n") - F.col("place")).alias("revisions"))


def link_validity_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each link stood on each page, so that the link graph of any date can be read off."""
    return link_periods(unique_revisions(spark, tables_dir, links=F.col("links")))


def rank_editors(revisions: DataFrame, rounds: int = 5) -> DataFrame:
    """``editor, rank, votes_received, votes_given`` from ``article_id, rev_id, epoch_ms, editor``.

    An editor who changes an article right after another one gives them a vote.  Rank flows along votes
    by the same rule as along links, in proportion to how often an editor votes for each other.
    """
    checkpoint_root(revisions.sparkSession)
    timed = revisions.where(F.col("editor").isNotNull() & F.col("epoch_ms").isNotNull())
    followed = lag_in_time_order(timed.select("article_id", "rev_id", "epoch_ms", "editor"), "article_id", "epoch_ms", "rev_id",
                                 F.col("editor"), "before")
    # An editor without votes still stands beside a null, so one pass gives all editors.
    pairs = followed.select(F.col("editor").alias("src"), F.when(F.col("before") != F.col("editor"), F.col("before")).alias("dst")).groupBy(
        "src", "dst").agg(F.count(F.lit(1)).alias("votes")).checkpoint()
    votes = pairs.where(F.col("dst").isNotNull())
    given = pairs.groupBy("src").agg(F.sum(F.when(F.col("dst").isNotNull(), F.col("votes")).otherwise(0)).alias("votes_given")).checkpoint()
    received = votes.groupBy(F.col("dst").alias("src")).agg(F.sum("votes").alias("votes_received"))
    shares = votes.join(given, on="src").select("src", "dst", (F.col("votes") / F.col("votes_given")).alias("weight"))
    editors = given.select(F.col("src").alias("title"))
    graph = RankGraph(adjacency=editors, nodes=editors, edges=salt_edges(shares, key="src", target="dst", weight="weight"))
    ranks = run_rounds(graph, rounds, new_store(revisions.sparkSession, None, "editor-ranks"))
    return ranks.withColumnRenamed("title", "src").join(given, on="src").join(received, on="src", how="left").select(
        F.col("src").alias("editor"), "rank", F.coalesce("votes_received", F.lit(0)).alias("votes_received"), "votes_given")


def editor_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Editors ranked by whose work others build on."""
    return rank_editors(unique_revisions(spark, tables_dir))
