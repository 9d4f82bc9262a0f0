"""Jobs over the live revision feed read as a table (the streaming versions are in
:mod:`linkrank.streaming`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.times import epoch_ms_from_timestamp, iso_utc_from_epoch_ms, parse_iso8601_ms
from linkrank.operators import links as L
from linkrank.operators.rank import attach_links
from linkrank.plans.dump import ISO_EPOCH_MS_SQL, PARSED_CTE, wide_revisions
from linkrank.plans.ranking import ROUNDS, _final_sql, pagerank_history, rank_graph_job, rank_history_job
from linkrank.session import scratch_dir
from linkrank.sources.tables import read_table

FEED = "revision_feed"
FEED_COLUMNS = ["rev_id", "event_id", "article_id", "title", "ts_raw", "epoch_ms", "user_name", "user_id", "links",
                "arrival_ts"]


# Reference SQL (DuckDB) for the feed's arrival times as floored epoch
# milliseconds and UTC text.
TIMESTAMP_ISO_UTC_SQL = r"""
SELECT event_id, ms AS epoch_ms, strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%SZ') AS iso_utc
FROM (SELECT event_id, floor(epoch_us(arrival_ts) / 1000)::BIGINT AS ms FROM revision_feed)
"""


# Reference SQL (DuckDB) for the feed's revision times on the epoch-ms axis.
TIMESTAMP_EPOCH_MS_SQL = "SELECT event_id, ts_raw, " + ISO_EPOCH_MS_SQL.format(c="ts_raw") + " AS epoch_ms FROM revision_feed"


# Reference SQL (DuckDB): the feed once per rev_id, earliest arrival first.
FIRST_ARRIVALS_CTE = """
fa AS (SELECT * FROM revision_feed QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY arrival_ts, event_id) = 1),
f AS (SELECT *, """ + ISO_EPOCH_MS_SQL.format(c="ts_raw") + """ AS epoch_ms FROM fa)"""

NEW_TITLES_IN_FEED_SQL = "WITH" + PARSED_CTE + "," + FIRST_ARRIVALS_CTE + """
SELECT title, arg_min(article_id, (arrival_ts, event_id)) AS article_id, count(*) AS revisions
FROM f WHERE title NOT IN (SELECT title FROM parsed) GROUP BY title
"""

HOT_ARTICLES_LAST_DAY_SQL = "WITH" + FIRST_ARRIVALS_CTE + """,
t AS (SELECT * FROM f WHERE epoch_ms IS NOT NULL),
d AS (SELECT * FROM t WHERE epoch_ms > (SELECT max(epoch_ms) FROM t) - 86400000),
a AS (SELECT article_id, count(*) AS revisions, arg_max(title, (epoch_ms, rev_id)) AS title FROM d GROUP BY article_id)
SELECT row_number() OVER (ORDER BY revisions DESC, article_id)::INTEGER AS position, article_id, revisions, title
FROM a ORDER BY revisions DESC, article_id LIMIT 10
"""

STREAM_LATEST_LINKS_SQL = "WITH" + FIRST_ARRIVALS_CTE + """
SELECT title, arg_max(article_id, (epoch_ms, rev_id)) AS article_id, max((epoch_ms, rev_id))[2] AS rev_id,
       max(epoch_ms) AS epoch_ms, list_sort(list_distinct(arg_max(links, (epoch_ms, rev_id)))) AS links
FROM f WHERE links IS NOT NULL AND epoch_ms IS NOT NULL GROUP BY title
"""

STREAM_LINK_CHURN_SQL = "WITH" + FIRST_ARRIVALS_CTE + """,
c AS (
  SELECT rev_id, article_id, list_distinct(links) AS cur,
         coalesce(lag(list_distinct(links)) OVER (PARTITION BY article_id ORDER BY epoch_ms, rev_id), []::VARCHAR[]) AS prev
  FROM f WHERE links IS NOT NULL AND epoch_ms IS NOT NULL)
SELECT rev_id, article_id,
       list_sort(list_filter(cur, lambda x: NOT list_contains(prev, x))) AS added,
       list_sort(list_filter(prev, lambda x: NOT list_contains(cur, x))) AS removed
FROM c
"""


PAGERANK_WITH_FEED_SQL = (
    "WITH" + PARSED_CTE + "," + FIRST_ARRIVALS_CTE + ",\n"
    "allrev AS (SELECT title, links FROM parsed UNION ALL SELECT title, links FROM f),\n"
    "occ2 AS (SELECT title AS src, unnest(CASE WHEN len(links) = 0 THEN [NULL::VARCHAR] ELSE links END) AS dst "
    "FROM allrev WHERE links IS NOT NULL),\n"
    "adj2 AS (SELECT src AS title, coalesce(list_sort(list_distinct(list(dst) FILTER (WHERE dst IS NOT NULL))), "
    "[]::VARCHAR[]) AS links FROM occ2 GROUP BY src)" + _final_sql("adj2", 5)
)


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED)


def first_arrival_order() -> Column:
    return F.struct("arrival_ts", "event_id")


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per rev_id: the earliest arrival, ties by smallest event_id; adds epoch_ms.

    Replays and producer retries collapse here.  The min-by aggregation is
    partial on the map side, so a revision repeated many times is still one row
    per task before the shuffle.
    """
    cols = [c for c in feed.columns if c != "rev_id"]
    best = F.min_by(F.struct(*cols), first_arrival_order())
    return feed.groupBy("rev_id").agg(best.alias("r")).select("rev_id", "r.*").withColumn(
        "epoch_ms", parse_iso8601_ms("ts_raw")
    )


def deduplicated_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_arrivals(read_feed(spark, tables_dir)).select(*FEED_COLUMNS)


def timestamp_epoch_ms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's revision times, mixed Z and offset forms, on one epoch-ms axis."""
    feed = read_feed(spark, tables_dir).select("event_id", "ts_raw")
    return feed.select("event_id", "ts_raw", parse_iso8601_ms("ts_raw").alias("epoch_ms"))


def timestamp_iso_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's arrival times as floored epoch ms and UTC text, whatever the session zone."""
    feed = read_feed(spark, tables_dir).select("event_id", "arrival_ts")
    ms = epoch_ms_from_timestamp("arrival_ts")
    return feed.select("event_id", ms.alias("epoch_ms")).withColumn("iso_utc", iso_utc_from_epoch_ms("epoch_ms"))


def new_titles_in_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles edited in the feed that never appear as a revision title in the dump."""
    feed = deduplicated_feed(spark, tables_dir)
    per_title = feed.groupBy("title").agg(
        F.min_by("article_id", F.struct("arrival_ts", "event_id")).alias("article_id"),
        F.count(F.lit(1)).alias("revisions"),
    )
    known = wide_revisions(spark, tables_dir).select("title").distinct()
    return per_title.join(known, on="title", how="left_anti")


def hot_articles_last_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` articles with most revisions in the final day of the feed."""
    feed = deduplicated_feed(spark, tables_dir).where(F.col("epoch_ms").isNotNull())
    end = feed.agg(F.max("epoch_ms")).first()[0]
    if end is None:
        end = 0
    day = feed.where((F.col("epoch_ms") > F.lit(end - 86_400_000)) & (F.col("epoch_ms") <= F.lit(end)))
    per = day.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.max_by("title", F.struct("epoch_ms", "rev_id")).alias("title"),
    )
    top = per.orderBy(F.col("revisions").desc(), F.col("article_id").asc()).limit(k)
    w = Window.orderBy(F.col("revisions").desc(), F.col("article_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "article_id", "revisions", "title")


def links_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, links``: the link sets of dump and stream revisions together."""
    dump_revs = wide_revisions(spark, tables_dir).select("title", "links")
    feed_revs = deduplicated_feed(spark, tables_dir).select("title", "links")
    return L.adjacency(L.link_occurrences(dump_revs.unionByName(feed_revs)))


def pagerank_with_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the union of dump and stream link sets (five rounds)."""
    return rank_graph_job(spark, links_with_feed(spark, tables_dir), ROUNDS, write_text=False)


def rank_run_overwrite(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the saved ranking of the dump by two rounds over dump and feed, then read the folder back."""
    out = (out_dir or scratch_dir(spark, "replaced-ranking")).rstrip("/")
    pagerank_history(spark, tables_dir, out_dir=out)
    adj = links_with_feed(spark, tables_dir)
    rank_history_job(spark, adj, 2, out, mode="overwrite")
    held = spark.read.parquet(f"{out}/state").select(F.col("iteration").cast("int"), "title", "rank")
    return attach_links(held, adj)
