"""Revisions that arrive file by file, and what page moves among them leave behind."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.dump import ISO_EPOCH_MS_SQL, UNIQUE_CTE
from linkrank.plans.revision_table import merge_feed, revision_table_ingest
from linkrank.session import checkpoint_root, make_folder, move_folder, scratch_dir, subfolders
from linkrank.sources.tables import read_table
from linkrank.streaming import feed_streams as S

FEED_FILES = "feed_files"
COLUMNS = ["rev_id", "file_name", "event_id", "article_id", "title", "ts_raw", "epoch_ms", "user_name", "user_id", "links",
           "arrival_ts"]
FIRST_ROW = ("file_name", "arrival_ts", "row_id")

# Reference SQL (DuckDB): the first row of each revision over all files.
_BY_FILE_CTE = """
d AS (SELECT *, """ + ISO_EPOCH_MS_SQL.format(c="ts_raw") + """ AS epoch_ms FROM feed_files
      QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY encode(file_name), arrival_ts, row_id) = 1)"""

REVISIONS_BY_FILE_SQL = "WITH" + _BY_FILE_CTE + """
SELECT rev_id, file_name, event_id, article_id, title, ts_raw, epoch_ms, user_name, user_id, links,
       make_timestamp(epoch_us(arrival_ts)) AS arrival_ts
FROM d
"""

STALE_LINKS_SQL = "WITH" + UNIQUE_CTE + "," + _BY_FILE_CTE + """,
v AS (SELECT rev_id, article_id, title, epoch_ms, links FROM uniq WHERE rev_id NOT IN (SELECT rev_id::VARCHAR FROM d)
      UNION ALL SELECT rev_id::VARCHAR, article_id::VARCHAR, title, epoch_ms, links FROM d),
w AS (SELECT * FROM v WHERE epoch_ms IS NOT NULL),
now AS (SELECT article_id, title FROM w QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY epoch_ms DESC, encode(rev_id) DESC) = 1),
latest AS (SELECT article_id, links FROM w WHERE links IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY epoch_ms DESC, encode(rev_id) DESC) = 1),
e AS (SELECT article_id, unnest(list_distinct(links)) AS link FROM latest),
old AS (SELECT DISTINCT article_id, title FROM w WHERE title NOT IN (SELECT title FROM now))
SELECT e.article_id, a.title, e.link, old.article_id AS moved_id, b.title AS new_title
FROM e JOIN old ON old.title = e.link JOIN now a ON a.article_id = e.article_id JOIN now b ON b.article_id = old.article_id
"""


def lay_out(rows: DataFrame, folder: str) -> list[str]:
    """Write the rows of each ``file_name`` to a folder of its own; returns the folders in the order of the names.

    A large file becomes several parts of its folder, so no task has to write it whole.
    """
    (rows.withColumn("delivery", F.col("file_name")).repartitionByRange("file_name", "row_id")
     .write.partitionBy("delivery").parquet(folder))
    return sorted(subfolders(rows.sparkSession, folder), key=unquote)


def take_in(spark: SparkSession, base: str, schema) -> None:
    """Add the revisions of files delivered to ``<base>/inbox`` since the last time, then stop."""
    feed = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{base}/inbox")
    S.run(S.start_dedup(feed, base, first=FIRST_ROW))


def stream_revision_dedup_by_file(spark: SparkSession, tables_dir: str, base: str | None = None, files_per_run: int = 1) -> DataFrame:
    """The feed's files as an exactly-once revision table: each revision's first row by file name.

    Files are delivered to ``<base>/inbox`` in the order of their names.  After every ``files_per_run``
    files the stream stops, and it resumes from its saved progress for the next.  Where it stops changes
    nothing, nor does a file delivered twice.  Called again with the same ``base``, it delivers the files
    that have come since.
    """
    base = (base or scratch_dir(spark, "feed-files")).rstrip("/")
    feed = read_table(spark, tables_dir, FEED_FILES)
    inbox, aside = f"{base}/inbox", f"{base}/_laid_out/{uuid.uuid4().hex}"
    make_folder(spark, inbox)
    here = subfolders(spark, inbox)
    if here:
        take_in(spark, base, feed.schema)
    waiting = [f for f in lay_out(feed, aside) if f not in set(here)]
    for start in range(0, len(waiting), files_per_run):
        for name in waiting[start:start + files_per_run]:
            move_folder(spark, f"{aside}/{name}", f"{inbox}/{name}")
        take_in(spark, base, feed.schema)
    published = S.read_revisions(spark, base)
    return S.with_event_time(feed.limit(0) if published is None else published).select(*COLUMNS)


def stale_links(revisions: DataFrame) -> DataFrame:
    """``article_id, title, link, moved_id, new_title``: links to a title that its page no longer has.

    ``revisions`` has ``rev_id, article_id, title, epoch_ms, links``; those without a time are left out.
    A title is old if some article had it and none has it now, so a title taken over by another article
    is not.  An old title that several articles had gives a row for each.
    """
    checkpoint_root(revisions.sparkSession)
    timed = revisions.where(F.col("epoch_ms").isNotNull())
    order = F.struct("epoch_ms", "rev_id")
    linked = F.when(F.col("links").isNotNull(), order)
    articles = timed.groupBy("article_id").agg(F.max_by("title", order).alias("title"), F.max_by("links", linked).alias("links")).checkpoint()
    current = articles.select("article_id", F.col("title").alias("new_title"))
    held = timed.select("article_id", F.col("title").alias("link")).distinct()
    old = held.join(current.select(F.col("new_title").alias("link")), on="link", how="left_anti")
    moved = old.join(current, on="article_id").select("link", F.col("article_id").alias("moved_id"), "new_title")
    # Read from a checkpoint, so that the many links to one old title are split over tasks.
    links = articles.select("article_id", "title", F.explode(F.array_distinct("links")).alias("link"))
    return links.join(moved, on="link").select("article_id", "title", "link", "moved_id", "new_title")


def stale_links_after_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that still use the old title of a moved page, which splits its rank over two nodes."""
    dump = revision_table_ingest(spark, tables_dir).withColumn("source", F.lit("dump"))
    return stale_links(merge_feed(dump, stream_revision_dedup_by_file(spark, tables_dir)).checkpoint())
