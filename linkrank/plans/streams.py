"""Streaming jobs run over the feed table, returning their final tables.

Each job streams the feed file(s) of the tables folder through the exactly-once
revision stage and its own downstream stream (``availableNow``: everything that
has arrived), then reads the table the stream maintains.  Passing the same
``base`` folder again resumes from the checkpoints instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.operators.ordered import lag_in_time_order, sessions_in_time_order
from linkrank.operators.incremental import GrowingRankGraph
from linkrank.operators.rank import attach_links
from linkrank.plans.dump import union_adjacency
from linkrank.plans.feed import FEED, FEED_COLUMNS, FIRST_ARRIVALS_CTE, read_feed
from linkrank.plans.ranking import _STATE_CTE, pagerank_rounds, snapshot_state
from linkrank.session import scratch_dir
from linkrank.streaming import feed_streams as S


# Reference SQL (DuckDB): the edits of each hour once the whole feed is known.
STREAM_HOURLY_EDITS_SQL = "WITH" + FIRST_ARRIVALS_CTE + """,
w AS (SELECT *, epoch_ms - epoch_ms % 3600000 AS s FROM f
      WHERE epoch_ms IS NOT NULL AND floor(epoch_us(arrival_ts) / 1000) - epoch_ms <= 7200000)
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 3600000) * 1000) AS window_end, count(*) AS revisions,
       count(DISTINCT article_id) AS articles, count(DISTINCT user_name) AS editors
FROM w GROUP BY s
"""

# The saved ranks already have a table f, so the feed is called e here.
STREAM_PATROL_QUEUE_SQL = "WITH" + _STATE_CTE + "," + FIRST_ARRIVALS_CTE.replace("f AS (", "e AS (") + """,
p AS (SELECT title, max(rank) AS rank FROM s GROUP BY title),
r AS (SELECT make_timestamp(epoch_us(arrival_ts) // 3600000000 * 3600000000) AS window_start, rev_id, e.title, user_name, coalesce(p.rank, 0.15) AS rank
      FROM e LEFT JOIN p ON p.title = e.title)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY rank DESC, rev_id) AS position,
       rev_id, title, user_name, rank::DOUBLE AS rank
FROM r
"""


def start_revision_stage(spark: SparkSession, tables_dir: str, base: str | None = None,
                         files_per_trigger: int | None = None):
    """Run the exactly-once revision stage over the feed; returns (base, feed schema)."""
    base = (base or scratch_dir(spark, "feed-stream")).rstrip("/")
    schema = read_feed(spark, tables_dir).schema
    # A pattern, since the table may be one file or a folder that receives files.
    feed = S.feed_stream(spark, f"{tables_dir.rstrip('/')}/{FEED}.parquet*", schema, files_per_trigger=files_per_trigger)
    S.run(S.start_dedup(feed, base))
    return base, schema


def revision_table(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    published = S.read_revisions(spark, base)
    return S.with_event_time(spark.createDataFrame([], schema) if published is None else published)


def stream_revision_dedup(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """The at-least-once feed as an exactly-once revision table, one row per rev_id."""
    base, schema = start_revision_stage(spark, tables_dir, base)
    return revision_table(spark, base, schema).select(*FEED_COLUMNS)


def stream_article_edit_counts(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Running per-article revision counts from the stream, as currently served."""
    base, schema = start_revision_stage(spark, tables_dir, base)
    S.run(S.start_article_counts(spark, base, schema))
    return S.read_upsert_log(spark, base, "article_counts", ["article_id"]).select(
        "article_id", "revisions", "last_arrival"
    )


def stream_hourly_edits(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Edits per UTC hour, rows over two hours late left out.

    An hour is written to ``<base>/hourly_edits`` once, when it can no longer change; the hours still
    open at the end of the feed are counted as they stand.
    """
    base, schema = start_revision_stage(spark, tables_dir, base)
    S.run(S.start_hourly_edits(spark, base, schema))
    return S.hourly_edits(spark, base, schema).so_far()


def stream_patrol_queue(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Live edits of each hour in the order to review them: those of pages with a high saved rank first.

    Late edits and those without a readable time count in the hour in which they arrive.  An hour is
    written to ``<base>/patrol_queue`` once, when it is over; the hour still open is ordered as it stands.
    """
    base, schema = start_revision_stage(spark, tables_dir, base)
    ranks = snapshot_state(spark, tables_dir).groupBy("title").agg(F.max("rank").alias("rank")).checkpoint()
    S.run(S.start_patrol_queue(spark, base, schema, ranks))
    return S.patrol_queue(spark, base, schema, ranks).so_far()


def stream_late_quarantine(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Revisions set aside for an unreadable time or arriving over two hours late."""
    base, schema = start_revision_stage(spark, tables_dir, base)
    S.run(S.start_late_quarantine(spark, base, schema))
    q = S.read_table_or_none(spark, f"{base}/late_quarantine")
    return q if q is not None else S.late_rows(revision_table(spark, base, schema))


def stream_editor_sessions(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Editing sessions per editor: runs of on-time revisions at most 30 minutes apart."""
    base, schema = start_revision_stage(spark, tables_dir, base)
    S.run(S.start_on_time_edits(spark, base, schema))
    return editor_sessions(S.on_time_edits(spark, base, schema))


def editor_sessions(edits: DataFrame) -> DataFrame:
    """Sessions of a table of edits; an editor's hours are put in order in parallel."""
    keyed = edits.withColumn("editor", S.editor_column()).where(F.col("editor").isNotNull())
    runs = sessions_in_time_order(keyed, "editor", "epoch_ms", S.SESSION_GAP_MS)
    return runs.select(
        "editor",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("end_ms").alias("session_end"),
        F.col("rows").cast("bigint").alias("revisions"),
    )


def stream_latest_links_upsert(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Each page's current link list, upserted from the stream; older revisions never win."""
    base, schema = start_revision_stage(spark, tables_dir, base)
    S.run(S.start_latest_links(spark, base, schema))
    return S.read_latest_links(spark, base).select("title", "article_id", "rev_id", "epoch_ms", "links")


def link_churn(candidates: DataFrame) -> DataFrame:
    """Links added and removed by each revision against the article's previous one."""
    cur = F.array_distinct("links")
    with_prev = lag_in_time_order(candidates.select("rev_id", "article_id", "epoch_ms", "links"),
                                  "article_id", "epoch_ms", "rev_id", cur, "prev")
    staged = with_prev.select(
        "rev_id", "article_id", cur.alias("cur"), F.coalesce("prev", F.array().cast("array<string>")).alias("prev")
    )
    return staged.select(
        "rev_id", "article_id",
        F.array_sort(F.array_except("cur", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "cur")).alias("removed"),
    )


def stream_link_churn(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Per revision with links and a valid time: links added and removed."""
    base, schema = start_revision_stage(spark, tables_dir, base)
    return link_churn(S.latest_link_candidates(revision_table(spark, base, schema)))


def stream_incremental_rank(spark: SparkSession, tables_dir: str, base: str | None = None,
                            rounds_per_batch: int = 2) -> DataFrame:
    """Keep ranks current as streamed edits add links to the union link sets.

    Starts from the dump's five-round ranking.  Each micro-batch appends only the
    edges that are new, updates the out-degrees they change, and runs
    ``rounds_per_batch`` rounds warm-started from the current ranks over the
    laid-out dump graph plus the new edges -- no round is rerun from 1.0 and
    the dump graph is never laid out again.  State lives in
    ``<base>/incremental_rank``; a replayed batch overwrites its own entries.
    """
    base, schema = start_revision_stage(spark, tables_dir, base)
    seed_adj = union_adjacency(spark, tables_dir)
    seed = pagerank_rounds(spark, tables_dir, out_dir=f"{base}/seed_ranks", mode="resume")
    graph = GrowingRankGraph(spark, seed_adj, seed, f"{base}/incremental_rank")

    def step(batch: DataFrame, batch_id: int) -> None:
        graph.apply(batch.select("title", "links"), batch_id, rounds_per_batch)

    revs = S.revisions_stream(spark, base, schema)
    q = (revs.writeStream.foreachBatch(step).option("checkpointLocation", f"{base}/_checkpoints/incremental_rank")
         .trigger(availableNow=True).start())
    S.run(q)
    return attach_links(graph.ranks(), graph.adjacency())
