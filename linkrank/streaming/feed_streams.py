"""Streaming jobs on the revision feed.

Every job is started with :func:`run`, which waits for it when the trigger is
``availableNow`` (process what has arrived, then stop).  Progress lives in the
checkpoint folder, so starting the same job again resumes where it stopped.

Folder layout under a job folder ``<base>``::

    <base>/revisions/batch_id=<n> exactly-once revision stream, by micro-batch
    <base>/<job>                each downstream job's table
    <base>/_checkpoints/<job>   each stream's progress and state
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from linkrank.functions.times import parse_iso8601_ms
from linkrank.operators.ordered import number_in_order
from linkrank.operators.rank import DAMPING, teleport
from linkrank.session import make_folder, move_folder, path_exists
from linkrank.streaming.closed_hours import HourlyTable

LATENESS_MS = 2 * 3600 * 1000
SESSION_GAP_MS = 30 * 60 * 1000


def feed_schema(spark: SparkSession, sample_path: str) -> StructType:
    return spark.read.parquet(sample_path).schema


def feed_stream(spark: SparkSession, folder: str, schema: StructType, pattern: str = "*.parquet",
                files_per_trigger: int | None = None) -> DataFrame:
    """The feed files of ``folder`` matching ``pattern`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def run(query: StreamingQuery) -> None:
    query.awaitTermination()


# Stage 1: exactly-once revisions ----------------------------------------------------

FIRST_ARRIVAL = ("arrival_ts", "event_id")


def new_revisions(batch: DataFrame, published: DataFrame | None, first: tuple[str, ...] = FIRST_ARRIVAL) -> DataFrame:
    """One row per rev_id of ``batch`` that ``published`` lacks: the least by the columns ``first``.

    Published ids are read within the batch's own id range only.  Ids grow with time, so
    row groups of older revisions are skipped, unless the batch repeats an old one.  A null
    rev_id counts as one revision.
    """
    cols = [c for c in batch.columns if c != "rev_id"]
    least = F.min_by(F.struct(*cols), F.struct(*first))
    rows = batch.groupBy("rev_id").agg(least.alias("r")).select("rev_id", "r.*").select(*batch.columns)
    if published is None:
        return rows
    low, high = batch.agg(F.min("rev_id"), F.max("rev_id")).first()
    in_range = F.col("rev_id").isNull() | F.col("rev_id").between(F.lit(low), F.lit(high))
    ids = batch.select(F.col("rev_id").alias("batch_rev")).distinct()
    repeated = published.where(in_range).select(F.col("rev_id").alias("known_rev")).join(
        ids, F.col("known_rev").eqNullSafe(F.col("batch_rev")), "left_semi")
    return rows.join(repeated, F.col("rev_id").eqNullSafe(F.col("known_rev")), "left_anti")


def publish_batch(batch: DataFrame, batch_id: int, base: str, first: tuple[str, ...] = FIRST_ARRIVAL) -> None:
    """Add the new revisions of a micro-batch to ``<base>/revisions``, all at once or not at all.

    They are written aside and moved in when complete.  A batch that is replayed after it was
    published is left as it is, so jobs that follow the folder never see a file change.
    """
    spark, target = batch.sparkSession, f"{base}/revisions/batch_id={batch_id}"
    if path_exists(spark, target):
        return
    aside = f"{base}/_unpublished/batch_id={batch_id}"
    new_revisions(batch, read_revisions(spark, base), first).write.mode("overwrite").parquet(aside)
    move_folder(spark, aside, target)


def start_dedup(feed: DataFrame, base: str, trigger_now: bool = True, first: tuple[str, ...] = FIRST_ARRIVAL) -> StreamingQuery:
    """Append each revision of the feed to ``<base>/revisions`` once, whatever the feed repeats.

    Of rows that arrive together for one revision, the least by the columns ``first`` is kept.
    """
    make_folder(feed.sparkSession, f"{base}/revisions")
    writer = (feed.writeStream.foreachBatch(lambda batch, batch_id: publish_batch(batch, batch_id, base, first))
              .option("checkpointLocation", f"{base}/_checkpoints/revisions"))
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_revisions(spark: SparkSession, base: str) -> DataFrame | None:
    """The revisions published so far, or None before the first batch."""
    try:
        return spark.read.option("recursiveFileLookup", True).parquet(f"{base}/revisions")
    except AnalysisException:
        return None


def revisions_stream(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """The published revisions as a stream, with epoch_ms and event_ts added."""
    s = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{base}/revisions")
    return with_event_time(s)


def with_event_time(df: DataFrame) -> DataFrame:
    ms = parse_iso8601_ms("ts_raw")
    return df.withColumn("epoch_ms", ms).withColumn("event_ts", F.timestamp_millis(F.col("epoch_ms")))


def delay_ms() -> F.Column:
    arrival_ms = F.unix_millis("arrival_ts")
    return arrival_ms - F.col("epoch_ms")


def on_time(df: DataFrame) -> DataFrame:
    """Revisions with a valid time that arrived at most two hours after it."""
    return df.where(F.col("epoch_ms").isNotNull() & (delay_ms() <= LATENESS_MS))


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _file_sink(df: DataFrame, base: str, name: str, trigger_now: bool, mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.format("parquet").option("path", f"{base}/{name}")
              .option("checkpointLocation", f"{base}/_checkpoints/{name}").outputMode(mode))
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


SNAPSHOT_EVERY = 50


def _upsert_log_sink(df: DataFrame, base: str, name: str, trigger_now: bool, keys: list[str],
                     order: F.Column | None = None) -> StreamingQuery:
    """Write each micro-batch's changed rows under ``<name>/batch_id=<n>``.

    A replayed batch overwrites its own folder, so a restart never adds rows
    twice.  Every ``SNAPSHOT_EVERY`` batches the current table is also written to
    ``<name>_snapshots/upto=<n>``, so a reader folds one snapshot plus the
    batches after it instead of the whole log.
    """
    path = f"{base}/{name}"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % SNAPSHOT_EVERY == 0:
            current = read_upsert_log(batch.sparkSession, base, name, keys, order, upto=batch_id)
            current.write.mode("overwrite").parquet(f"{base}/{name}_snapshots/upto={batch_id}")

    writer = (df.writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", f"{base}/_checkpoints/{name}").outputMode("update"))
    if trigger_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_upsert_log(spark: SparkSession, base: str, name: str, keys: list[str], order: F.Column | None = None,
                    upto: int | None = None) -> DataFrame | None:
    """The table an upsert log describes: per key, the row of the latest batch (or,
    with ``order``, the row greatest by it), starting from the newest snapshot."""
    log = read_table_or_none(spark, f"{base}/{name}")
    if log is None:
        return None
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    snaps = read_table_or_none(spark, f"{base}/{name}_snapshots")
    if snaps is not None:
        bound = snaps if upto is None else snaps.where(F.col("upto") < upto)
        last = bound.agg(F.max("upto")).first()[0]
        if last is not None:
            snap = snaps.where(F.col("upto") == last).drop("upto").withColumn("batch_id", F.lit(last).cast("int"))
            log = snap.unionByName(log.where(F.col("batch_id") > last).withColumn("batch_id", F.col("batch_id").cast("int")))
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    rank = order if order is not None else F.col("batch_id")
    latest = F.max_by(F.struct(*cols), rank)
    return log.groupBy(*keys).agg(latest.alias("r")).select(*keys, "r.*")


# Downstream jobs -----------------------------------------------------------------------


def start_article_counts(spark: SparkSession, base: str, schema: StructType, trigger_now: bool = True):
    """Running per-article revision counts and last arrival, kept in an upsert log."""
    revs = revisions_stream(spark, base, schema)
    counts = revs.groupBy("article_id").agg(
        F.count(F.lit(1)).alias("revisions"), F.max("arrival_ts").alias("last_arrival")
    )
    return _upsert_log_sink(counts, base, "article_counts", trigger_now, ["article_id"])


def _batch_log(df: DataFrame, base: str, name: str, trigger_now: bool,
               then: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Append each micro-batch's rows as ``<name>/batch_id=<n>``; a replayed batch replaces its own.

    ``then`` is called with the rows once they are written.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{base}/{name}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        if then:
            then(batch.sparkSession.read.schema(batch.schema).parquet(path))

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{base}/_checkpoints/{name}")
    return (writer.trigger(availableNow=True) if trigger_now else writer).start()


def hourly_counts(edits: DataFrame) -> DataFrame:
    """Per hour of revision time: revisions, distinct articles and distinct editors."""
    hour = F.window("event_ts", "1 hour").alias("w")
    per_edit = edits.groupBy(hour, "article_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return per_edit.groupBy("w").agg(
        F.sum("n").alias("revisions"),
        F.count_distinct("article_id").alias("articles"),
        F.count_distinct("user_name").alias("editors"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "revisions", "articles",
             "editors")


def start_on_time_edits(spark: SparkSession, base: str, schema: StructType, trigger_now: bool = True,
                        then: Callable[[DataFrame], None] | None = None):
    """Keep who edited what and when, for every revision that arrived within two hours.

    Whether a revision counts depends on its own delay alone.  No watermark on revision time
    is involved, so one revision dated in the future cannot close the hours before it.
    """
    edits = on_time(revisions_stream(spark, base, schema)).select(
        "article_id", "user_id", "user_name", "event_ts", "epoch_ms", "arrival_ts")
    return _batch_log(edits, base, "on_time_edits", trigger_now, then)


def on_time_edits(spark: SparkSession, base: str, schema: StructType) -> DataFrame:
    """What ``start_on_time_edits`` has kept so far; empty before its first batch."""
    kept = read_table_or_none(spark, f"{base}/on_time_edits")
    if kept is None:
        kept = on_time(with_event_time(spark.createDataFrame([], schema)))
    return kept.select("article_id", "user_id", "user_name", "event_ts", "epoch_ms")


def hourly_edits(spark: SparkSession, base: str, schema: StructType) -> HourlyTable:
    """Edits per hour of revision time; an hour closes when later edits could only be over two hours late."""
    return HourlyTable(spark, base, "hourly_edits", lambda: on_time_edits(spark, base, schema), "event_ts", hourly_counts, LATENESS_MS)


def start_hourly_edits(spark: SparkSession, base: str, schema: StructType, trigger_now: bool = True):
    """Keep the on-time edits and write each hour's counts once it can no longer change."""
    return start_on_time_edits(spark, base, schema, trigger_now, hourly_edits(spark, base, schema).close)


def ordered_for_patrol(edits: DataFrame, ranks: DataFrame) -> DataFrame:
    """Edits of each hour of arrival, those of the highest ranked pages first, ties by ``rev_id``.

    ``ranks`` has one row ``title, rank`` per page; a page without one has the rank of a page that
    nothing links to.
    """
    rank = F.coalesce("rank", F.lit(teleport(DAMPING)))
    ranked = edits.join(ranks, on="title", how="left").select(
        F.window("arrival_ts", "1 hour").start.alias("window_start"), "rev_id", "title", "user_name", rank.alias("rank"))
    return number_in_order(ranked, "window_start", [F.desc("rank"), F.asc("rev_id")], "position").select(
        "window_start", "position", "rev_id", "title", "user_name", "rank")


def patrol_queue(spark: SparkSession, base: str, schema: StructType, ranks: DataFrame) -> HourlyTable:
    """The order in which to review the edits of each hour of arrival."""

    def edits() -> DataFrame:
        published = read_revisions(spark, base)
        return spark.createDataFrame([], schema) if published is None else published

    return HourlyTable(spark, base, "patrol_queue", edits, "arrival_ts", lambda new: ordered_for_patrol(new, ranks))


def start_patrol_queue(spark: SparkSession, base: str, schema: StructType, ranks: DataFrame, trigger_now: bool = True):
    """Put each hour's edits in order for review once the hour is over."""
    queue = patrol_queue(spark, base, schema, ranks)
    writer = (revisions_stream(spark, base, schema).writeStream.foreachBatch(lambda batch, _: queue.close(batch))
              .option("checkpointLocation", f"{base}/_checkpoints/patrol_queue"))
    return (writer.trigger(availableNow=True) if trigger_now else writer).start()


def late_rows(df: DataFrame) -> DataFrame:
    bad = F.col("epoch_ms").isNull()
    late = ~bad & (delay_ms() > LATENESS_MS)
    return df.where(bad | late).select(
        "rev_id", "event_id", "ts_raw", "arrival_ts",
        F.when(bad, F.lit("bad_time")).otherwise(F.lit("late")).alias("reason"),
        F.when(~bad, delay_ms()).alias("delay_ms"),
    )


def start_late_quarantine(spark: SparkSession, base: str, schema: StructType, trigger_now: bool = True):
    """Set aside revisions with unreadable times or arriving over two hours late."""
    return _file_sink(late_rows(revisions_stream(spark, base, schema)), base, "late_quarantine", trigger_now)


def editor_column() -> F.Column:
    return F.coalesce(F.col("user_id").cast("string"), F.col("user_name"))


def latest_link_candidates(df: DataFrame) -> DataFrame:
    return df.where(F.col("links").isNotNull() & F.col("epoch_ms").isNotNull())


def start_latest_links(spark: SparkSession, base: str, schema: StructType, trigger_now: bool = True):
    """Per title, the link list of its newest revision; a newer one always wins,
    whatever the arrival order, because each key keeps the maximum by
    (epoch_ms, rev_id) both in the stream state and when the log is read."""
    cand = latest_link_candidates(revisions_stream(spark, base, schema))
    best = F.max_by(F.struct("article_id", "rev_id", "epoch_ms", "links"), F.struct("epoch_ms", "rev_id"))
    latest = cand.groupBy("title").agg(best.alias("r")).select(
        "title", "r.article_id", "r.rev_id", "r.epoch_ms", F.array_sort(F.array_distinct("r.links")).alias("links")
    )
    return _upsert_log_sink(latest, base, "latest_links", trigger_now, ["title"], latest_order())


def latest_order() -> F.Column:
    """Newer revision first: greater revision time, then greater rev_id."""
    return F.struct(F.col("epoch_ms"), F.col("rev_id"))


def read_latest_links(spark: SparkSession, base: str) -> DataFrame | None:
    """Per title the newest link list: the maximum by (epoch_ms, rev_id) over the log."""
    return read_upsert_log(spark, base, "latest_links", ["title"], latest_order())
