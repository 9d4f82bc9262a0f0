"""The deduplicated revision table: incremental ingest by dump file, merge of the
live feed keyed by revision id, and a reproducible sample.

Layout of a table folder::

    <table>/revisions/file_name=<f>/   parsed revisions of dump file f
    <table>/quarantine/file_name=<f>/  records of f that yield no clean revision
    <table>/files/                      names of the files fully ingested
    <table>/merged/version=<n>/         the table after the n-th feed merge

A file's partitions are written with dynamic partition overwrite before the file
is recorded as done, so a run stopped at any point redoes only unrecorded files and
a rerun of a file replaces its rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linkrank.functions.times import parse_iso8601_ms
from linkrank.operators.revisions import first_copy_per_rev_id, parse_revisions_wide
from linkrank.plans.dump import UNIQUE_CTE, dump_records
from linkrank.plans.feed import FIRST_ARRIVALS_CTE, deduplicated_feed
from linkrank.plans.quality import malformed_reasons
from linkrank.session import path_exists, scratch_dir

TABLE_COLUMNS = ["rev_id", "article_id", "title", "ts_raw", "epoch_ms", "links", "record_id", "file_name"]
MERGED_COLUMNS = ["rev_id", "article_id", "title", "ts_raw", "epoch_ms", "links", "source"]
# Given when reading, so that a dump file named by a number keeps its name.
INGESTED_SCHEMA = ("rev_id string, article_id string, title string, ts_raw string, links array<string>, record_id long, "
                   "rev_pos int, file_name string")
SAMPLE_SEED = 20090101
SAMPLE_BUCKETS = 1_000_000


# Reference SQL (DuckDB) for the ingested table: one row per rev_id.
REVISION_TABLE_INGEST_SQL = "WITH" + UNIQUE_CTE + """,
files AS (SELECT record_id, file_name FROM revision_dump)
SELECT rev_id, article_id, title, ts_raw, epoch_ms, links, record_id, file_name FROM uniq JOIN files USING (record_id)
"""


REVISION_TABLE_MERGE_SQL = "WITH" + UNIQUE_CTE + "," + FIRST_ARRIVALS_CTE + """
SELECT rev_id, article_id, title, ts_raw, epoch_ms, links, 'dump' AS source
FROM uniq WHERE rev_id NOT IN (SELECT rev_id::VARCHAR FROM f)
UNION ALL
SELECT rev_id::VARCHAR, article_id::VARCHAR, title, ts_raw, epoch_ms, links, 'feed' FROM f
"""


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_files(spark: SparkSession, records: DataFrame, table_dir: str) -> int:
    """Ingest the dump files not yet recorded as done; returns how many were new."""
    table = table_dir.rstrip("/")
    done = _read_or_none(spark, f"{table}/files")
    files = records.select("file_name").distinct()
    pending = files if done is None else files.join(done, on="file_name", how="left_anti")
    n_pending = pending.count()
    if n_pending == 0:
        return 0
    todo = records.join(pending, on="file_name", how="left_semi")
    revs = parse_revisions_wide(todo).select(
        "rev_id", "article_id", "title", "ts_raw", "links", "record_id", "rev_pos", "file_name"
    )
    (revs.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(f"{table}/revisions"))
    (malformed_reasons(todo).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_name").parquet(f"{table}/quarantine"))
    pending.write.mode("append").parquet(f"{table}/files")
    return n_pending


def read_revision_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table: one row per rev_id, the copy from the smallest record_id."""
    return one_row_per_revision(spark.read.schema(INGESTED_SCHEMA).parquet(f"{table_dir.rstrip('/')}/revisions"))


def one_row_per_revision(revs: DataFrame) -> DataFrame:
    best = first_copy_per_rev_id(revs)
    return best.withColumn("epoch_ms", parse_iso8601_ms("ts_raw")).select(*TABLE_COLUMNS)


def revision_table_ingest(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the dump into the revision table file by file, then return the table."""
    table = table_dir or scratch_dir(spark, "revision-table")
    ingest_files(spark, dump_records(spark, tables_dir), table)
    return read_revision_table(spark, table)


def merge_feed(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Upsert feed revisions into ``current`` by rev_id; the feed's values win."""
    incoming = feed.select(
        F.col("rev_id").cast("string").alias("rev_id"),
        F.col("article_id").cast("string").alias("article_id"),
        "title",
        "ts_raw",
        "epoch_ms",
        "links",
        F.lit("feed").alias("source"),
    )
    kept = current.select(*MERGED_COLUMNS).join(incoming.select("rev_id"), on="rev_id", how="left_anti")
    return kept.unionByName(incoming)


def merged_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Complete versions of the merged table, ascending; one without a commit marker does not count."""
    merged = _read_or_none(spark, f"{table_dir.rstrip('/')}/merged")
    found = [] if merged is None else sorted(r["version"] for r in merged.select("version").distinct().collect())
    return [v for v in found if path_exists(spark, f"{table_dir.rstrip('/')}/merged/version={v}/_SUCCESS")]


def revision_table_merge(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the live feed into the revision table built from the dump.

    Each merge writes a new version of ``<table>/merged``: everything ingested so far, under
    all feed revisions, those of earlier merges included.  Dump files that arrive between two
    merges are therefore taken in, and merging the same feed again changes nothing.
    """
    table = (table_dir or scratch_dir(spark, "revision-table")).rstrip("/")
    ingest_files(spark, dump_records(spark, tables_dir), table)
    merged = merge_feed(read_revision_table(spark, table).withColumn("source", F.lit("dump")), deduplicated_feed(spark, tables_dir))
    versions = merged_versions(spark, table)
    if versions:
        earlier = spark.read.parquet(f"{table}/merged/version={versions[-1]}").where("source = 'feed'").select(*MERGED_COLUMNS)
        earlier = earlier.join(merged.where("source = 'feed'").select("rev_id"), on="rev_id", how="left_anti")
        merged = merged.join(earlier.select("rev_id"), on="rev_id", how="left_anti").unionByName(earlier)
    version = f"{table}/merged/version={max(versions, default=0) + 1}"
    merged.write.mode("overwrite").parquet(version)
    return spark.read.parquet(version).select(*MERGED_COLUMNS)


def sample_revisions(table: DataFrame, fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each rev_id independently with probability ``fraction``, by a seeded hash."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("rev_id")), F.lit(SAMPLE_BUCKETS))
    return table.where(bucket < F.lit(int(round(fraction * SAMPLE_BUCKETS))))


def revision_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the distinct revisions.

    The choice depends on the revision id alone, so it is made right after parsing and only
    the sample is shuffled to remove repeats.
    """
    revs = parse_revisions_wide(dump_records(spark, tables_dir))
    return one_row_per_revision(sample_revisions(revs))
