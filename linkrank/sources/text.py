"""Text sources: plain lines, blank-line-delimited dump records and rank-state lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.text import strip_one_cr

# A rank written as a plain or exponent decimal number, e.g. 0.15, 1.2345678E7, 3e-05.
DECIMAL_REGEX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file or folder of text files: ``value string``."""
    return spark.read.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``value`` of every line of files written by this library: only LF ends a line."""
    return spark.read.text(path, lineSep="\n")


def scan_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a file or folder: ``file_name, record_id, value``.

    Empty lines part records; a line ends at LF or CR LF, and a file may mix both.
    ``value`` keeps its inner line ends as written.  ``file_name`` is the file's path and
    ``record_id`` a unique position marker.

    Lines are numbered within each split of a file.  A record that runs over the end of a
    split is put together through a table of splits, so files of any size are read in parallel.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("pos"), "value")
    empty = F.col("value").isin("", "\r")
    in_split = Window.partitionBy("file_name", "split").orderBy("pos")
    numbered = lines.withColumn("part", F.sum(empty.cast("int")).over(in_split))
    parts = numbered.groupBy("file_name", "split", "part").agg(
        F.min("pos").alias("pos"), F.array_sort(F.collect_list(F.when(~empty, F.struct("pos", "value")))).alias("lines"))
    # The first part of a split goes on with the last part of the nearest split before it that has an empty line.
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = parts.groupBy("file_name", "split").agg(F.max("part").alias("last")).select(
        "file_name", "split", F.last(F.when(F.col("last") > 0, F.struct("split", F.col("last").alias("part"))), True).over(before).alias("open"))
    nothing_open = F.struct(F.lit(-1).cast("long").alias("split"), F.lit(0).cast("long").alias("part"))
    own = F.struct("split", "part")
    records = parts.join(splits, on=["file_name", "split"]).groupBy(
        "file_name", F.when(F.col("part") == 0, F.coalesce("open", nothing_open)).otherwise(own).alias("record")).agg(
        F.min("pos").alias("record_id"), F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("split", "lines"))), lambda x: x["lines"])).alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x["value"]), "\n")
    return records.where(F.size("lines") > 0).select("file_name", "record_id", strip_one_cr(text).alias("value"))


def parse_rank_state_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``title TAB rank TAB link link ...`` lines.

    Returns every input column plus ``title, rank, links`` and ``reason``: null for a
    well-formed line, else ``empty``, ``no_title``, ``no_rank`` or ``bad_rank``.
    Links are the whitespace-separated tokens of the third field, distinct and
    sorted; a missing or empty third field means no links.
    """
    v = strip_one_cr(F.col(value))
    fields = F.split(v, "\t", -1)
    title = fields.getItem(0)
    rank_text = F.get(fields, 1)
    reason: Column = (
        F.when(F.trim(v) == "", "empty")
        .when(title == "", "no_title")
        .when(rank_text.isNull(), "no_rank")
        .when(~rank_text.rlike(DECIMAL_REGEX), "bad_rank")
    )
    links = F.array_sort(F.array_distinct(F.regexp_extract_all(F.coalesce(F.get(fields, 2), F.lit("")), F.lit(r"\S+"), 0)))
    return lines.select(
        "*",
        title.alias("title"),
        F.when(reason.isNull(), rank_text.cast("double")).alias("rank"),
        links.alias("links"),
        reason.alias("reason"),
    )


def read_rank_state(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved rank state folder (text lines) as ``title, rank, links``; bad lines dropped."""
    parsed = parse_rank_state_lines(read_lines(spark, path))
    return parsed.where(F.col("reason").isNull()).select("title", "rank", "links")


def read_counts_tsv(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read ``key TAB n`` lines back as ``key, n`` (the key may itself hold TABs)."""
    lines = read_lines(spark, path)
    pattern = r"(?s)^(.*)\t(-?[0-9]+)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )


def read_counts_tuple(spark: SparkSession, path: str, key: str = "word") -> DataFrame:
    """Read ``(key,n)`` lines back as ``key, n`` (the key may hold commas)."""
    lines = read_lines(spark, path)
    pattern = r"(?s)^\((.*),(-?[0-9]+)\)\z"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias("n"),
    )
