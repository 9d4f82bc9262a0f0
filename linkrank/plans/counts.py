"""Counting jobs over the dump: revisions per article, and the two word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import revisions as R
from linkrank.operators import words as W
from linkrank.plans.dump import dump_records
from linkrank.session import checkpoint_root, scratch_dir
from linkrank.sinks.text import counts_tsv_lines, counts_tuple_lines, sorted_shards, write_lines
from linkrank.sources.text import read_counts_tsv, read_counts_tuple, read_lines


# Reference SQL (DuckDB) for the word counts: runs of characters other than
# space, TAB, LF, CR and form feed, counted over every record.
WORD_COUNTS_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM revision_dump)
GROUP BY word
"""

# Reference SQL (DuckDB) for revision header lines per article id: lines split at
# CR LF, LF or CR, a final terminator starting no further line.
REVISION_COUNTS_SQL = r"""
WITH parts AS (
  SELECT regexp_split_to_array(value, '\r\n|\n|\r') AS p, regexp_matches(value, '[\r\n]$') AS ends
  FROM revision_dump),
lines AS (
  SELECT unnest(CASE WHEN ends THEN list_slice(p, 1, len(p) - 1) ELSE p END) AS line FROM parts)
SELECT string_split(line, ' ')[2] AS article_id, count(*) AS n
FROM lines
WHERE string_split(line, ' ')[1] = 'REVISION' AND len(string_split(line, ' ')) >= 2
GROUP BY 1
"""


# Reference SQL (DuckDB) for the single-space word counts: each line split at
# every space, trailing empty pieces dropped; an empty line is one empty token.
_LINES_CTE = r"""
parts AS (
  SELECT regexp_split_to_array(value, '\r\n|\n|\r') AS p, regexp_matches(value, '[\r\n]$') AS ends
  FROM revision_dump),
lines AS (SELECT unnest(CASE WHEN ends THEN list_slice(p, 1, len(p) - 1) ELSE p END) AS line FROM parts),
tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM lines)"""

WORD_COUNTS_SINGLE_SPACE_SQL = "WITH" + _LINES_CTE + """
SELECT word, count(*) AS n FROM tokens GROUP BY word
"""

COUNT_TUPLE_LINES_SQL = "WITH" + _LINES_CTE + """
SELECT '(' || word || ',' || count(*) || ')' AS value FROM tokens GROUP BY word
"""

COUNT_TSV_LINES_SQL = "SELECT article_id || chr(9) || n AS value FROM (" + REVISION_COUNTS_SQL + ")"

TOP_WORDS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, word)::INTEGER AS position, word, n
FROM (""" + WORD_COUNTS_SQL + """) ORDER BY n DESC, word LIMIT 100
"""


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return (out_dir or scratch_dir(spark, label)).rstrip("/")


def revision_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Header lines per article id, repeats included; saved as ``article_id TAB n`` lines."""
    out = _out(spark, out_dir, "revision-counts")
    write_lines(counts_tsv_lines(R.revision_counts(dump_records(spark, tables_dir)), "article_id"), out)
    return read_counts_tsv(spark, out, "article_id")


def word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace-token frequencies over all dump text; saved as ``word TAB n`` lines."""
    out = _out(spark, out_dir, "word-counts")
    write_lines(counts_tsv_lines(W.word_count(dump_records(spark, tables_dir)), "word"), out)
    return read_counts_tsv(spark, out, "word")


def word_counts_single_space(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single-space token frequencies, line by line; saved as ``(word,n)`` lines."""
    out = _out(spark, out_dir, "word-counts-single-space")
    write_lines(counts_tuple_lines(W.word_count_single_space(dump_records(spark, tables_dir))), out)
    return read_counts_tuple(spark, out)


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace tokens, ties by code point."""
    from pyspark.sql import Window

    counts = W.word_count(dump_records(spark, tables_dir))
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    # Numbering the k-row result only.
    w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "n")


def count_tsv_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revision counts written as ``article_id TAB n`` text and read back as lines."""
    out = _out(spark, out_dir, "count-tsv")
    write_lines(counts_tsv_lines(R.revision_counts(dump_records(spark, tables_dir)), "article_id"), out)
    return read_lines(spark, out)


def count_tuple_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Single-space word counts written as ``(word,n)`` text and read back as lines.

    A word may hold a TAB but never a line break, so each line reads back whole.
    """
    out = _out(spark, out_dir, "count-tuple")
    write_lines(counts_tuple_lines(W.word_count_single_space(dump_records(spark, tables_dir))), out)
    return read_lines(spark, out)


def sorted_shard_layout(spark: SparkSession, tables_dir: str, shards: int = 24, out_dir: str | None = None) -> DataFrame:
    """Word counts as ``shards`` hash shards, each sorted by word; one file per shard.

    Returns ``shard, position, word, n``; the layout is deterministic, so the
    written files and the returned rows agree.
    """
    checkpoint_root(spark)
    laid = sorted_shards(W.word_count(dump_records(spark, tables_dir)).checkpoint(), "word", shards)
    out = _out(spark, out_dir, "sorted-shards")
    write_lines(counts_tsv_lines(laid, "word"), out)
    return laid
