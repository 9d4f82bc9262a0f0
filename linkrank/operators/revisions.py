"""Parsing dump records into revisions, and the revision-level projections.

A record is a block of lines.  A line's tag is its first single-space-separated
token; tags elsewhere in a line mean nothing.  A revision starts at each line
tagged exactly ``REVISION`` and runs to the next such line or the record's end, so
a record that lost its blank line yields two revisions.  Lines before the first
header are dropped, as is a revision whose header has fewer than four tokens.

Header tokens: ``REVISION article_id rev_id title timestamp user user_id``.

All of it is row-local array work (split, filter, transform, slice) inside one
``select`` plus a generator, so parsing never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import first_token, lines_any_break, lines_lf

# Column names of the parsed revision table, in order.
REVISION_COLUMNS = ["record_id", "article_id", "rev_id", "title", "ts_raw", "links"]


def _tagged(lines: Column, tag: str) -> Column:
    return F.filter(lines, lambda line: first_token(line) == tag)


def tag_tokens(lines: Column, tag: str) -> Column:
    """Non-empty single-space tokens after the tag of every line tagged ``tag``,
    concatenated in order; null when no line has the tag, ``[]`` for bare tags."""
    tagged = _tagged(lines, tag)
    tokens = F.flatten(
        F.transform(tagged, lambda line: F.filter(F.split(line, " ", -1), lambda t, i: (i > 0) & (t != "")))
    )
    return F.when(F.size(tagged) > 0, tokens)


def tag_text(lines: Column, tag: str) -> Column:
    """array<string>: the text after ``tag`` + space on every line tagged ``tag``."""
    return F.transform(_tagged(lines, tag), lambda line: F.substring(line, F.lit(len(tag) + 2), F.length(line)))


def split_revisions(lines: Column, heads: Column) -> Column:
    """array<array<string>>: the lines grouped into revisions, one per header index."""
    return F.transform(
        heads,
        lambda p, j: F.slice(lines, p + 1, F.coalesce(F.get(heads, j + 1), F.size(lines)) - p),
    )


def header_positions(lines: Column) -> Column:
    """array<int>: 0-based indexes of the lines tagged exactly ``REVISION``."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: first_token(F.get(lines, i)) == "REVISION")


def parse_revisions_wide(records: DataFrame) -> DataFrame:
    """Every revision of every record, with its lines kept for further extraction.

    Columns: record_id, file_name, rev_pos (position within the record),
    article_id, rev_id, title, ts_raw, user_name, editor (token 6), links, rev_lines.
    ``links`` is null without a ``MAIN`` line and ``[]`` for a bare one; several
    ``MAIN`` lines are concatenated.

    Intermediate arrays (lines, header positions, header tokens) are projected
    as columns of their own so each is computed once per row.
    """
    lined = records.select("record_id", "file_name", lines_lf(F.col("value")).alias("lines"))
    headed = lined.select("record_id", "file_name", "lines", header_positions(F.col("lines")).alias("heads"))
    exploded = headed.select(
        "record_id",
        "file_name",
        F.posexplode(split_revisions(F.col("lines"), F.col("heads"))).alias("rev_pos", "rev_lines"),
    )
    tokened = exploded.select("*", F.split(F.col("rev_lines").getItem(0), " ", -1).alias("header"))
    header = F.col("header")
    return tokened.where(F.size(header) >= 4).select(
        "record_id",
        "file_name",
        "rev_pos",
        header.getItem(1).alias("article_id"),
        header.getItem(2).alias("rev_id"),
        header.getItem(3).alias("title"),
        F.get(header, 4).alias("ts_raw"),
        F.get(header, 5).alias("user_name"),
        F.get(header, 6).alias("editor"),
        tag_tokens(F.col("rev_lines"), "MAIN").alias("links"),
        "rev_lines",
    )


def parse_revisions(records: DataFrame) -> DataFrame:
    """The revision table: record_id, article_id, rev_id, title, ts_raw, links."""
    return parse_revisions_wide(records).select(*REVISION_COLUMNS)


def first_copy_per_rev_id(revisions: DataFrame) -> DataFrame:
    """One row per rev_id: the copy from the smallest record_id (then position).

    A min-by aggregation: partial aggregation on the map side keeps the shuffle to
    one row per rev_id per task, and repeated copies never meet in one group
    beyond their own count.
    """
    cols = [c for c in revisions.columns if c != "rev_id"]
    best = F.min_by(F.struct(*cols), F.struct("record_id", "rev_pos"))
    return revisions.groupBy("rev_id").agg(best.alias("r")).select("rev_id", "r.*")


def revision_header_lines(records: DataFrame) -> DataFrame:
    """One row per header line as a line reader sees it: record_id, article_id.

    Lines are split at CR LF, LF or CR; a header is a line whose first token is
    exactly ``REVISION`` and that has a second token, short headers included.
    """
    lines = records.select("record_id", F.explode(lines_any_break(F.col("value"))).alias("line"))
    tokens = F.split(F.col("line"), " ", -1)
    return lines.where((first_token(F.col("line")) == "REVISION") & (F.size(tokens) >= 2)).select(
        "record_id", tokens.getItem(1).alias("article_id")
    )


def revision_counts(records: DataFrame) -> DataFrame:
    """Header lines per article id (text as written), repeats included."""
    return revision_header_lines(records).groupBy("article_id").agg(F.count(F.lit(1)).alias("n"))


def dump_lines(records: DataFrame) -> DataFrame:
    """One row per line of each record: record_id, line_no, value."""
    return records.select(
        "record_id", F.posexplode(lines_any_break(F.col("value"))).alias("line_no", "value")
    ).select("record_id", F.col("line_no").cast("int"), "value")
