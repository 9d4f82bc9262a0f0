"""Dump quality and size jobs: malformed records, repeated records, graph figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import first_token, lines_lf
from linkrank.operators import links as L
from linkrank.plans.dump import PARSED_CTE, dump_records, wide_revisions
from linkrank.session import checkpoint_root

BLANK_REGEX = r"^\s*\z"


# Reference SQL (DuckDB) for repeated record texts, blank records left out.
DUPLICATE_RECORDS_SQL = r"""
SELECT min(record_id) AS first_record_id, count(*) AS copies, list_sort(list_distinct(list(file_name))) AS files
FROM revision_dump
WHERE NOT regexp_full_match(value, '[\s\x0B]*')
GROUP BY value
HAVING count(*) >= 2
"""


# Reference SQL (DuckDB) for the malformed-record reasons.
MALFORMED_RECORD_QUARANTINE_SQL = r"""
WITH l AS (
  SELECT record_id, file_name, value,
         list_transform(string_split(value, chr(10)),
                        lambda x: CASE WHEN suffix(x, chr(13)) THEN x[1:length(x) - 1] ELSE x END) AS lines
  FROM revision_dump),
h AS (
  SELECT *, list_filter(range(1, len(lines) + 1), lambda i: split_part(lines[i], ' ', 1) = 'REVISION') AS heads,
         regexp_full_match(value, '[\s\x0B]*') AS blank
  FROM l),
reasons AS (
  SELECT record_id, file_name, unnest([
    CASE WHEN blank THEN 'blank' END,
    CASE WHEN NOT blank AND len(list_filter(lines[1:coalesce(heads[1] - 1, len(lines))],
                                            lambda x: NOT regexp_full_match(x, '[\s\x0B]*'))) > 0
         THEN 'no_header' END,
    CASE WHEN len(list_filter(heads, lambda i: len(string_split(lines[i], ' ')) < 4)) > 0 THEN 'short_header' END,
    CASE WHEN len(heads) >= 2 THEN 'multiple_revisions' END]) AS reason
  FROM h)
SELECT record_id, file_name, reason FROM reasons WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for the graph size figures, built on the parsing CTE.
GRAPH_STATISTICS_SQL = "WITH" + PARSED_CTE + """
SELECT (SELECT count(*) FROM parsed) AS revisions,
       (SELECT count(*) FROM occ WHERE dst IS NOT NULL) AS link_occurrences,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM occ WHERE dst IS NOT NULL)) AS distinct_edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM occ WHERE dst = src)) AS self_links,
       (SELECT count(*) FROM adj) AS nodes_round0,
       (SELECT count(*) FROM adj WHERE len(links) = 0) AS nodes_without_links,
       (SELECT count(*) FROM (SELECT title FROM adj UNION SELECT dst FROM occ WHERE dst IS NOT NULL)) AS nodes_round1
"""


def malformed_reasons(records: DataFrame) -> DataFrame:
    """``record_id, file_name, reason`` for every problem of every record.

    Reasons: ``blank`` (empty or only whitespace), ``no_header`` (non-blank text
    before the first REVISION line), ``short_header`` (a REVISION line with fewer
    than four tokens), ``multiple_revisions`` (two or more REVISION lines).
    """
    lines = lines_lf(F.col("value"))

    def is_head(line):
        return first_token(line) == "REVISION"

    heads = F.filter(lines, is_head)
    first_head = F.array_position(F.transform(lines, lambda line: is_head(line)), True)
    before = F.when(first_head > 0, F.slice(lines, 1, first_head - 1)).otherwise(lines)
    blank = F.col("value").rlike(BLANK_REGEX)
    checks = F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & F.exists(before, lambda line: ~line.rlike(BLANK_REGEX)), F.lit("no_header")),
        F.when(F.exists(heads, lambda line: F.size(F.split(line, " ", -1)) < 4), F.lit("short_header")),
        F.when(F.size(heads) >= 2, F.lit("multiple_revisions")),
    )
    flagged = records.select("record_id", "file_name", F.explode(F.array_compact(checks)).alias("reason"))
    return flagged


def malformed_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump records that yield no usable revision, or only part of one, with the reason."""
    return malformed_reasons(dump_records(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank record texts seen at least twice: first record id, copies, files.

    Records are grouped by a SHA-256 digest and the length of their text, so the
    shuffle moves 40 bytes per record instead of the whole text.
    """
    recs = dump_records(spark, tables_dir).where(~F.col("value").rlike(BLANK_REGEX))
    keyed = recs.select(
        F.sha2("value", 256).alias("digest"), F.length("value").alias("len"), "record_id", "file_name"
    )
    agg = keyed.groupBy("digest", "len").agg(
        F.min("record_id").alias("first_record_id"),
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("file_name")).alias("files"),
    )
    return agg.where(F.col("copies") >= 2).select("first_record_id", "copies", "files")


def graph_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of link-graph size figures, each computed by a distributed aggregate."""
    checkpoint_root(spark)
    revs = wide_revisions(spark, tables_dir).select("title", "links").checkpoint()
    occ = L.link_occurrences(revs)
    links = occ.where(F.col("dst").isNotNull())
    edges = links.select("src", "dst").distinct()
    adj = L.adjacency(occ)
    titles = adj.select("title").unionByName(edges.select(F.col("dst").alias("title"))).distinct()
    figures = [
        revs.agg(F.count(F.lit(1)).alias("v")).select(F.lit("revisions").alias("k"), "v"),
        links.agg(F.count(F.lit(1)).alias("v")).select(F.lit("link_occurrences").alias("k"), "v"),
        edges.agg(F.count(F.lit(1)).alias("v"), F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("s")).select(
            F.explode(F.array(
                F.struct(F.lit("distinct_edges").alias("k"), F.col("v").alias("v")),
                F.struct(F.lit("self_links").alias("k"), F.col("s").alias("v")),
            )).alias("x")
        ).select("x.k", "x.v"),
        adj.agg(F.count(F.lit(1)).alias("v"), F.count(F.when(F.size("links") == 0, 1)).alias("e")).select(
            F.explode(F.array(
                F.struct(F.lit("nodes_round0").alias("k"), F.col("v").alias("v")),
                F.struct(F.lit("nodes_without_links").alias("k"), F.col("e").alias("v")),
            )).alias("x")
        ).select("x.k", "x.v"),
        titles.agg(F.count(F.lit(1)).alias("v")).select(F.lit("nodes_round1").alias("k"), "v"),
    ]
    stacked = reduce(DataFrame.unionByName, figures)
    names = ["revisions", "link_occurrences", "distinct_edges", "self_links", "nodes_round0", "nodes_without_links",
             "nodes_round1"]
    return stacked.agg(*[F.max(F.when(F.col("k") == n, F.col("v"))).cast("bigint").alias(n) for n in names])
