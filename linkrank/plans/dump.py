"""Tables derived from the revision dump, shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.times import iso_utc_from_epoch_ms, parse_iso8601_ms
from linkrank.operators import links as L
from linkrank.operators import revisions as R
from linkrank.operators.rank import init_ranks
from linkrank.sources.tables import read_table

DUMP = "revision_dump"

# Reference SQL (DuckDB) for the dump's lines: split at CR LF, LF or CR, a final
# terminator starting no further line, an empty value giving one empty line.
DUMP_LINES_SQL = r"""
WITH parts AS (
  SELECT record_id, regexp_split_to_array(value, '\r\n|\n|\r') AS p, regexp_matches(value, '[\r\n]$') AS ends
  FROM revision_dump),
kept AS (SELECT record_id, CASE WHEN ends THEN list_slice(p, 1, len(p) - 1) ELSE p END AS l FROM parts)
SELECT record_id, (i - 1)::INTEGER AS line_no, l[i] AS value
FROM kept, range(1, len(l) + 1) r(i)
"""

# Reference SQL (DuckDB) for parsing: lines split at LF with one trailing CR
# removed, a revision from each line tagged REVISION to the next, headers of at
# least four tokens, and links from every line tagged MAIN (null without one).
# The WITH-list below ends in ``parsed`` and ``occ`` (one row per link
# occurrence, a null dst for an empty link section) for the queries built on it.
PARSED_CTE = r"""
l AS (
  SELECT record_id,
         list_transform(string_split(value, chr(10)),
                        lambda x: CASE WHEN suffix(x, chr(13)) THEN x[1:length(x) - 1] ELSE x END) AS lines
  FROM revision_dump),
h AS (
  SELECT record_id, lines,
         list_filter(range(1, len(lines) + 1), lambda i: split_part(lines[i], ' ', 1) = 'REVISION') AS heads
  FROM l),
r AS (
  SELECT record_id,
         unnest(list_transform(heads, lambda p, j: {'pos': j - 1,
                                                    'rl': lines[p:coalesce(heads[j + 1] - 1, len(lines))]})) AS rv
  FROM h),
revs AS (SELECT record_id, rv.pos AS rev_pos, string_split(rv.rl[1], ' ') AS hdr, rv.rl AS rl FROM r),
parsed AS (
  SELECT record_id, rev_pos, rl, hdr[7] AS editor,
         hdr[2] AS article_id, hdr[3] AS rev_id, hdr[4] AS title, hdr[5] AS ts_raw,
         CASE WHEN len(list_filter(rl, lambda x: split_part(x, ' ', 1) = 'MAIN')) = 0 THEN NULL
              ELSE flatten(list_transform(list_filter(rl, lambda x: split_part(x, ' ', 1) = 'MAIN'),
                                          lambda x: list_filter(string_split(x, ' ')[2:], lambda t: t <> '')))
         END AS links
  FROM revs WHERE len(hdr) >= 4),
occ AS (
  SELECT title AS src, unnest(CASE WHEN len(links) = 0 THEN [NULL::VARCHAR] ELSE links END) AS dst
  FROM parsed WHERE links IS NOT NULL),
adj AS (
  SELECT src AS title, coalesce(list_sort(list_distinct(list(dst) FILTER (WHERE dst IS NOT NULL))), []::VARCHAR[]) AS links
  FROM occ GROUP BY src)"""

# An ISO-8601 instant with Z or a +hh:mm/-hh:mm offset as epoch milliseconds (DuckDB).
ISO_EPOCH_MS_SQL = (
    r"CASE WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(Z|[+-]\d{{2}}:\d{{2}})') "
    r"THEN epoch_ms(try_strptime(replace({c}, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END"
)

# Revisions once per rev_id (the copy from the smallest record_id), with epoch_ms.
UNIQUE_CTE = PARSED_CTE + """,
uniq AS (
  SELECT *, """ + ISO_EPOCH_MS_SQL.format(c="ts_raw") + """ AS epoch_ms
  FROM parsed QUALIFY row_number() OVER (PARTITION BY rev_id ORDER BY record_id, rev_pos) = 1)"""

REVISION_TIMES_UTC_SQL = "WITH" + PARSED_CTE + """,
t AS (SELECT record_id, rev_id, ts_raw, """ + ISO_EPOCH_MS_SQL.format(c="ts_raw") + """ AS epoch_ms FROM parsed)
SELECT record_id, rev_id, ts_raw, epoch_ms, strftime(make_timestamp(epoch_ms * 1000), '%Y-%m-%dT%H:%M:%SZ') AS iso_utc
FROM t
"""

REVISIONS_PARSED_SQL = "WITH" + PARSED_CTE + """
SELECT record_id, article_id, rev_id, title, ts_raw, links FROM parsed
"""

LINK_OCCURRENCES_SQL = "WITH" + PARSED_CTE + """
SELECT src, dst FROM occ
"""

EDGES_WITHOUT_SELF_LINKS_SQL = "WITH" + PARSED_CTE + """
SELECT src, dst FROM occ WHERE dst IS NULL OR dst <> src
"""

ADJACENCY_ALL_LINKS_SQL = "WITH" + PARSED_CTE + """
SELECT title, links FROM adj
"""

INITIAL_RANK_STATE_SQL = "WITH" + PARSED_CTE + """
SELECT title, 1.0::DOUBLE AS rank, links FROM adj
"""

# Reference SQL (DuckDB) for the article id of every revision header line.
REVISION_HEADER_IDS_SQL = r"""
WITH parts AS (
  SELECT record_id, regexp_split_to_array(value, '\r\n|\n|\r') AS p, regexp_matches(value, '[\r\n]$') AS ends
  FROM revision_dump),
lines AS (
  SELECT record_id, unnest(CASE WHEN ends THEN list_slice(p, 1, len(p) - 1) ELSE p END) AS line FROM parts)
SELECT record_id, string_split(line, ' ')[2] AS article_id
FROM lines
WHERE string_split(line, ' ')[1] = 'REVISION' AND len(string_split(line, ' ')) >= 2
"""


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A large dump is read as many splits and is left alone; only a scan with
    fewer splits than the cluster's parallelism (a small file of few row groups)
    is spread by a round-robin shuffle, so parsing uses every core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, DUMP).select("record_id", "file_name", "value"))


def wide_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.parse_revisions_wide(dump_records(spark, tables_dir))


BASE_COLUMNS = ["record_id", "rev_pos", "article_id", "title", "ts_raw", "editor"]


def unique_revisions(spark: SparkSession, tables_dir: str, **extra) -> DataFrame:
    """Revisions once per rev_id (the copy with the smallest record_id), with epoch_ms.

    Only the header fields travel through the deduplicating shuffle, plus the
    ``extra`` columns asked for (name=expression over the parsed revision, e.g.
    its category tokens), which are extracted before the shuffle so the
    revision text itself never moves.
    """
    wide = wide_revisions(spark, tables_dir)
    slim = wide.select("rev_id", *BASE_COLUMNS, *[expr.alias(name) for name, expr in extra.items()])
    first = R.first_copy_per_rev_id(slim)
    return first.withColumn("epoch_ms", parse_iso8601_ms("ts_raw"))


def occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.link_occurrences(wide_revisions(spark, tables_dir).select("title", "links"))


def union_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.adjacency(occurrences(spark, tables_dir))


def with_times(revs: DataFrame) -> DataFrame:
    ms = parse_iso8601_ms("ts_raw")
    return revs.withColumn("epoch_ms", ms).withColumn("iso_utc", iso_utc_from_epoch_ms("epoch_ms"))


# Jobs -------------------------------------------------------------------------------


def revisions_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision of every record: record_id, article_id, rev_id, title, ts_raw, links."""
    return R.parse_revisions(dump_records(spark, tables_dir))


def revision_header_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article id of every revision header line (short headers included)."""
    return R.revision_header_lines(dump_records(spark, tables_dir))


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of the dump: record_id, line_no, value."""
    return R.dump_lines(dump_records(spark, tables_dir))


def link_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per link of every revision; a marker row (null dst) for an empty link section."""
    return occurrences(spark, tables_dir)


def edges_without_self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link occurrences without edges from a page to itself; marker rows stay."""
    return L.drop_self_links(occurrences(spark, tables_dir))


def adjacency_all_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct links per page over all its revisions, self-links included."""
    return union_adjacency(spark, tables_dir)


def initial_rank_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round 0 of the ranking: every page with a link section at 1.0."""
    return init_ranks(union_adjacency(spark, tables_dir))


def revision_times_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed revision's time on the epoch-millisecond axis and as UTC text."""
    revs = with_times(wide_revisions(spark, tables_dir).select("record_id", "rev_id", "ts_raw"))
    return revs.select("record_id", "rev_id", "ts_raw", "epoch_ms", "iso_utc")
