"""Edit-activity reports over the deduplicated revisions of the dump.

Unless stated otherwise a job works on revisions once per rev_id (the copy with
the smallest record_id) with ``epoch_ms`` from the header time.  The editor is
header token 6: a user id, or ``ip:<address>`` for anonymous editors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.functions.fold import with_fold
from linkrank.functions.text import whitespace_tokens
from linkrank.functions.times import month_from_epoch_ms
from linkrank.operators.revisions import first_copy_per_rev_id, tag_text, tag_tokens
from linkrank.plans.dump import PARSED_CTE, UNIQUE_CTE, unique_revisions, wide_revisions
from linkrank.plans.ranking import PAGERANK_ROUNDS_SQL, pagerank_rounds


# Reference SQL (DuckDB) for the reports below, on revisions once per rev_id.
_MONTH = "strftime(make_timestamp(epoch_ms * 1000), '%Y-%m')"

MONTHLY_REVISIONS_SQL = "WITH" + UNIQUE_CTE + """
SELECT article_id, """ + _MONTH + """ AS month, count(*) AS revisions, count(DISTINCT title) AS titles
FROM uniq WHERE epoch_ms IS NOT NULL GROUP BY 1, 2
"""

EDITOR_REVISION_COUNTS_SQL = "WITH" + UNIQUE_CTE + """
SELECT editor, starts_with(editor, 'ip:') AS anonymous, count(*) AS revisions,
       count(DISTINCT article_id) AS articles, min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms
FROM uniq WHERE editor IS NOT NULL GROUP BY editor
"""

ANONYMOUS_EDIT_SHARE_SQL = "WITH" + UNIQUE_CTE + """
SELECT """ + _MONTH + """ AS month, count(*) AS revisions,
       count(*) FILTER (WHERE coalesce(starts_with(editor, 'ip:'), false)) AS anonymous,
       count(*) FILTER (WHERE coalesce(starts_with(editor, 'ip:'), false)) / count(*) AS share
FROM uniq WHERE epoch_ms IS NOT NULL GROUP BY 1
"""

TOP_EDITORS_PER_ARTICLE_SQL = "WITH" + UNIQUE_CTE + """,
c AS (SELECT article_id, editor, count(*) AS revisions FROM uniq WHERE editor IS NOT NULL GROUP BY 1, 2)
SELECT article_id, position::INTEGER AS position, editor, revisions FROM (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY revisions DESC, editor) AS position FROM c)
WHERE position <= 3
"""

ARTICLE_FIRST_LAST_REVISION_SQL = "WITH" + UNIQUE_CTE + """,
t AS (SELECT * FROM uniq WHERE epoch_ms IS NOT NULL)
SELECT article_id,
       arg_min(rev_id, (epoch_ms, rev_id::HUGEINT)) AS first_rev, min(epoch_ms) AS first_ms,
       arg_min(title, (epoch_ms, rev_id::HUGEINT)) AS first_title,
       arg_max(rev_id, (epoch_ms, rev_id::HUGEINT)) AS last_rev, max(epoch_ms) AS last_ms,
       arg_max(title, (epoch_ms, rev_id::HUGEINT)) AS last_title, count(*) AS revisions
FROM t GROUP BY article_id
"""

CATEGORY_PAGE_COUNTS_SQL = "WITH" + UNIQUE_CTE + """,
c AS (
  SELECT title, unnest(list_distinct(flatten(list_transform(
           list_filter(rl, lambda x: split_part(x, ' ', 1) = 'CATEGORY'),
           lambda x: list_filter(string_split(x, ' ')[2:], lambda t: t <> ''))))) AS category
  FROM uniq)
SELECT category, count(DISTINCT title) AS pages, count(*) AS revisions FROM c GROUP BY category
"""


EXTERNAL_LINK_HOSTS_SQL = "WITH" + UNIQUE_CTE + """,
u AS (
  SELECT title, unnest(flatten(list_transform(
           list_filter(rl, lambda x: split_part(x, ' ', 1) = 'EXTERNAL'),
           lambda x: list_filter(string_split(x, ' ')[2:], lambda t: t <> '')))) AS url
  FROM uniq)
SELECT lower(split_part(url[strpos(url, '://') + 3:], '/', 1)) AS host, count(*) AS links, count(DISTINCT title) AS pages
FROM u WHERE strpos(url, '://') > 0 GROUP BY 1
"""


COMMENT_WORD_COUNTS_SQL = "WITH" + UNIQUE_CTE + r""",
c AS (
  SELECT rev_id, unnest(list_transform(list_filter(rl, lambda x: split_part(x, ' ', 1) = 'COMMENT'),
                                       lambda x: x[9:])) AS comment
  FROM uniq),
t AS (SELECT rev_id, lower(nfc_normalize(unnest(regexp_extract_all(comment, '[^ \t\n\r\f]+')))) AS word FROM c)
SELECT word, count(*) AS n, count(DISTINCT rev_id) AS revisions FROM t GROUP BY word
"""

ARTICLE_TITLE_HISTORY_SQL = "WITH" + UNIQUE_CTE + """,
p AS (SELECT article_id, title, count(*) AS revisions, min(epoch_ms) AS first_ms, max(epoch_ms) AS last_ms
      FROM uniq GROUP BY 1, 2)
SELECT * FROM p WHERE article_id IN (SELECT article_id FROM p GROUP BY 1 HAVING count(*) >= 2)
"""

RANK_BY_CATEGORY_SQL = (
    "WITH r AS (" + PAGERANK_ROUNDS_SQL + "),\n"
    "c AS (SELECT DISTINCT title, category FROM (WITH" + PARSED_CTE + "\n"
    "  SELECT title, unnest(flatten(list_transform(list_filter(rl, lambda x: split_part(x, ' ', 1) = 'CATEGORY'),"
    " lambda x: list_filter(string_split(x, ' ')[2:], lambda t: t <> '')))) AS category FROM parsed))\n"
    "SELECT category, count(*) AS pages, avg(rank) AS mean_rank, max(rank) AS max_rank "
    "FROM c JOIN r USING (title) GROUP BY category"
)


def _rev_number():
    return F.col("rev_id").try_cast("decimal(38,0)")


def monthly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revisions and distinct titles per article and UTC calendar month."""
    revs = unique_revisions(spark, tables_dir).where(F.col("epoch_ms").isNotNull())
    revs = revs.select("article_id", "title", month_from_epoch_ms("epoch_ms").alias("month"))
    return revs.groupBy("article_id", "month").agg(
        F.count(F.lit(1)).alias("revisions"), F.count_distinct("title").alias("titles")
    )


def _editor_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_revisions(spark, tables_dir).where(F.col("editor").isNotNull())


def editor_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per editor: anonymous flag, revisions, distinct articles and first/last edit time."""
    revs = _editor_revisions(spark, tables_dir)
    return revs.groupBy("editor").agg(
        F.first(F.col("editor").startswith("ip:")).alias("anonymous"),
        F.count(F.lit(1)).alias("revisions"),
        F.count_distinct("article_id").alias("articles"),
        F.min("epoch_ms").alias("first_ms"),
        F.max("epoch_ms").alias("last_ms"),
    )


def top_editors_per_article(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most active editors of each article, ties by editor.

    Counting first by (article, editor) means the window sees one row per editor
    of an article, not one per revision, even for the busiest article.
    """
    counts = _editor_revisions(spark, tables_dir).groupBy("article_id", "editor").agg(
        F.count(F.lit(1)).alias("revisions")
    )
    w = Window.partitionBy("article_id").orderBy(F.col("revisions").desc(), F.col("editor").asc())
    ranked = counts.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("position") <= k).select("article_id", "position", "editor", "revisions")


def article_first_last_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and latest timed revision of every article, with the title at each."""
    revs = unique_revisions(spark, tables_dir).where(F.col("epoch_ms").isNotNull())
    order = F.struct("epoch_ms", _rev_number())
    row = F.struct("rev_id", "epoch_ms", "title")
    agg = revs.groupBy("article_id").agg(
        F.min_by(row, order).alias("f"), F.max_by(row, order).alias("l"), F.count(F.lit(1)).alias("revisions")
    )
    return agg.select(
        "article_id",
        F.col("f.rev_id").alias("first_rev"),
        F.col("f.epoch_ms").alias("first_ms"),
        F.col("f.title").alias("first_title"),
        F.col("l.rev_id").alias("last_rev"),
        F.col("l.epoch_ms").alias("last_ms"),
        F.col("l.title").alias("last_title"),
        "revisions",
    )


def article_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles seen under two or more titles, one row per (article, title)."""
    per = unique_revisions(spark, tables_dir).groupBy("article_id", "title").agg(
        F.count(F.lit(1)).alias("revisions"), F.min("epoch_ms").alias("first_ms"), F.max("epoch_ms").alias("last_ms")
    )
    w = Window.partitionBy("article_id")
    return per.withColumn("titles", F.count(F.lit(1)).over(w)).where(F.col("titles") >= 2).select(
        "article_id", "title", "revisions", "first_ms", "last_ms"
    )


def category_page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: distinct titles and revisions carrying it."""
    revs = unique_revisions(spark, tables_dir, categories=tag_tokens(F.col("rev_lines"), "CATEGORY"))
    cats = revs.select(
        "title", F.explode(F.array_distinct(F.coalesce("categories", F.array().cast("array<string>")))).alias("category")
    )
    return cats.groupBy("category").agg(F.count_distinct("title").alias("pages"), F.count(F.lit(1)).alias("revisions"))


def external_link_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per external host (lower case): link occurrences and distinct linking titles."""
    revs = unique_revisions(spark, tables_dir, externals=tag_tokens(F.col("rev_lines"), "EXTERNAL"))
    toks = revs.select(
        "title", F.explode(F.coalesce("externals", F.array().cast("array<string>"))).alias("url")
    ).where(F.col("url").contains("://"))
    hosts = toks.select("title", F.lower(F.regexp_extract("url", r"://([^/]*)", 1)).alias("host"))
    return hosts.groupBy("host").agg(F.count(F.lit(1)).alias("links"), F.count_distinct("title").alias("pages"))


def comment_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-folded (NFC, then lower case) token counts of edit comments.

    A revision's words are sorted within its row, where the first of equal ones counts the revision.  So
    a task only holds the different words, not which revisions use them.
    """
    text = F.array_join(tag_text(F.col("rev_lines"), "COMMENT"), "\n")
    revs = wide_revisions(spark, tables_dir).select("rev_id", "record_id", "rev_pos", F.when(text != "", text).alias("comment"))
    comments = first_copy_per_rev_id(revs).where(F.col("comment").isNotNull()).select("comment")
    words = with_fold(comments, "comment", "folded").select(F.sort_array(whitespace_tokens("folded")).alias("words"))
    marked = F.transform("words", lambda word, i: F.struct(word.alias("word"), ((i == 0) | (F.get("words", i - 1) != word)).cast("int").alias("first")))
    return words.select(F.inline(marked)).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("revisions"))


def anonymous_edit_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC month: revisions, anonymous revisions and their share."""
    revs = unique_revisions(spark, tables_dir).where(F.col("epoch_ms").isNotNull())
    anon = F.coalesce(F.col("editor").startswith("ip:"), F.lit(False))
    agg = revs.groupBy(month_from_epoch_ms("epoch_ms").alias("month")).agg(
        F.count(F.lit(1)).alias("revisions"), F.count(F.when(anon, 1)).alias("anonymous")
    )
    return agg.withColumn("share", F.col("anonymous") / F.col("revisions"))


def rank_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average and largest final rank of the pages named in each category."""
    revs = wide_revisions(spark, tables_dir)
    cats = revs.select(
        "title", F.explode(F.coalesce(tag_tokens(F.col("rev_lines"), "CATEGORY"),
                                       F.array().cast("array<string>"))).alias("category")
    ).distinct()
    ranks = pagerank_rounds(spark, tables_dir).select("title", "rank")
    joined = cats.join(ranks, on="title", how="inner")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("pages"), F.avg("rank").alias("mean_rank"), F.max("rank").alias("max_rank")
    )
