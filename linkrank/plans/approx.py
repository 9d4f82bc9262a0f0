"""Approximate answers that stay cheap at any scale: sketches instead of exact sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.text import whitespace_tokens
from linkrank.operators.sketches import heavy_hitter_counts
from linkrank.plans.dump import dump_records, occurrences, union_adjacency, unique_revisions

# HLL sketch sizes (log2 of buckets).  Small sketches stay exact in their list and
# set modes for a few hundred distinct values.
EDITOR_SKETCH_LG_K = 12
TITLE_SKETCH_LG_K = 16


def approx_distinct_editors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct editors per article from mergeable HLL sketches."""
    revs = unique_revisions(spark, tables_dir).where(F.col("editor").isNotNull())
    est = F.hll_sketch_estimate(F.hll_sketch_agg("editor", EDITOR_SKETCH_LG_K))
    return revs.groupBy("article_id").agg(est.cast("double").alias("editors_est"))


def approx_distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct titles of the link graph: pages with a link section and link targets."""
    occ = occurrences(spark, tables_dir)
    # The sketch leaves out the null target of an empty link section.
    titles = occ.select(F.explode(F.array("src", "dst")).alias("t"))
    est = F.hll_sketch_estimate(F.hll_sketch_agg("t", TITLE_SKETCH_LG_K))
    return titles.agg(est.cast("double").alias("titles_est"))


def approx_out_degree_quantiles(spark: SparkSession, tables_dir: str,
                                probabilities=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000) -> DataFrame:
    """Approximate out-degree percentiles (rank error ``1 / accuracy``)."""
    adj = union_adjacency(spark, tables_dir)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    q = adj.agg(F.percentile_approx(F.size("links"), ps, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "degree")).select(
        F.element_at(ps, F.col("i") + 1).alias("p"), F.col("degree").cast("int")
    )


def approx_top_words(spark: SparkSession, tables_dir: str, counters: int = 20_000,
                     threshold: float = 0.00075) -> DataFrame:
    """Frequent whitespace tokens in one pass with bounded memory per task.

    ``n_est`` = summarized count + total decrement: never below the true count
    and above it by at most ``total / (counters + 1)``.  Rows with ``n_est`` of at
    least ``threshold * total`` are kept.
    """
    tokens = dump_records(spark, tables_dir).select(F.explode(whitespace_tokens("value")).alias("word"))
    merged, decrement, total = heavy_hitter_counts(tokens, "word", counters)
    est = merged.select(F.col("item").alias("word"), (F.col("count") + F.lit(decrement)).alias("n_est"))
    return est.where(F.col("n_est") >= F.lit(threshold * total))
