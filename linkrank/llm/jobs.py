"""Whole-table jobs of the training-data operators: ``(spark, tables_dir)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import (
    byte_bpe,
    host_reputation,
    licenses,
    line_dedup,
    main_text,
    mixing,
    piece_bpe,
    simhash,
    token_alignment,
    toxicity,
    vector_dedup,
)
from linkrank.session import scratch_dir
from linkrank.sources import read_table


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents, by a checksum of the id, is held out of the training so
    that the scores can be judged on it.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its topic, the probability of its cell and whether the mix takes it."""
    docs = read_table(spark, tables_dir, "documents")
    return mixing.choose_documents(docs).select("row.doc_id", "row.source", "row.lang", "topic", "probability", "chosen")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines cut that repeat earlier passages."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: ``doc_id, fingerprint`` (hex), ``component_id``."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every document as digests, and the digest of their decoded bytes.

    ``vocabulary`` is the path of a rank file.  Two runs or two tokenizers agree on a text
    if and only if these columns agree.
    """
    pairs = byte_bpe.BytePairs(vocabulary or byte_bpe.vocabulary_path())
    return _digests(byte_bpe.round_trip(read_table(spark, tables_dir, "documents"), pairs))


def _digests(round_trip: DataFrame, *more: str) -> DataFrame:
    return round_trip.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def piece_digests(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document as digests, the digest of their decoded text, and ``agrees``.

    ``model`` is the path of a SentencePiece model of the merge type.  ``agrees`` is false for a
    document that the ``sentencepiece`` library encodes otherwise.
    """
    docs = read_table(spark, tables_dir, "documents")
    return _digests(piece_bpe.round_trip(docs, model or piece_bpe.model_path()), "agrees")


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual the matches are.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of
    both sides, groups, links, links to the token that fits best in the whole corpus, and the
    corpus-wide counts of all links together.  ``tokenizers`` is the folder of the vocabularies.
    """
    docs = read_table(spark, tables_dir, "documents")
    written = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = scratch_dir(spark, "alignment")
    token_alignment.align_tokens(docs, token_alignment.pair_of(tokenizers)).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"),
        F.size("links").cast("long").alias("n_links"), "links", written.alias("groups_sha256")).write.parquet(path)
    aligned = spark.read.parquet(path)
    weights = token_alignment.weigh_links(aligned, token_alignment.link_counts(aligned).checkpoint())
    return aligned.drop("links").join(weights, on="row", how="left").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding: ``vec_id, n_links, component_id, kept``."""
    return vector_dedup.link_vectors(read_table(spark, tables_dir, "embeddings"))


URL_RULES = [
    host_reputation.Rule("com/", "allow"),
    host_reputation.Rule("example.com/en/", "block"),
    host_reputation.Rule("www.example.com/en/", "allow"),
    host_reputation.Rule("net/es/", "block"),
    host_reputation.Rule("net/fr/", "block"),
]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the url of every page: ``page_id, host, path, rule, verdict, bad_share``.

    A page shows the document whose number ends its path; it counts as bad if that
    document is labelled toxic or of low quality.
    """
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    path = host_reputation.url_path(F.col("url"))
    shown = pages.select(host_reputation.url_host(F.col("url")).alias("host"),
                         F.regexp_extract(path, r"/([0-9]{1,18})(?:\.html)?/?$", 1).try_cast("long").alias("doc_id"))
    labels = read_table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    outcomes = shown.join(labels, on="doc_id").select("host", "bad")
    return host_reputation.judge_urls(pages, outcomes, URL_RULES).drop("url")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars``."""
    pages = main_text.extract_text(read_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def license_paragraphs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of ``documents`` that states a licence, with its family."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
