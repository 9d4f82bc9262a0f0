"""From raw documents to token ids: the stages of the training corpus, in order.

Each stage takes the documents that the one before it kept and returns a DataFrame; its
result is written as Parquet and read again as the next stage's input, so a lost executor
or a stopped run costs one stage at most.  All stages but the last return the columns of
``documents``.

Null and empty texts pass every stage as documents without words; among near-duplicates the
smallest ``doc_id`` stays, and of rows equal in id and text one.  Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm import byte_bpe, line_dedup, mixing, simhash, toxicity
from linkrank.session import scratch_dir
from linkrank.sources import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model trained on the labels does not find toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that repeat an earlier one are cut out of the texts."""
    return line_dedup.dedup_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample in which large sources weigh less and small ones more."""
    return mixing.sample_mix(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they give when decoded again."""
    pairs = byte_bpe.round_trip(docs, byte_bpe.BytePairs(byte_bpe.vocabulary_path()))
    return pairs.select("doc_id", F.col("ids").alias("token_ids"), F.size("ids").cast("long").alias("n_tokens"),
                        F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return what the last one wrote."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
