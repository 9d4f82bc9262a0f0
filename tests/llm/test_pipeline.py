"""The whole corpus pipeline on small, odd and empty tables."""

from collections import Counter

import corpus_pipeline
import pytest

from linkrank.session import scratch_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_pipeline_ends_in_ids_that_decode_to_the_texts(spark, data_root, name):
    folder = str(data_root / name)
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "token_ids", "n_tokens", "text"]
    rows = result.collect()
    given = {r["doc_id"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()}
    assert rows and {r["doc_id"] for r in rows} <= given
    assert all(r["n_tokens"] == len(r["token_ids"]) for r in rows)


def test_decoded_ids_give_the_texts(spark, data_root):
    folder = str(data_root / "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    decoded = corpus_pipeline.tokenized(spark, docs, folder).select("doc_id", "text")
    assert Counter(map(tuple, decoded.collect())) == Counter((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_pipeline_of_empty_tables(spark, data_root):
    folder = scratch_dir(spark, "empty")
    for table in ("documents", "labels"):
        spark.read.parquet(str(data_root / "sf0.001" / f"{table}.parquet")).limit(0).write.parquet(f"{folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
