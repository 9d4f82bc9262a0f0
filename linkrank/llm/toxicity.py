"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up one weight per term.  A factorization machine also learns a
weight for each pair of terms, as the product of two short vectors, so an insult next
to the mention of a group can count for more than the two apart.

Terms are the distinct lower-cased words of a text and the first letters of longer
words (inflected and compounded insults share their beginning), hashed into buckets.
Training has three steps:

1. a bounded sample of the labelled rows is chosen by a hash of the row's id;
2. for every bucket the share of toxic and other documents holding it is counted, and
   the buckets that differ most by a chi-squared test become the model's features;
3. Spark's factorization machine is fitted on the sampled rows in those features.

Scoring reads each whole text once; a text's score depends on its words alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

BUCKETS = 1 << 20
PREFIXES = (4, 5, 6, 7)
WORD = re.compile(r"\w+")
# Words remembered per worker while scoring; the memory is emptied when full.
REMEMBERED_WORDS = 150_000


def word_buckets(word: str) -> set[int]:
    """Hash buckets of one lower-cased word: the word itself and its beginnings."""
    terms = [word, *(f"{word[:n]}*" for n in PREFIXES if len(word) >= n)]
    return {crc32(t.encode()) % BUCKETS for t in terms}


def text_buckets(text: str | None) -> set[int]:
    """Hash buckets of all terms of a text; a null text has none."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found |= word_buckets(word)
    return found


@dataclass
class ToxicityModel:
    """Feature buckets with their linear weights and factor vectors."""

    index: dict[int, int]
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, features: list[int]) -> float:
        """Probability of the toxic class, from the positions of the features present."""
        z = self.intercept
        if features:
            v = self.factors[features]
            total = v.sum(axis=0)
            z += self.linear[features].sum() + 0.5 * float((total * total).sum() - (v * v).sum())
        return float(1.0 / (1.0 + np.exp(-np.clip(z, -50, 50))))


def _bucket_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros((2, BUCKETS), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            counts[int(toxic), list(text_buckets(text))] += 1
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pd.DataFrame({"bucket": seen, "other": counts[0, seen], "toxic": counts[1, seen]})


def sample_labelled(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, toxic`` of at most about ``max_rows`` labelled documents, chosen by id hash.

    Labels without a document, a class or an id are left out; an id labelled twice
    counts as toxic if either label does.  Only the sampled ids, bounded by
    ``max_rows``, are broadcast to the documents.
    """
    classes = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = classes.count()
    if total > max_rows:
        cut = int(max_rows / total * (1 << 31))
        classes = classes.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) < cut)
    chosen = classes.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 512,
                 min_chi2: float = 30.0, factors: int = 4, rounds: int = 40) -> ToxicityModel:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    ``max_rows`` bounds the labelled documents used, ``max_features`` the model's size;
    ``min_chi2`` keeps out words that only a few copies of one text share by chance.
    Without a document of each class the model gives every text the share of toxic
    documents seen (0 without any labels).
    """
    checkpoint_root(docs.sparkSession)
    # Read back from here, so that neither counting nor training scans the documents again.
    sample = sample_labelled(docs, labels, max_rows).checkpoint()
    counts = sample.mapInPandas(_bucket_counts, "bucket long, other long, toxic long").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    size = sample.groupBy("toxic").count().collect()
    rows = {r["toxic"]: r["count"] for r in size}
    n0, n1 = rows.get(0, 0), rows.get(1, 0)
    if not n0 or not n1:
        share = min(max(n1 / max(n0 + n1, 1), 1e-9), 1 - 1e-9)
        return ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, factors)))
    n, seen = float(n0 + n1), F.col("toxic") + F.col("other")
    gap = F.col("toxic") * F.lit(float(n0)) - F.col("other") * F.lit(float(n1))
    chi2 = gap * gap * n / (F.lit(float(n0) * n1) * seen * F.greatest(F.lit(n) - seen, F.lit(1.0)))
    best = counts.select("bucket", chi2.alias("chi2")).where(F.col("chi2") > min_chi2).orderBy(F.desc("chi2"), "bucket").limit(max_features)
    index = {r["bucket"]: i for i, r in enumerate(best.collect())}
    if not index:
        return ToxicityModel({}, float(np.log(n1 / n0)), np.zeros(0), np.zeros((0, factors)))
    width = len(index)

    @F.udf(VectorUDT())
    def present(text):
        return SparseVector(width, {index[b]: 1.0 for b in text_buckets(text) if b in index})

    training = sample.select(present("text").alias("features"), F.col("toxic").cast("double").alias("label")).coalesce(4).cache()
    fitted = FMClassifier(factorSize=factors, maxIter=rounds, stepSize=0.1, regParam=1e-3, initStd=0.01, seed=7).fit(training)
    training.unpersist()
    return ToxicityModel(index, float(fitted.intercept), fitted.linear.toArray(), fitted.factors.toArray())


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's probability that each text is toxic; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            out = []
            for value in texts:
                present: set[int] = set()
                for word in set(WORD.findall((value or "").lower())):
                    features = known.get(word)
                    if features is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        features = tuple(model.index[b] for b in word_buckets(word) if b in model.index)
                        known[word] = features
                    if features:
                        present.update(features)
                out.append(model.score(sorted(present)))
            yield pd.Series(out, dtype="float64")

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``, repeats included."""
    return docs.select("doc_id", toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` scored below 0.5, with all their columns."""
    return docs.where(toxicity_score(model, docs["text"]) < 0.5)
