"""Licence scan: which paragraphs of a corpus state a licence, and of which family.

A multinomial logistic regression over word n-grams is trained on the spot.  Its terms are
the longer words and the word pairs of the notices in ``NOTICES``, without those made of
the commonest words; its examples are these
notices, whole and in part, alone and set into ordinary paragraphs of the corpus, and such
paragraphs without one.  An L1 penalty keeps the weights sparse.

A prediction is confirmed by comparison with the family's notices: the paragraph must hold
enough of one notice's terms.  A paragraph that looks like a licence, but whose family is less
probable than a threshold or not confirmed, is reported as ``unknown``; the threshold is
calibrated on examples kept out of the training, so that of the families named there at
most one in a hundred is wrong.

All of it is DataFrame work inside the JVM.  The corpus is read once for the scan: its terms
meet the small table of model terms in a broadcast join, and only paragraphs with a hit are
shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

# Short notices by which works name their licence, per family.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org licenses LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "BSD": [
        "Licensed under the BSD 3-Clause License",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": ["Licensed under the GNU Lesser General Public License, version 2.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "proprietary": [
        "All rights reserved",
        "All rights reserved. No part of this publication may be reproduced or distributed without prior written permission",
    ],
}
NONE, UNKNOWN = "none", "unknown"
MIN_OVERLAP = 0.6
# Single words count as terms from this length on.
LONG_WORD = 5


def _terms(text: Column) -> Column:
    """The longer words and the word pairs of a text, lower-cased."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def terms(ws: Column) -> Column:
        pairs = F.zip_with(ws, F.slice(ws, F.lit(2), F.size(ws)), lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(F.filter(ws, lambda w: F.length(w) >= LONG_WORD), F.array_compact(pairs))

    # As the only element of an array the words are bound to a name, so the text is split once.
    return F.flatten(F.transform(F.array(words), terms))


def paragraphs_of(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, line_no, paragraph`` of every line, ``line_no`` from 0."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "paragraph"))


def _hits(paragraphs: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``hits``, the numbers of the model terms in each paragraph; those without any are left out."""
    keys = [c for c in paragraphs.columns if c != "paragraph"]
    # The inner form of explode would compute the terms again to filter out empty lists.
    every = paragraphs.select(*keys, F.explode_outer(_terms(F.col("paragraph"))).alias("term"))
    found = every.join(F.broadcast(terms), on="term")
    return found.groupBy(*keys).agg(F.collect_set("term_no").alias("hits"))


def _notices(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(i, f, t) for i, (f, t) in enumerate((f, t) for f, ts in NOTICES.items() for t in ts)],
                                 "number int, family string, notice string")


def training_examples(paragraphs: DataFrame, notices: DataFrame, max_rows: int) -> DataFrame:
    """``example, family, paragraph`` from about ``max_rows`` corpus paragraphs and all notices.

    Paragraphs are drawn by a hash of their text.  Two thirds get a notice: alone, without its
    last word, or between the words of the paragraph; the rest are examples of no licence.
    """
    total, count = paragraphs.count(), notices.count()
    draw = F.pmod(F.xxhash64("paragraph"), F.lit(1 << 30))
    plain = paragraphs.where(draw < int(min(1.0, max_rows / max(total, 1)) * (1 << 30))).where(
        ~F.lower("paragraph").rlike("licen[cs]e|copyright|permission|reserved")).select("paragraph").distinct()
    chance = F.pmod(F.xxhash64("paragraph", F.lit(1)), F.lit(1 << 30))
    dealt = plain.withColumn("number", (chance % (count + count // 2)).cast("int")).withColumn("way", F.floor(chance / 4096) % 4)
    mixed = dealt.join(F.broadcast(notices), on="number", how="left")
    words = F.split("notice", " ")
    part = (F.when(F.col("way") == 0, F.col("notice"))
            .when(F.col("way") == 1, F.array_join(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))), " "))
            .otherwise(F.concat_ws(" ", F.substring("paragraph", 1, 80), F.col("notice"),
                                   F.when(F.col("way") == 3, F.substring("paragraph", 81, 80)))))
    made = mixed.select(F.coalesce("family", F.lit(NONE)).alias("family"), F.coalesce(part, "paragraph").alias("paragraph"))
    alone = notices.select("family", F.col("notice").alias("paragraph"))
    return made.unionByName(alone).withColumn("example", F.monotonically_increasing_id()).select("example", "family", "paragraph")


def _odds(weights: list[float], base: float) -> Column:
    """The odds of one class from the model terms in ``hits``."""
    per_term = F.array(*map(F.lit, weights))
    return F.exp(F.aggregate("hits", F.lit(base), lambda total, i: total + F.get(per_term, i)))


def _judged(rows: DataFrame, model: LogisticRegressionModel, families: list[str]) -> DataFrame:
    """Add ``licence`` (the chance of any family), ``best`` family and its ``probability`` to ``hits``."""
    weights, base = model.coefficientMatrix.toArray().tolist(), model.interceptVector.toArray().tolist()
    rows = rows.withColumn("scores", F.array(*(_odds(w, b) for w, b in zip(weights, base, strict=True))))
    total = F.aggregate("scores", F.lit(0.0), lambda a, b: a + b)
    named = F.slice("scores", 2, len(families))
    return rows.withColumn("licence", 1 - F.get("scores", 0) / total).withColumn("probability", F.array_max(named) / total).withColumn(
        "best", F.get(F.array(*map(F.lit, families)), F.array_position(named, F.array_max(named)).cast("int"))).drop("scores")


def scan_licenses(docs: DataFrame, max_rows: int = 6000) -> DataFrame:
    """``doc_id, line_no, family, probability, overlap`` of every licence paragraph of ``docs``.

    ``overlap`` is the share of terms that the paragraph has of the best matching notice of its
    family.  Documents without a licence, null and empty texts give no row; a licence stated on
    two lines gives two, rows equal in ``doc_id`` and text give one.  ``max_rows`` bounds the
    training examples.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    paragraphs, notices = paragraphs_of(docs), _notices(spark)
    common = set(StopWordsRemover.loadDefaultStopWords("english"))
    in_notice = [(n["family"], [t for t in n["terms"] if not common.issuperset(t.split(" "))]) for n in notices.select(
        "family", F.array_distinct(_terms(F.col("notice"))).alias("terms")).collect()]
    terms = {t: i for i, t in enumerate(sorted({t for _, ts in in_notice for t in ts}))}
    term_table = spark.createDataFrame(list(terms.items()), "term string, term_no int")
    families = [NONE, *NOTICES]
    label = (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double")
    made = training_examples(paragraphs, notices, max_rows).checkpoint()
    examples = made.select("example", "family").join(_hits(made, term_table).drop("family"), on="example", how="left").select(
        "example", "family", label.alias("label"), F.coalesce("hits", F.array().cast("array<int>")).alias("hits"))
    features = F.transform(F.sequence(F.lit(0), F.lit(len(terms) - 1)), lambda i: F.array_contains("hits", i).cast("double"))
    examples = examples.withColumn("features", array_to_vector(features)).coalesce(4).checkpoint()
    kept_out = F.col("example") % 5 == 0
    model = LogisticRegression(regParam=1e-4, elasticNetParam=0.5, maxIter=40, family="multinomial").fit(examples.where(~kept_out))
    wrong = _judged(examples.where(kept_out), model, families).where("licence > 0.5 and best != family").agg(
        F.percentile("probability", F.lit(0.99))).first()[0]
    threshold = max(0.5, wrong or 0.0)
    found = _judged(_hits(paragraphs, term_table), model, families).where("licence > 0.5")
    overlap = F.lit(0.0)
    for family, in_one in in_notice:
        numbers = F.array(*(F.lit(terms[t]) for t in in_one))
        share = F.size(F.array_intersect("hits", numbers)) / len(in_one)
        overlap = F.greatest(overlap, F.when(F.col("best") == family, share).otherwise(0.0))
    sure = (F.col("probability") >= threshold) & (F.col("overlap") >= MIN_OVERLAP)
    return found.withColumn("overlap", overlap).select(
        "doc_id", "line_no", F.when(sure, F.col("best")).otherwise(UNKNOWN).alias("family"), "probability", "overlap")
