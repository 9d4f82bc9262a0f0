"""Mergeable frequency summaries for one-pass heavy hitters.

``heavy_hitter_counts`` builds a Misra-Gries summary of at most ``counters``
entries per task over Arrow batches (exact counts inside a batch, then the
summary's merge-and-decrement step), so a task's memory is bounded by
``counters`` plus one batch whatever the data.  Partition summaries are merged
with a distributed sum.  With ``D`` the total decrement, every summarized count
``c`` satisfies ``n - D <= c <= n`` and ``D <= total / (counters + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

SUMMARY_SCHEMA = "item string, count long, decrement long, total long"


def _summarize(column: str, counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        decrement = 0
        total = 0
        for pdf in batches:
            counts = pdf[column].value_counts(dropna=True)
            total += int(counts.sum())
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = int(summary.nlargest(counters + 1).iloc[-1])
                summary = summary - cut
                summary = summary[summary > 0]
                decrement += cut
        rows = pd.DataFrame({"item": summary.index.astype(object), "count": summary.values.astype("int64")})
        rows["decrement"] = 0
        rows["total"] = 0
        tail = pd.DataFrame({"item": [None], "count": [0], "decrement": [decrement], "total": [total]})
        yield pd.concat([rows, tail], ignore_index=True)

    return run


def heavy_hitter_counts(df: DataFrame, column: str, counters: int) -> tuple[DataFrame, int, int]:
    """Merged summary ``item, count`` with the total decrement ``D`` and item total ``T``.

    ``count + D`` is an upper bound of an item's true count that exceeds it by at
    most ``D <= T / (counters + 1)``; items absent from the summary occur at most
    ``D`` times.
    """
    checkpoint_root(df.sparkSession)
    parts = df.select(F.col(column)).mapInPandas(_summarize(column, counters), SUMMARY_SCHEMA).checkpoint()
    scalars = parts.agg(F.sum("decrement").alias("d"), F.sum("total").alias("t")).first()
    merged = parts.where(F.col("item").isNotNull()).groupBy("item").agg(F.sum("count").alias("count"))
    return merged, int(scalars["d"] or 0), int(scalars["t"] or 0)
