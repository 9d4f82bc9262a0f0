"""Previous-row lookups in time order without one task per hot key.

A plain ``lag`` over ``Window.partitionBy(key)`` sorts all rows of a key in one
task, so an article holding a third of all edits becomes a single straggler.
Here rows are ordered inside (key, time bucket) windows; the first row of each
bucket takes its predecessor from a per-bucket summary (one row per key and
bucket), which is small even for the hottest key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root, shuffle_partitions

HOUR_MS = 3_600_000


def lag_in_time_order(df: DataFrame, key: str, time_ms: str, tiebreak: str, value: Column, out: str,
                      bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same ``key`` ordered by
    (``time_ms``, ``tiebreak``); null for a key's first row."""
    bucket = F.floor(F.col(time_ms) / F.lit(bucket_ms))
    staged = df.withColumn("_bucket", bucket).withColumn("_value", value)
    order = F.struct(time_ms, tiebreak)
    inner = Window.partitionBy(key, "_bucket").orderBy(time_ms, tiebreak)
    within = staged.withColumn("_prev", F.lag("_value").over(inner)).withColumn(
        "_first", F.row_number().over(inner) == 1
    )
    last = staged.groupBy(key, "_bucket").agg(F.max_by("_value", order).alias("_last"))
    outer = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", F.lag("_last").over(outer).alias("_carried"))
    joined = within.join(carried, on=[key, "_bucket"], how="left")
    result = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))
    return joined.withColumn(out, result).drop("_bucket", "_value", "_prev", "_first", "_carried")


def sessions_in_time_order(df: DataFrame, key: str, time_ms: str, gap_ms: int,
                           bucket_ms: int = HOUR_MS) -> DataFrame:
    """Maximal runs of rows per ``key`` whose neighbours are at most ``gap_ms`` apart.

    Returns ``key, start_ms, end_ms, rows``.  Runs are first cut inside (key, time
    bucket) windows, then the bucket-local runs -- at most a few per key and
    bucket -- are merged across bucket edges in a second, per-key window.
    """
    bucket = F.floor(F.col(time_ms) / F.lit(bucket_ms))
    staged = df.select(key, F.col(time_ms).alias("_t"), bucket.alias("_b"))
    inner = Window.partitionBy(key, "_b").orderBy("_t")
    prev = F.lag("_t").over(inner)
    cut = (prev.isNull() | (F.col("_t") - prev > F.lit(gap_ms))).cast("int")
    running = Window.partitionBy(key, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = staged.withColumn("_cut", cut).withColumn("_local", F.sum("_cut").over(running))
    local = numbered.groupBy(key, "_b", "_local").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n")
    )
    outer = Window.partitionBy(key).orderBy("_s", "_e")
    prev_end = F.lag("_e").over(outer)
    cut2 = (prev_end.isNull() | (F.col("_s") - prev_end > F.lit(gap_ms))).cast("int")
    running2 = Window.partitionBy(key).orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = local.withColumn("_cut", cut2).withColumn("_g", F.sum("_cut").over(running2))
    return merged.groupBy(key, "_g").agg(
        F.min("_s").alias("start_ms"), F.max("_e").alias("end_ms"), F.sum("_n").alias("rows")
    ).drop("_g")


def number_in_time_order(df: DataFrame, key: str, time_ms: str, tiebreak: str, out: str, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Add ``out`` = place of each row among those of its ``key`` in order of (``time_ms``, ``tiebreak``), from 0.

    Rows are numbered within (key, time bucket); each bucket starts after the rows of all earlier ones.
    """
    staged = df.withColumn("_bucket", F.floor(F.col(time_ms) / F.lit(bucket_ms)))
    sizes = staged.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inner = Window.partitionBy(key, "_bucket").orderBy(time_ms, tiebreak)
    numbered = staged.withColumn("_place", F.row_number().over(inner)).join(starts, on=[key, "_bucket"])
    return numbered.withColumn(out, F.col("_start") + F.col("_place") - 1).drop("_bucket", "_place", "_start")


def number_in_order(df: DataFrame, group: str, order: list[Column], out: str) -> DataFrame:
    """Add ``out`` = place of each row within its ``group`` by ``order``, from 1.

    Rows are dealt out by ranges of (group, order), so a group of any size is sorted by several tasks.
    A row's place is the one within its range plus the group's rows in the ranges before it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = df.repartitionByRange(shuffle_partitions(spark), group, *order).sortWithinPartitions(group, *order)
    placed = ranges.withColumn("_range", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    sizes = placed.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "_range", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    numbered = placed.join(starts, on=[group, "_range"])
    return numbered.withColumn(out, F.col("_start") + F.col("_row") - F.col("_first") + 1).drop("_range", "_row", "_first", "_start")
