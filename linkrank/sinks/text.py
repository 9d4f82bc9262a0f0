"""Line formats and the text writer.

Spark's text writer is used rather than CSV: CSV would quote empty fields and
titles holding ``"``, while these formats write every value unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rank_state_lines(state: DataFrame) -> DataFrame:
    """``title TAB rank TAB link link ...``; a page without links ends in TAB.

    The rank is written by the double-to-string cast, which reads back exactly.
    """
    line = F.concat_ws("\t", F.col("title"), F.col("rank").cast("string"), F.array_join("links", " "))
    return state.select(line.alias("value"))


def link_list_lines(adj: DataFrame) -> DataFrame:
    """``title TAB link,link,``: a comma after every link, ``title TAB`` when none."""
    joined = F.array_join(F.transform("links", lambda x: F.concat(x, F.lit(","))), "")
    return adj.select(F.concat(F.col("title"), F.lit("\t"), joined).alias("value"))


def counts_tsv_lines(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """``key TAB n``."""
    return counts.select(F.concat(F.col(key), F.lit("\t"), F.col(n).cast("string")).alias("value"))


def counts_tuple_lines(counts: DataFrame, key: str = "word", n: str = "n") -> DataFrame:
    """``(key,n)``, the key written as is, even when empty or holding a TAB."""
    return counts.select(F.concat(F.lit("("), F.col(key), F.lit(","), F.col(n).cast("string"), F.lit(")")).alias("value"))


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a one-column ``value`` frame as text files; overwrite only when asked."""
    lines.select("value").write.mode(mode).text(path)


def sorted_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Hash-partition by ``key`` into ``shards`` partitions, each sorted by key.

    Adds ``shard`` (the partition) and ``position`` (0-based within the shard,
    in ascending code-point order of the key).  The order is inside each shard
    only; there is no global order.  Writing the result gives one sorted file
    per shard.
    """
    laid = df.repartition(shards, key).sortWithinPartitions(key)
    shard = F.spark_partition_id()
    position = F.monotonically_increasing_id() - (shard.cast("bigint") * F.lit(1 << 33))
    return laid.select(shard.alias("shard"), position.alias("position"), *df.columns)


def write_rank_state(state: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``title, rank, links`` as ``title TAB rank TAB link link ...`` lines."""
    write_lines(rank_state_lines(state), path, mode)


def write_link_list(adj: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``title, links`` as ``title TAB link,link,`` lines."""
    write_lines(link_list_lines(adj), path, mode)


def write_counts_tsv(counts: DataFrame, path: str, key: str = "word", mode: str = "errorifexists") -> None:
    """Save ``key, n`` as ``key TAB n`` lines."""
    write_lines(counts_tsv_lines(counts, key), path, mode)


def write_counts_tuple(counts: DataFrame, path: str, key: str = "word", mode: str = "errorifexists") -> None:
    """Save ``key, n`` as ``(key,n)`` lines."""
    write_lines(counts_tuple_lines(counts, key), path, mode)
