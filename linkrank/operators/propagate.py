"""Sending values along edges at scale: the inner step of every iterative graph job.

``salt_edges`` lays an edge table out once, hash-partitioned by ``(key, salt)`` and
checkpointed, so later rounds join against it without shuffling the edges again;
only the per-node values (far fewer rows) move each round.

A key with more than ``per_slice`` edges -- one page may hold a third of all links --
is split into ``ceil(degree / per_slice)`` salt slices by a hash of the edge's
target, and its value row is copied once per slice.  The table of such hot keys has
at most ``edges / per_slice`` rows, a bound that is checked before it is broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import checkpoint_laid_out, checkpoint_root, shuffle_partitions

# Edges per salt slice of one key; a key with more edges is split across tasks.
DEFAULT_PER_SLICE = 1 << 20
# Largest hot-key table that is broadcast rather than joined by shuffle.
BROADCAST_ROWS_LIMIT = 1_000_000


def maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when its counted size is within ``limit`` rows."""
    return F.broadcast(df) if rows <= limit else df


@dataclass
class SaltedEdges:
    """Edges ``key, [salt,] target, weight`` partitioned by ``(key, salt)``, or by
    ``key`` alone when no key needed splitting."""

    edges: DataFrame
    hot: DataFrame  # key, salts -- only keys split into more than one slice
    hot_rows: int
    key: str
    target: str

    @property
    def join_keys(self) -> list[str]:
        """Without hot keys the layout is by key alone, so the join is on the key alone."""
        return [self.key, "salt"] if self.hot_rows else [self.key]

    def values_by_slice(self, values: DataFrame, value_cols: list[str]) -> DataFrame:
        """Copy each key's value row once per salt slice of that key."""
        if self.hot_rows == 0:
            return values.select(self.key, *value_cols)
        hot = maybe_broadcast(self.hot, self.hot_rows)
        joined = values.join(hot, on=self.key, how="left")
        n = F.coalesce(F.col("salts"), F.lit(1))
        return joined.select(self.key, F.explode(F.sequence(F.lit(0), n - 1)).alias("salt"), *value_cols)

    def propagate(self, values: DataFrame, value: str, out: str, extra_keys: list[str] | None = None) -> DataFrame:
        """Sum of ``value * weight`` arriving at each target: ``[extra_keys..], target, out``.

        ``values`` holds ``key, value`` (plus ``extra_keys``, e.g. a topic, when one
        graph carries several value vectors at once).
        """
        extra = extra_keys or []
        sliced = self.values_by_slice(values, [value, *extra])
        # The value side is the hash build side: one node row per key and slice, far
        # smaller than the edges, which stream through in their laid-out partitions.
        sent = self.edges.join(sliced.hint("shuffle_hash"), on=self.join_keys, how="inner")
        share = F.col(value) * F.col("weight")
        return sent.groupBy(*extra, self.target).agg(F.sum(share).alias(out))


def salt_edges(edges: DataFrame, key: str, target: str, weight: str | None = None,
               per_slice: int = DEFAULT_PER_SLICE, degree: DataFrame | None = None) -> SaltedEdges:
    """Lay out ``edges`` for repeated propagation from ``key`` to ``target``.

    ``degree`` (``key, degree``) may be given when it is already known; otherwise
    it is counted.  The result is checkpointed into the session's checkpoint
    folder, which both cuts the lineage and survives the loss of executors.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = shuffle_partitions(spark)
    w = F.col(weight) if weight else F.lit(1.0)
    base = edges.select(F.col(key), F.col(target), w.cast("double").alias("weight"))
    if degree is None:
        degree = base.groupBy(key).agg(F.count(F.lit(1)).alias("degree"))
    hot = degree.where(F.col("degree") > per_slice).select(
        key, F.ceil(F.col("degree") / F.lit(per_slice)).cast("int").alias("salts")
    )
    hot_rows = hot.count()
    if hot_rows:
        hot = hot.checkpoint()
    if hot_rows == 0:
        laid_out = checkpoint_laid_out(base.repartition(parts, key).sortWithinPartitions(key))
    else:
        salts = F.coalesce(F.col("salts"), F.lit(1)).cast("bigint")
        salted = base.join(maybe_broadcast(hot, hot_rows), on=key, how="left").select(
            key, F.pmod(F.xxhash64(F.col(target)), salts).cast("int").alias("salt"), target, "weight"
        )
        laid_out = checkpoint_laid_out(salted.repartition(parts, key, "salt").sortWithinPartitions(key, "salt"))
    return SaltedEdges(edges=laid_out, hot=hot, hot_rows=hot_rows, key=key, target=target)
