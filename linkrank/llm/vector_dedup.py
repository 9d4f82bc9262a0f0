"""Near-duplicate embeddings: p-stable hash tables, then exact cosine checks.

Vectors are scaled to length 1.  Each of ``tables`` hash tables projects them on
``projections`` random Gaussian directions and rounds every projection down to steps of
``width``; vectors at a small Euclidean distance tend to share all rounded values, which
form their bucket.  Within a bucket all cosines are computed in double precision.

With the defaults, two vectors with cosine 0.9 share a bucket of some table with
probability 0.93, and with cosine 0.95 with probability 0.99.  Vectors at random angles share
one in about a thousand buckets; raise ``projections`` by about two per tenfold growth
of the collection, and ``tables`` with it.

Equal vectors are merged first and counted, so a group of copies costs one row.  A bucket
above ``BLOCK`` vectors is cut into blocks and every two blocks meet in a task of their
own, so no bucket, however full, is left out or has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import component_stars
from linkrank.operators.propagate import maybe_broadcast
from linkrank.session import checkpoint_root

BLOCK = 1000
KEY = ["table", "bucket", "low", "high"]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hashed(tables: int, projections: int, width: float, seed: int):
    """A function adding ``unit`` (the scaled vector) and ``buckets`` (one per table) to batches."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, tuple] = {}
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].map(len)):
                if size not in known:
                    rng = np.random.default_rng([seed, size])
                    known[size] = (rng.standard_normal((size, tables * projections)), rng.uniform(0, width, tables * projections),
                                   rng.integers(1, 1 << 62, projections) * 2 + 1)
                directions, shift, mix = known[size]
                unit = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
                unit /= np.abs(unit).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                steps = np.floor((unit @ directions + shift) / width).astype(np.int64).reshape(len(unit), tables, projections)
                buckets = (steps * mix).sum(axis=2) + size
                yield pd.DataFrame({"id": rows["id"].to_numpy(), "copies": rows["copies"].to_numpy(),
                                    "unit": list(unit), "buckets": list(buckets)})

    return add


def _smallest_reachable(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For ``size`` nodes with edges ``a, b``: the smallest node each one reaches."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _close_pairs(rows: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs of one bucket (or two of its blocks).

    A pair that met in an earlier table is left to that table, so it counts once.
    """
    table, low, high = (rows[k].iat[0] for k in ("table", "low", "high"))
    part = rows["part"].to_numpy()
    left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
    if not len(left) or not len(right):
        return left[:0], right[:0]
    unit, buckets = np.stack(rows["unit"].to_numpy()), np.stack(rows["buckets"].to_numpy())[:, :table]
    found = []
    for start in range(0, len(left), 128):
        some = left[start:start + 128]
        i, j = np.nonzero(unit[some] @ unit[right].T >= threshold)
        a, b = some[i], right[j]
        keep = (a < b) if low == high else np.ones(len(a), dtype=bool)
        a, b = a[keep], b[keep]
        new = ~(buckets[a] == buckets[b]).any(axis=1)
        found.append((a[new], b[new]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _compare(threshold: float):
    """A function from sorted bucket rows to ``id, links, near``: links found and a linked id."""

    def links(rows: pd.DataFrame) -> pd.DataFrame | None:
        a, b = _close_pairs(rows, threshold)
        if not len(a):
            return None
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        count = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        hit = np.flatnonzero(count)
        near = _smallest_reachable(len(ids), a, b)
        return pd.DataFrame({"id": ids[hit], "links": count[hit].astype(np.int64), "near": ids[near[hit]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rows[KEY].to_numpy()
            starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))).tolist()
            found = [links(rows.iloc[i:j]) for i, j in zip(starts, starts[1:]) if j - i > 1]
            rest = rows.iloc[starts[-1]:]  # its bucket may go on in the next batch
            if found := [x for x in found if x is not None]:
                yield pd.concat(found)
        if rest is not None and len(rest) > 1 and (last := links(rest)) is not None:
            yield last

    return run


def link_vectors(vectors: DataFrame, threshold: float = 0.9, tables: int = 16, projections: int = 12,
                 width: float = 2.5, seed: int = 1) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for ``vectors (vec_id, embedding)``.

    ``n_links`` counts the other vectors linked directly, copies included; ``component_id``
    is the smallest ``vec_id`` reachable over links; ``kept`` marks the vector that stands for
    its component.  Vectors without a direction, and those of another length than all
    others, link with nothing.  Rows equal in id and vector give one row.
    """
    checkpoint_root(vectors.sparkSession)
    digest = F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    rows = vectors.select("vec_id", F.when(usable(F.col("embedding")), digest).alias("digest")).distinct().checkpoint()
    counted = rows.where("digest is not null").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    counted = counted.checkpoint()
    distinct = vectors.select(F.col("vec_id").alias("id"), "embedding", digest.alias("digest")).join(
        counted, on=["id", "digest"]).dropDuplicates(["id", "digest"]).select("id", "copies", "embedding")
    hashed = distinct.mapInPandas(_hashed(tables, projections, width, seed),
                                  "id long, copies long, unit array<double>, buckets array<long>").checkpoint()
    placed = hashed.select("*", F.posexplode("buckets").alias("table", "bucket"))
    full = placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BLOCK).select(
        "table", "bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")).checkpoint()
    blocks = F.coalesce("blocks", F.lit(1))
    cut = placed.join(maybe_broadcast(full, full.count()), on=["table", "bucket"], how="left").withColumn(
        "part", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "table", "bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "part", "id", "copies", "unit", "buckets")
    found = met.repartition(*KEY).sortWithinPartitions(*KEY).mapInPandas(
        _compare(threshold), "id long, links long, near long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    stars = component_stars(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    groups = counted.join(links, on="id", how="left").join(stars, F.col("id") == F.col("node"), "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).checkpoint()
    return rows.join(groups, on="digest", how="left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
