"""SimHash near-duplicates: 64-bit fingerprints linked by anchor points.

A text's fingerprint takes, for each of 64 bits, the majority over the hashes of its word
shingles; texts that share most shingles differ in few bits.  To find all fingerprints
within ``max_bits`` bits of each other without comparing all pairs:

* of two such fingerprints, the lower or the upper halves differ in at most
  ``max_bits // 2`` bits (one, at most, for the supported distances);
* the code words of the [31, 26] Hamming code serve as anchors of a half: every 31-bit
  value lies within covering radius 1 of exactly one anchor;
* a fingerprint is therefore registered at its nearest anchor and replicated to every
  anchor within radius 1 plus threshold 1 -- 16 at most for a half.  Two halves within
  one bit of each other meet at an anchor, where the whole fingerprints are compared.

Equal fingerprints are merged before all this, so a group of copies costs one row however
large it is, and a fingerprint has a bounded number of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import component_stars
from linkrank.session import checkpoint_root

SEED = 42
HALF_BITS = 31
# Hashes whose bits are counted at once.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Unsigned 64-bit fingerprint; 0 for a text without words or a null text.

    ``A-Z`` is lower-cased and words are parted by ASCII white space.  Repeated shingles
    count each time; a text with fewer words than ``shingle`` is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    ends = starts[min(shingle, len(words)):]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends)), dtype="<u8", count=len(ends))
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), BLOCK):
        part = hashes[i:i + BLOCK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``text_fingerprint`` as a signed long column."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return prints(text)


def _anchors(half: Column) -> tuple[Column, Column]:
    """The nearest anchor of a 31-bit value, and all anchors within two bits of it.

    Bits are numbered from 1; the syndrome is the XOR of the numbers of the set bits.
    Flipping bit ``i`` and bit ``i XOR syndrome`` gives a code word, where bit 0 stands
    for no bit at all.
    """
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (i - 1) for i in range(1, HALF_BITS + 1) if i >> k & 1)
        syndrome = syndrome.bitwiseOR(F.shiftleft(F.bit_count(half.bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(1)), k))
    bits = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(HALF_BITS)))
    flips = F.filter(F.sequence(F.lit(0), F.lit(HALF_BITS)), lambda i: i < i.bitwiseXOR(syndrome))
    around = F.transform(flips, lambda i: half.bitwiseXOR(F.get(bits, i)).bitwiseXOR(F.get(bits, i.bitwiseXOR(syndrome))))
    return half.bitwiseXOR(F.get(bits, syndrome)), F.when(syndrome == 0, F.array(half)).otherwise(around)


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """``a, b`` of all pairs of ``prints (id, fingerprint)`` that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once.  Pairs may be listed more than once.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    mask = F.lit((1 << HALF_BITS) - 1)
    halves = prints.select("id", "fingerprint", F.posexplode(F.array(
        F.col("fingerprint").bitwiseAND(mask), F.shiftrightunsigned("fingerprint", 32).bitwiseAND(mask))).alias("side", "half"))
    nearest, around = _anchors(F.col("half"))
    own = halves.select("side", nearest.alias("anchor"), F.col("id").alias("a"), F.col("fingerprint").alias("fa"))
    near = halves.select("side", F.explode(around).alias("anchor"), F.col("id").alias("b"), F.col("fingerprint").alias("fb"))
    close = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return own.join(near, on=["side", "anchor"]).where((F.col("fa") != F.col("fb")) & close).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own
    included.  Empty and null texts share fingerprint 0 and link like any other.  Repeated
    rows each get their group; a null ``doc_id`` joins a group but never names it.
    """
    checkpoint_root(docs.sparkSession)
    found = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).checkpoint()
    stars = component_stars(fingerprint_links(distinct.where("id is not null"), max_bits))
    groups = distinct.join(stars, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return found.join(groups, on="fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of every near-duplicate group, all columns kept.

    Of rows that repeat a kept ``doc_id`` one stays.  Rows without an id stay.
    """
    groups = near_duplicate_groups(docs, shingle, max_bits)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    kept = kept.select(F.col("doc_id").alias("kept_id"), "n")
    rows = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left_semi")
    if not kept.where("n > 1").isEmpty():
        rows = rows.dropDuplicates(["doc_id"])
    return rows.unionByName(docs.where(docs["doc_id"].isNull()))
