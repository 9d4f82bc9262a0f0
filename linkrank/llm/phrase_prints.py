"""Document fingerprints from locally consistent parsing.

A text is parsed bottom-up.  On each level, runs of equal names become one name; then
deterministic coin tossing turns every name into a small label that depends only on itself
and a few names to its left: the number of the lowest bit in which it differs from its
neighbour, with that bit, and the same again on the labels.  Neighbouring labels always
differ, so local maxima lie a few places apart; they start the phrases that are the names of
the next level.  Where a phrase begins is decided by its surroundings alone, so equal
substrings get the same phrases inside, at whatever offset they stand.

The fingerprint is a min-hash signature of all phrase names from level ``FIRST_LEVEL`` up:
each name falls into one of ``SLOTS`` slots, which keeps its smallest value.  The share of equal
slots estimates how many phrases two texts have in common.

All texts of a batch are parsed in the same numpy arrays; phrases never cross texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 64
FIRST_LEVEL = 2
EMPTY = 0xFFFF
# Code points parsed together.
TEXT_BLOCK = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values: equal in, equal out, and no visible order."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * ODD
    return x ^ (x >> np.uint64(32))


def _toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One coin toss: twice the lowest bit's number in which a name differs from the one before, plus that bit.

    ``first`` marks where texts begin; there the name is compared with its own complement.
    """
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[first] = ~names[first]
    differ = names ^ before
    place = np.bitwise_count((differ & (~differ + names.dtype.type(1))) - names.dtype.type(1)).astype(names.dtype)
    return (place << names.dtype.type(1)) | ((names >> place) & names.dtype.type(1))


def _next_level(names: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of the next level, with the text each belongs to."""
    first = np.append(True, owner[1:] != owner[:-1])
    runs = np.flatnonzero(first | np.append(True, names[1:] != names[:-1]))
    length = np.diff(np.append(runs, len(names))).astype(np.uint64)
    names, owner, first = _mix(names[runs] + length * ODD), owner[runs], first[runs]
    label = _toss(names, first).astype(np.uint8)
    for _ in range(3):
        label = _toss(label, first)
    left, right = np.append(np.uint8(255), label[:-1]), np.append(label[1:], np.uint8(255))
    last = np.append(first[1:], True)
    start = first | ((label > left) & (label > right) & ~last)
    starts = np.flatnonzero(start)
    place = np.arange(len(names)) - np.repeat(starts, np.diff(np.append(starts, len(names))))
    weight = np.cumprod(np.full(int(place.max()) + 1, ODD))[place]
    return _mix(np.add.reduceat(names * weight, starts)), owner[starts]


def signatures(texts: list[str]) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit values per text; all ``EMPTY`` for an empty text."""
    out = np.full((len(texts), SLOTS), EMPTY, dtype=np.uint16)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    if not sizes.sum():
        return out
    names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    level = 0
    while len(names):
        names, owner = _next_level(names, owner)
        level += 1
        alone = np.bincount(owner, minlength=len(texts))[owner] == 1
        new = slice(None) if level >= FIRST_LEVEL else alone  # a text of one phrase still gets a name
        value = np.minimum(names[new] >> np.uint64(48), EMPTY - 1).astype(np.uint16)
        np.minimum.at(out, (owner[new], (names[new] % np.uint64(SLOTS)).astype(np.int64)), value)
        names, owner = names[~alone], owner[~alone]
    return out


def fingerprint(text: Column) -> Column:
    """The signature of each text as hexadecimal text; null counts as an empty text."""

    @F.pandas_udf("string")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            texts, out, start, size = [t or "" for t in texts], [], 0, 0
            for i, t in enumerate(texts, 1):
                size += len(t)
                if size >= TEXT_BLOCK or i == len(texts):
                    out += [row.tobytes().hex() for row in signatures(texts[start:i]).astype(">u2")]
                    start, size = i, 0
            yield pd.Series(out, dtype="object")

    return prints(text)


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of phrases two fingerprints have in common, 0 to 1; equal ones give 1.

    Slots empty in both say nothing and are not counted.  A null fingerprint gives 0.
    """

    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        blank = "ffff" * SLOTS
        x, y = (np.frombuffer(bytes.fromhex("".join(s.fillna(blank))), dtype=">u2").reshape(-1, SLOTS) for s in (a, b))
        used = ((x != EMPTY) | (y != EMPTY)).sum(axis=1)
        same = ((x == y) & (x != EMPTY)).sum(axis=1)
        return pd.Series(np.where(used == 0, 1.0, same / np.maximum(used, 1))).where((a.notna() & b.notna()).to_numpy(), 0.0)

    return share(one, other)
