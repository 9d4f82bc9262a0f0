"""Periodic runs: stretches of a text in which a few words repeat over and over.

A run of period q is a stretch of words in which words q apart are equal and which neither
neighbouring word extends.  Two equal passages at distance q, with different words before them
and after them, are a maximal pair; where they overlap or touch they cover a run from end to end,
so nothing is left to extend.

The suffixes of a block of texts are sorted by prefix doubling, and the longest common prefixes
of neighbours give a tree of intervals.  It is walked from the bottom up.  Each interval keeps its
passages in lists by the word before them; where two intervals join, passages from lists of
different words are maximal pairs, and only those near enough to repeat ``MIN_REPEATS`` times are
looked up.  The smaller interval moves into the larger one, so a text of n words takes about
n log n steps even if it is one long run.

Most words have no equal passage near them.  They are left out before the walk, by numpy.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linkrank.llm.batches import blocks

# A run has at least so many words and repeats its period so many times.
MIN_WORDS = 6
MIN_REPEATS = 4
# Characters of text whose suffixes are sorted together.
BLOCK_CHARS = 1_000_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """``ranks[k][i]``: place of the 2^k words from i on among all; equal ones share a place.

    The last ranks are all different.  Every text must end in a number that stands nowhere else.
    """
    order = np.argsort(words, kind="stable")
    some, groups = order, words[order]
    rank = np.zeros(len(words), dtype=np.int64)
    places, ranks, step = np.arange(len(words)), [], 1
    while True:
        # Suffixes of one group take the place of its first; only groups of several are sorted on.
        first = np.append(True, groups[1:] != groups[:-1])
        starts = np.flatnonzero(first)
        rank[some] = np.repeat(places[starts], np.diff(np.append(starts, len(some))))
        ranks.append(rank.copy())
        several = ~(first & np.append(first[1:], True))
        some, places = some[several], places[several]
        if not len(some):
            return ranks
        groups = rank[some] * len(words) + rank[some + step]
        order = np.argsort(groups, kind="stable")
        some, groups = some[order], groups[order]
        step *= 2


def _common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of equal words from ``a`` and from ``b`` on, for two arrays of different positions."""
    length = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        length += (ranks[k][a + length] == ranks[k][b + length]) << k
    return length


def _near_repeats(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order that may start or continue a run, and the common prefix of each with the one before."""
    # A run that is long enough repeats at least so many words.
    shortest = max(MIN_WORDS * (MIN_REPEATS - 1) // MIN_REPEATS, MIN_REPEATS - 1)
    level = min(shortest.bit_length() - 1, len(ranks) - 1)
    size = np.bincount(ranks[level], minlength=len(ranks[level]))
    found = np.flatnonzero(size[ranks[level]] > 1)
    # Distance to the nearest place with the same words.
    found = found[np.argsort(ranks[level][found], kind="stable")]
    gap = np.where(np.diff(ranks[level][found]) == 0, np.diff(found), len(size))
    nearest = np.minimum(np.append(gap, len(size)), np.append(len(size), gap))
    order = np.argsort(ranks[-1][found])
    found, nearest = found[order], nearest[order]
    common = np.append(0, _common_prefixes(ranks, found[:-1], found[1:]))[:len(found)]
    near = np.flatnonzero(nearest * (MIN_REPEATS - 1) <= np.maximum(common, np.append(common[1:], 0)))
    if not len(near):
        return near, near
    # What two suffixes share is the least of all common prefixes between them.
    least = np.minimum.reduceat(common[:near[-1] + 1], np.append(0, near[:-1] + 1))
    return found[near], np.append(0, least[1:])


class Interval:
    """Passages with a common prefix of ``common`` words: their starts in order, listed by the word before them."""

    __slots__ = ("common", "first", "last", "lists")

    def __init__(self, common: int, place: int, before: int, start: int):
        self.common, self.first, self.last, self.lists = common, place, place, {before: [start]}


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words``, in order; each text ends in a number of its own."""
    ranks = _suffix_ranks(words)
    starts, common = _near_repeats(ranks)
    if not len(starts):
        return []
    before = np.where(starts > 0, words[starts - 1], -1).tolist()
    place = dict(zip(starts.tolist(), range(len(starts)), strict=True))
    word_before = dict(zip(starts.tolist(), before, strict=True))
    periods: dict[tuple[int, int], int] = {}

    def near(interval: Interval, word: int, x: int, reach: int) -> list[int]:
        """Passages of the interval within ``reach`` words of ``x`` that have another word than ``word`` before them."""
        if len(interval.lists) > 2 * reach:
            return [y for y in range(x - reach, x + reach + 1)
                    if interval.first <= place.get(y, -1) <= interval.last and word_before[y] != word]
        found = []
        for other, starts in interval.lists.items():
            if other != word:
                found += starts[bisect_left(starts, x - reach):bisect_right(starts, x + reach)]
        return found

    def join(a: Interval, b: Interval, shared: int) -> Interval:
        """Report the maximal pairs between two intervals that share ``shared`` words, and make them one."""
        if a.last - a.first < b.last - b.first:
            a, b = b, a
        reach = shared // (MIN_REPEATS - 1)
        for word, some in b.lists.items() if reach else ():
            for x in some:
                for y in near(a, word, x, reach):
                    period = abs(x - y)
                    if shared + period >= MIN_WORDS:
                        run = min(x, y), shared + period
                        # Multiples of a run's period give the same stretch.
                        periods[run] = min(period, periods.get(run, period))
        for word, some in b.lists.items():
            if word in a.lists:
                for x in some:
                    insort(a.lists[word], x)
            else:
                a.lists[word] = some
        a.first, a.last, a.common = min(a.first, b.first), max(a.last, b.last), shared
        return a

    open_intervals: list[Interval] = []
    shares = [*common.tolist()[1:], 0]
    for i, (start, word, share) in enumerate(zip(starts.tolist(), before, shares, strict=True)):
        interval = Interval(share, i, word, start)
        # ``common`` of an open interval is what it shares with the suffix after it.
        while open_intervals and open_intervals[-1].common >= share:
            left = open_intervals.pop()
            interval = join(left, interval, left.common)
        interval.common = share
        open_intervals.append(interval)
    return sorted((start, length, period) for (start, length), period in periods.items())


def block_runs(texts: list[str | None]) -> Iterator[tuple[int, list[dict[str, int]], str]]:
    """Number of words, runs and collapsed text of each text."""
    # Only the white space of ASCII parts words.
    words = [(t or "").encode().split() for t in texts]
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(length + 1)
    numbers = np.empty(ends[-1], dtype=np.int64)
    numbers[ends - 1] = np.arange(len(words))
    inside = np.ones(len(numbers), dtype=bool)
    inside[ends - 1] = False
    same = pa.array(chain.from_iterable(words), pa.binary()).dictionary_encode().indices.to_numpy()
    # Equal words of different texts differ, so no suffix is compared beyond its text.
    text = np.repeat(np.arange(len(words)), length)
    numbers[inside] = (same + 1) * len(words) + text
    found: list[list[tuple[int, int, int]]] = [[] for _ in words]
    runs = find_runs(numbers)
    of = np.searchsorted(ends, [r[0] for r in runs], side="right").tolist()
    for i, (start, run_length, period) in zip(of, runs, strict=True):
        found[i].append((start - int(ends[i] - length[i] - 1), run_length, period))
    for these, some in zip(words, found, strict=True):
        kept = these
        if some:
            keep = np.ones(len(these), dtype=bool)
            for start, run_length, period in some:
                keep[start + period:start + run_length] = False
            kept = compress(these, keep.tolist())
        yield len(these), [dict(zip(("start", "length", "period"), r, strict=True)) for r in some], b" ".join(kept).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every whole text.

    ``runs`` lists ``start`` (word number from 0), ``length`` and the smallest ``period`` of every
    run in order.  ``collapsed`` holds the words, parted by one space, without those that any run
    repeats after its first period.  A null, empty or blank text has no words, no runs and an empty
    ``collapsed``.  Repeated rows stay; an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts in blocks(batch, BLOCK_CHARS):
                n_words, runs, collapsed = zip(*block_runs(texts), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(n_words, pa.int64()), pa.array(runs, RUNS), pa.array(collapsed, pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
