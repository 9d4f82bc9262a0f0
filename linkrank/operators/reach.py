"""How many nodes each node reaches within two steps, without a row for every pair.

The pairs of a dense graph grow with the square of its nodes, so they are marked in tiles instead: a
tile meets the links of some sources with the links into some targets.  Its size is bounded, and each
link is copied once per row or column of tiles, not once per pair that it helps to form.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Links that one side of a tile brings together, and the fewest rows and columns of tiles.
LINKS_PER_TILE = 1 << 23
LEAST_SIDE = 6
# Cells marked at once, and two-step paths followed at once.
CELLS, PATHS = 1 << 25, 1 << 22


def reach_within_two(edges: DataFrame, nodes: int, links_per_tile: int = LINKS_PER_TILE) -> DataFrame:
    """``node, reach1, reach2``: other nodes reached from every node of ``edges (a, b)`` within one and two links.

    Nodes are numbered from 0 to ``nodes - 1``.  Edges must be distinct, without loops, and should come from a checkpoint.
    """
    side = max(LEAST_SIDE, ceil(edges.count() / links_per_tile))
    every = F.explode(F.sequence(F.lit(0), F.lit(side - 1)))
    part = F.pmod(F.col("b"), F.lit(side)).cast("int")
    near = edges.groupBy("a").agg(F.collect_list("b").alias("ends")).select(
        F.pmod(F.xxhash64("a"), F.lit(side)).cast("int").alias("row"), every.alias("column"), "a", "ends")
    far = edges.groupBy("a", part.alias("column")).agg(F.collect_list("b").alias("ends")).select(every.alias("row"), "column", "a", "ends")

    def tile(key: tuple, sources: pa.Table, middles: pa.Table) -> pa.Table:
        column = key[1].as_py()
        found = _marked(*_lists(sources), *_lists(middles), column, side, ceil((nodes - column) / side))
        return pa.table({"node": sources["a"], "reach1": pa.array(np.diff(_lists(sources)[1])), "reached": pa.array(found)})

    tiles = near.groupBy("row", "column").cogroup(far.groupBy("row", "column")).applyInArrow(tile, "node long, reach1 long, reached long")
    return tiles.groupBy("node").agg(F.max("reach1").alias("reach1"), F.sum("reached").alias("reach2"))


def _lists(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, where the list of each starts (and the last ends), and all lists in one."""
    lists = table["ends"].combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return table["a"].to_numpy(), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64), lists.flatten().to_numpy(zero_copy_only=False)


def _marked(source, start, middle, node, first, target, column, side, width) -> np.ndarray:
    """How many of the ``width`` targets of a column each source reaches within two links."""
    order = np.argsort(node)
    node, target = node[order], target // side
    first, size = first[:-1][order], np.diff(first)[order]
    found = np.zeros(len(source), np.int64)
    # Long lists are marked as whole rows, which costs less than following each of their links.
    long = np.flatnonzero(size > max(width // 16, 1))
    rows = np.zeros((len(long), width), bool)
    for i, k in enumerate(long):
        rows[i, target[first[k]:first[k] + size[k]]] = True
    nth = np.full(len(node), -1)
    nth[long] = np.arange(len(long))
    step = max(1, CELLS // max(width, 1))
    for low in range(0, len(source), step):
        high = min(low + step, len(source))
        seen = np.zeros((high - low, width), bool)
        via = middle[start[low]:start[high]]
        at = np.repeat(np.arange(high - low), np.diff(start[low:high + 1]))
        here = via % side == column
        seen[at[here], via[here] // side] = True
        if len(node):
            k = np.minimum(np.searchsorted(node, via), len(node) - 1)
            leads_on = node[k] == via
            k, at = k[leads_on], at[leads_on]
            whole = nth[k] >= 0
            by_row = np.argsort(nth[k[whole]], kind="stable")
            which, where = nth[k[whole]][by_row], at[whole][by_row]
            for i, some in zip(np.unique(which), np.split(where, np.flatnonzero(np.diff(which)) + 1), strict=False):
                seen[some] |= rows[i]
            k, at = k[~whole], at[~whole]
            paths = np.cumsum(size[k])
            cuts = np.searchsorted(paths, np.arange(PATHS, paths[-1] if len(paths) else 0, PATHS))
            for kk, aa in zip(np.split(k, cuts), np.split(at, cuts), strict=True):
                n = size[kk]
                place = np.arange(n.sum()) + np.repeat(first[kk] - np.cumsum(n) + n, n)
                seen[np.repeat(aa, n), target[place]] = True
        own = np.flatnonzero(source[low:high] % side == column)
        seen[own, source[low:high][own] // side] = False
        found[low:high] = np.count_nonzero(seen, axis=1)
    return found
