"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is split into pieces; a piece that is a token is that token, any other starts as
single bytes and joins, again and again, the neighbours whose joint token has the lowest
rank, the leftmost first.  A segment tree over the byte positions of a piece keeps the
leftmost lowest pair at its root: each join changes at most three positions, and each
change climbs one path to the root.

Most pieces are short words, so the trees of all new pieces of a batch with the same number
of leaves grow side by side in one numpy array and take their joins in step.  Pieces above
``SIDE_BY_SIDE`` bytes take a tree each.  A worker remembers the pieces it has met.
"""

from __future__ import annotations

import base64
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIDE_BY_SIDE = 64
# Trees that grow together; few enough to stay in the processor's cache.
TREES_IN_STEP = 2048
REMEMBERED_PIECES = 200_000
# Characters of text whose pieces are encoded together.
TEXT_BLOCK = 500_000
# Code points below this are Latin letters, their signs and controls.
LATIN = 0x250
NONE = np.iinfo(np.int64).max


def _ranges(points: list[int]) -> str:
    """Code points, in ascending order, as the inside of a character class."""
    out, start = [], None
    for here, after in zip(points, [*points[1:], None], strict=True):
        start = here if start is None else start
        if after != here + 1:
            out.append(f"\\U{start:08x}-\\U{here:08x}")
            start = None
    return "".join(out)


def split_pattern(points: int) -> str:
    """The split pattern of the vocabulary for texts of code points below ``points``.

    Contractions; words; numbers; other signs, each with one leading space; white space.
    """
    kinds: dict[str, list[int]] = {"L": [], "N": []}
    for point in range(points):
        kind = unicodedata.category(chr(point))[0]
        if kind in kinds:
            kinds[kind].append(point)
    letters, numbers = _ranges(kinds["L"]), _ranges(kinds["N"])
    white = r"\t-\r \x85\xa0  -     　"
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{white}{letters}{numbers}]+"
            rf"|[{white}]+(?![^{white}])|[{white}]+")


class Splitter:
    """Cuts texts into pieces, those in Latin letters by a much shorter pattern."""

    def __init__(self) -> None:
        self.latin, self.any = split_pattern(LATIN), split_pattern(sys.maxunicode + 1)

    def pieces(self, texts: list[str]) -> list[list[str]]:
        beyond = re.compile(f"[^\\x00-\\U{LATIN - 1:08x}]").search
        latin, other = re.compile(self.latin).findall, re.compile(self.any).findall
        return [other(t) if beyond(t) else latin(t) for t in texts]


class BytePairs:
    """A vocabulary as lookup tables: token bytes by id, and joint tokens by pair of ids."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = max(self.ids.values()) + 1
        self.bytes = [b""] * self.size
        pairs = {}
        for token, rank in self.ids.items():
            self.bytes[rank] = token
            for i in range(1, len(token)):
                left, right = self.ids.get(token[:i]), self.ids.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.joint = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joint token, ``NONE`` where there is none."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.joint[at], NONE)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens ``ids``, joined."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece."""
        out: list = [None] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ids.get(piece)
            if whole is not None:
                out[i] = (whole,)
            elif len(piece) > SIDE_BY_SIDE:
                out[i] = self._join_one(piece)
            else:
                groups.setdefault(1 << (len(piece) - 1).bit_length(), []).append(i)
        for leaves, members in groups.items():
            for start in range(0, len(members), TREES_IN_STEP):
                some = members[start:start + TREES_IN_STEP]
                for i, ids in zip(some, self._join_many([pieces[i] for i in some], leaves), strict=True):
                    out[i] = ids
        return out

    def _join_many(self, pieces: list[bytes], leaves: int) -> list[tuple[int, ...]]:
        n = len(pieces)
        length = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        place = np.arange(leaves)
        padded = np.frombuffer(b"".join(p.ljust(leaves, b"\0") for p in pieces), dtype=np.uint8).reshape(n, leaves)
        token = np.full((n, leaves + 2), -1, dtype=np.int64)  # the last two columns stand beyond either end
        token[:, :leaves] = np.where(place < length[:, None], self.single[padded], -1)
        after = np.tile(np.append(place + 1, [leaves, leaves]), (n, 1))
        before = np.tile(np.append(place - 1, [leaves, leaves]), (n, 1))
        before[:, 0] = leaves + 1
        tree = np.full((n, 2 * leaves), NONE, dtype=np.int64)
        rank = self.ranks(token[:, :leaves].ravel(), token[:, 1:leaves + 1].ravel()).reshape(n, leaves)
        tree[:, leaves:] = np.where(rank == NONE, NONE, rank * leaves + place)
        width = leaves
        while width > 1:
            width //= 2
            tree[:, width:2 * width] = np.minimum(tree[:, 2 * width:4 * width:2], tree[:, 2 * width + 1:4 * width:2])
        live = np.flatnonzero(tree[:, 1] != NONE)
        while len(live):
            joint, left = np.divmod(tree[live, 1], leaves)
            right = after[live, left]
            following, previous = after[live, right], before[live, left]
            token[live, left], token[live, right] = joint, -1
            after[live, left] = following
            before[live, following] = left
            next_rank = self.ranks(joint, token[live, following])
            last_rank = self.ranks(token[live, previous], joint)
            self._update(tree, live, right, np.full(len(live), NONE), leaves)
            self._update(tree, live, left, np.where(next_rank == NONE, NONE, next_rank * leaves + left), leaves)
            inside = previous < leaves
            self._update(tree, live[inside], previous[inside],
                         np.where(last_rank == NONE, NONE, last_rank * leaves + previous)[inside], leaves)
            live = live[tree[live, 1] != NONE]
        token = token[:, :leaves]
        flat, ends = token[token >= 0].tolist(), np.cumsum((token >= 0).sum(axis=1)).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _update(tree: np.ndarray, rows: np.ndarray, place: np.ndarray, value: np.ndarray, leaves: int) -> None:
        """Set one leaf of each row's tree and renew the path to its root."""
        node = place + leaves
        tree[rows, node] = value
        width = leaves
        while width > 1:
            width //= 2
            node = node >> 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

    def _join_one(self, piece: bytes) -> tuple[int, ...]:
        n = len(piece)
        leaves = 1 << (n - 1).bit_length()
        start = self.single[np.frombuffer(piece, dtype=np.uint8)]
        first = self.ranks(start[:-1], start[1:])
        tree = [NONE] * (2 * leaves)
        tree[leaves:leaves + n - 1] = np.where(first == NONE, NONE, first * leaves + np.arange(n - 1)).tolist()
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        token, after, before = start.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))

        def update(place: int) -> None:
            right = after[place] if token[place] is not None else n
            joint = self.ids.get(self.bytes[token[place]] + self.bytes[token[right]]) if right < n else None
            node = place + leaves
            tree[node] = NONE if joint is None else joint * leaves + place
            while node > 1:
                node >>= 1
                lowest = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == lowest:
                    break
                tree[node] = lowest

        while tree[1] != NONE:
            joint, left = divmod(tree[1], leaves)
            right = after[left]
            token[left], token[right] = joint, None
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            update(right)
            update(left)
            if before[left] >= 0:
                update(before[left])
        return tuple(t for t in token if t is not None)


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """Path of a rank file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _blocks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in blocks of about ``TEXT_BLOCK`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= TEXT_BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


class Encoder:
    """Encodes texts block by block and remembers the pieces it has met."""

    def __init__(self, vocabulary: BytePairs, splitter: Splitter):
        self.vocabulary, self.splitter = vocabulary, splitter
        self.known: dict[str, tuple[int, ...]] = {}

    def blocks(self, texts: list[str]) -> Iterator[list[np.ndarray]]:
        """Token ids of the texts in order, a block of texts at a time."""
        for block in _blocks(texts):
            pieces = self.splitter.pieces(block)
            if len(self.known) > REMEMBERED_PIECES:
                self.known.clear()
            new = list(set(chain.from_iterable(pieces)).difference(self.known))
            self.known.update(zip(new, self.vocabulary.encode_pieces([p.encode() for p in new]), strict=True))
            yield [np.fromiter(chain.from_iterable(map(self.known.__getitem__, p)), dtype=np.int32) for p in pieces]


def encode(text: Column, vocabulary: BytePairs) -> Column:
    """Token ids of each whole text as an array; a null or empty text has none."""
    splitter = Splitter()

    @F.pandas_udf("array<int>")
    def token_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary, splitter)
        for texts in batches:
            yield pd.Series(list(chain.from_iterable(encoder.blocks([t or "" for t in texts]))), dtype="object")

    return token_ids(text)


def decode(ids: Column, vocabulary: BytePairs) -> Column:
    """The bytes that each array of token ids stands for; null and empty arrays give none."""

    @F.pandas_udf("binary")
    def token_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for arrays in batches:
            yield pd.Series([b"" if a is None else vocabulary.decode(a) for a in arrays], dtype="object")

    return token_bytes(ids)


def round_trip(docs: DataFrame, vocabulary: BytePairs) -> DataFrame:
    """``doc_id, ids, decoded``: token ids of every text and the bytes they decode to.

    The same as ``encode`` and then ``decode``, but in one pass through Python that hands on
    each block of texts as soon as it is done, so a worker never holds a whole batch twice.
    """
    splitter = Splitter()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary, splitter)
        for batch in batches:
            start = 0
            for ids in encoder.blocks([t or "" for t in batch["text"]]):
                rows = batch["doc_id"].iloc[start:start + len(ids)]
                start += len(ids)
                yield pd.DataFrame({"doc_id": rows.to_numpy(), "ids": ids, "decoded": [vocabulary.decode(x) for x in ids]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids array<int>, decoded binary")
