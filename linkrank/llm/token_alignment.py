"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers read the same text, each with a space in front.  Their tokens cover the same
bytes, so every token overlaps tokens of the other side.  Each token points to the overlapping
token that reaches farthest to the right, a token that none outreaches to itself.  Doubling all
pointers at once, again and again, leads every token to the last one of its group: the stretch
between two places where tokens of both sides end.  The two tokens that end a group are linked.

Neither tokenizer joins a space to a character before it, so texts are aligned in pieces that
begin with a space.  A worker aligns the new pieces of a block of texts together, as one numpy
array, and remembers them.

How well two tokens fit shows in the whole corpus: ``link_counts`` counts how often each pair is
linked.  Of two linked tokens one ends with the bytes of the other, so there are no more pairs than
the vocabularies have such endings, however large the corpus.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import blocks
from linkrank.llm.piece_bpe import SPACE
from linkrank.operators.propagate import maybe_broadcast
from linkrank.session import checkpoint_root

# White space on which byte-level tokenizers split, the space itself apart.
WHITE = "\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A piece ends where a space follows another character than white space.
PIECE = re.compile(f"[ {WHITE}]*[^ {WHITE}]+(?:[{WHITE}][ {WHITE}]*[^ {WHITE}]*)*|[ {WHITE}]+")
# Characters of aligned pieces that a worker remembers before it starts afresh.
REMEMBERED_CHARS = 2_000_000
# Characters of text whose new pieces are aligned together.
BLOCK_CHARS = 500_000


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if it can be printed, else the next free one."""
    printed = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class TokenizerPair:
    """A byte-level BPE (``tokenizers`` JSON text) and a SentencePiece model (its bytes)."""

    first: str
    second: bytes

    @classmethod
    def load(cls, first_path: str, second_path: str) -> TokenizerPair:
        with open(first_path, encoding="utf-8") as first:
            return cls(first.read(), sentencepiece.SentencePieceProcessor(model_file=second_path).serialized_model_proto())


def farthest_tokens(first_ends: np.ndarray, second_ends: np.ndarray) -> np.ndarray:
    """For every token, first side before second, the last token of its group.

    Both arrays hold the ascending ends of tokens without gaps and close at the same byte.
    """
    n = len(first_ends)
    over_first = np.searchsorted(second_ends, first_ends) + n
    over_second = np.searchsorted(first_ends, second_ends)
    # Of two tokens that end together the one of the second side counts as farther.
    itself = np.arange(n, n + len(second_ends))
    to = np.append(over_first, np.where(first_ends[over_second] > second_ends, over_second, itself))
    while True:
        farther = to[to]
        if np.array_equal(farther, to):
            return to
        to = farther


class Aligner:
    """Aligns texts piece by piece and remembers the pieces."""

    def __init__(self, pair: TokenizerPair):
        self.first = tokenizers.Tokenizer.from_str(pair.first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pair.second)
        letters = byte_letters()
        size = self.first.get_vocab_size()
        self.first_bytes = [bytes(letters.get(c, 0) for c in self.first.id_to_token(i) or "") for i in range(size)]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace(SPACE, " ").encode()
                             for i, p in enumerate(pieces)]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("the second tokenizer joins spaces to characters before them")
        # A number as it stands after each sign that may part it from the number before.
        self.written = [f"{sign}{i}" for sign in ",;|" for i in range(max(size, len(pieces)))]
        # Per piece its groups as text, and four numbers a group: last token and number of tokens of each side.
        self.texts: dict[str, str | None] = {}
        self.groups: dict[str, bytes] = {}
        self.chars = 0

    def align(self, texts: list[str | None]) -> Iterator[tuple[str, np.ndarray]]:
        """Groups of each text, written out and as rows of four numbers."""
        if self.chars > REMEMBERED_CHARS:
            self.texts.clear()
            self.groups.clear()
            self.chars = 0
        pieces = [PIECE.findall(" " + t) if t else [] for t in texts]
        self._learn(list(set(chain.from_iterable(pieces)).difference(self.texts)))
        for some in pieces:
            written = list(map(self.texts.__getitem__, some))
            if None in written:
                some = written = []
            yield "".join(written)[1:], np.frombuffer(b"".join(map(self.groups.__getitem__, some)), dtype=np.int32).reshape(-1, 4)

    def _learn(self, new: list[str]) -> None:
        self.chars += sum(map(len, new))
        first = [e.ids for e in self.first.encode_batch_fast(new, add_special_tokens=False)]
        # This side puts the first space in front by itself.
        second = self.second.encode([p[1:] for p in new], num_threads=1)
        # A single space that closes a text leaves nothing to put a space before.
        second = [ids or [self.second.piece_to_id(SPACE)] for ids in second]
        whole = []
        for piece, a, b in zip(new, first, second, strict=True):
            raw = piece.encode()
            if b"".join(map(self.first_bytes.__getitem__, a)) == raw == b"".join(map(self.second_bytes.__getitem__, b)):
                whole.append((piece, a, b))
            else:
                self.texts[piece], self.groups[piece] = None, b""
        if not whole:
            return
        names, first, second = zip(*whole, strict=True)
        sides = [np.fromiter(chain.from_iterable(x), dtype=np.int64) for x in (first, second)]
        ends = [np.cumsum(np.array(list(map(len, table)))[ids]) for ids, table in zip(sides, (self.first_bytes, self.second_bytes), strict=True)]
        last = farthest_tokens(*ends)
        n = len(sides[0])
        # In order of groups, and the first side before the second in each.
        order = np.argsort(last, kind="stable")
        group, is_second, ids = last[order], order >= n, np.concatenate(sides)[order]
        opens = np.append(True, group[1:] != group[:-1])
        turns = np.append(False, is_second[1:] & ~is_second[:-1])
        written = list(map(self.written.__getitem__, (np.select([opens, turns], [1, 2], 0) * (len(self.written) // 3) + ids).tolist()))
        starts, middles = np.flatnonzero(opens), np.flatnonzero(turns)
        stops = np.append(starts[1:], len(order))
        rows = np.stack([ids[middles - 1], ids[stops - 1], middles - starts, stops - middles], axis=1).astype(np.int32)
        token_stops = np.cumsum([len(a) + len(b) for a, b in zip(first, second, strict=True)])
        row_stops = np.searchsorted(stops, token_stops) + 1
        raw = rows.tobytes()
        start = row = 0
        for name, stop, row_stop in zip(names, token_stops.tolist(), (row_stops * 16).tolist(), strict=True):
            self.texts[name], self.groups[name] = "".join(written[start:stop]), raw[row:row_stop]
            start, row = stop, row_stop


def align_tokens(docs: DataFrame, pair: TokenizerPair) -> DataFrame:
    """``doc_id, n_first, n_second, groups, links`` of every whole text.

    ``groups`` writes the token ids of both sides as ``a1,a2|b1;a3|b2,b3``; ``links`` lists the ids
    ``first, second`` of the two tokens that end each group.  A text that is null or empty, or that
    one tokenizer does not give back byte by byte, has no tokens.  Repeated rows stay; an empty
    table gives an empty result.
    """
    links_type = pa.struct([("first", pa.int32()), ("second", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The task has one core; the library would start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(pair)
        for batch in batches:
            for doc_ids, texts in blocks(batch, BLOCK_CHARS):
                written, groups = zip(*aligner.align(texts), strict=True)
                rows = np.concatenate(groups)
                links = pa.StructArray.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], fields=list(links_type))
                offsets = np.cumsum([0, *map(len, groups)], dtype=np.int32)
                sizes = np.array([g[:, 2:].sum(axis=0) for g in groups], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(sizes[:, 0]), pa.array(sizes[:, 1]), pa.array(written, pa.string()),
                     pa.ListArray.from_arrays(offsets, links)], ["doc_id", "n_first", "n_second", "groups", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_first long, n_second long, groups string, links array<struct<first: int, second: int>>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``first, second, n, best``: links of each pair in all texts, and whether no token fits ``second`` more often."""
    checkpoint_root(aligned.sparkSession)
    counts = aligned.select(F.inline("links")).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    return counts.join(most, on="second").select("first", "second", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, n_best, count_sum``: links of each ``row`` to the best fit, and the sum of their counts.

    ``aligned`` needs ``row``, different for every text, and ``links``; texts without links are left out.
    """
    links = aligned.select("row", F.inline("links"))
    found = links.join(maybe_broadcast(counts, counts.count()), on=["first", "second"])
    return found.groupBy("row").agg(F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("n").alias("count_sum"))


def pair_of(folder: str | None = None, first: str = "byte_bpe_50k.json", second: str = "piece_bpe_32k.model") -> TokenizerPair:
    """Two vocabulary files in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return TokenizerPair.load(os.path.join(folder, first), os.path.join(folder, second))
