"""SentencePiece models of the merge type: texts to piece ids and back.

The library's rules are followed step by step.  A space stands in front of every text and
spaces count as U+2581.  Each character starts as a symbol of its own; an agenda holds every
adjacent pair of symbols that together form a piece, ordered by the piece's score and then
from left to right.  The best pair merges, and its neighbours enter the agenda as new pairs.
A character that is no piece falls back to its bytes.

No piece goes on with a space after another character, and in most models letters and other
signs never share a piece.  A text falls apart at these places, so a worker merges each run of
characters only once.  Most runs are short: those that are new in a block of texts keep their
agendas side by side as rows of one numpy array and merge in step.  Longer ones have a heap each.

The words that are new in a block are also encoded by the ``sentencepiece`` library in one
call, and a text with a word on which the two differ is marked.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from linkrank.llm.batches import blocks

SPACE = "\u2581"
# Latin letters and those with accents.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
# Runs of up to so many characters merge in step.
IN_STEP = (8, 16, 32)
NO_PAIR = np.iinfo(np.int32).max
# Characters of merged words that a worker remembers before it starts afresh.
REMEMBERED_CHARS = 20_000_000
# Characters of text that are encoded before their ids are handed on.
BLOCK_CHARS = 1_000_000


class PieceModel:
    """The pieces of a model file as lookup tables.

    Only models that leave characters as they are, merge by score and fall back to bytes are
    taken; any other raises ``ValueError``.
    """

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.path, self.end = path, library.eos_id()
        self.ids: dict[str, int] = {}
        scores: dict[str, float] = {}
        self.byte_ids = [-1] * 256
        self.surface: list[bytes] = []
        self.special = np.zeros(library.get_piece_size(), dtype=bool)
        plain = True
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_unknown(i):
                self.surface.append(library.decode([i]).encode())
            elif library.is_control(i):
                self.surface.append(b"")
                self.special[i] = True
            else:
                plain &= not library.is_unused(i) and SPACE not in piece.lstrip(SPACE)
                self.ids[piece], scores[piece] = i, library.get_score(i)
                self.surface.append(piece.encode())
        mixed = re.compile(f"[{LETTERS}][^{LETTERS}]|[^{LETTERS}{SPACE}][{LETTERS}]").search
        signs = f"[^{SPACE}]" if any(map(mixed, self.ids)) else f"[^{SPACE}{LETTERS}]"
        # Runs of characters that no piece reaches out of.
        self.runs = re.compile(f"{SPACE}*[{LETTERS}]+|{SPACE}+{signs}*|{signs}+" if LETTERS in signs else f"{SPACE}*{signs}+|{SPACE}+").findall
        # Ligature, full-width letter, repeated and closing spaces: kept by a model that changes nothing.
        sample = "ﬁ Ａ  b "
        if not plain or -1 in self.byte_ids or library.normalize(sample) != SPACE + sample.replace(" ", SPACE):
            raise ValueError(f"{path}: not a merge-type model with byte fallback and unchanged characters")
        # The place of each piece in the agenda; equal scores share one.
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.order = {piece: places[score] for piece, score in scores.items()}
        halves = sorted((self.ids[p[:i]] * len(self.surface) + self.ids[p[i:]], self.order[p], self.ids[p])
                        for p in self.ids for i in range(1, len(p)) if p[:i] in self.ids and p[i:] in self.ids)
        self.pairs, self.pair_order, self.joint = np.array([*halves, (1 << 62, NO_PAIR, -1)], dtype=np.int64).T.copy()
        self.first_ids = np.full(max(map(ord, (p for p in self.ids if len(p) == 1))) + 2, -1, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.first_ids[ord(piece)] = i

    def merge_all(self, runs: list[str]) -> list[bytes]:
        """Piece ids of each run of characters as 32-bit numbers."""
        out: list = [None] * len(runs)
        length, shorter = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs)), 0
        for width in IN_STEP:
            some = np.flatnonzero((length > shorter) & (length <= width))
            shorter = width
            for i, ids in zip(some.tolist(), self._merge_in_step([runs[i] for i in some.tolist()], width), strict=True):
                out[i] = ids
        return [array("i", self.merge(run)).tobytes() if ids is None else ids for run, ids in zip(runs, out, strict=True)]

    def _places(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the agenda and joint piece of each pair of symbols."""
        key = left * len(self.surface) + right
        at = np.searchsorted(self.pairs, key)
        known = (self.pairs[at] == key) & (right >= 0)
        return np.where(known, self.pair_order[at], NO_PAIR), self.joint[at]

    def _merge_in_step(self, runs: list[str], width: int) -> list[bytes | None]:
        """Ids of runs of up to ``width`` characters; none for a run with a character that is no piece."""
        if not runs:
            return []
        points = np.frombuffer("".join(r.ljust(width, "\0") for r in runs).encode("utf-32-le"), dtype=np.uint32).reshape(-1, width)
        length = np.fromiter(map(len, runs), dtype=np.int64, count=len(runs))
        inside, column = np.arange(width) < length[:, None], np.arange(width)
        # One more column, always empty, moves in at the end with each merge.
        symbols = np.full((len(runs), width + 1), -1, dtype=np.int64)
        symbols[:, :-1] = np.where(inside, self.first_ids[np.minimum(points, len(self.first_ids) - 1)], -1)
        whole = ((symbols[:, :-1] >= 0) == inside).all(axis=1)
        agenda = np.full((len(runs), width + 1), NO_PAIR, dtype=np.int64)
        agenda[:, :-1] = self._places(symbols[:, :-1], symbols[:, 1:])[0]
        done, live = symbols.copy(), np.flatnonzero(whole)
        symbols, agenda = symbols[live], agenda[live]
        while len(live):
            left = agenda.argmin(axis=1)
            row = np.arange(len(live))
            more = agenda[row, left] != NO_PAIR
            if not more.all():
                done[live[~more]] = symbols[~more]
                live, symbols, agenda, left = live[more], symbols[more], agenda[more], left[more]
                row = row[:len(live)]
            _, joint = self._places(symbols[row, left], symbols[row, left + 1])
            moved = column > left[:, None]
            symbols[:, :-1] = np.where(moved, symbols[:, 1:], symbols[:, :-1])
            agenda[:, :-1] = np.where(moved, agenda[:, 1:], agenda[:, :-1])
            symbols[row, left] = joint
            agenda[row, left] = self._places(joint, symbols[row, left + 1])[0]
            before = np.flatnonzero(left)
            agenda[before, left[before] - 1] = self._places(symbols[before, left[before] - 1], joint[before])[0]
        kept = done >= 0
        flat, ends = done[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [flat[a:b] if w else None for a, b, w in zip([0, *ends], ends, whole.tolist())]

    def merge(self, run: str) -> list[int]:
        """Piece ids of a run of characters, its spaces written as U+2581."""
        n, order = len(run), self.order.get
        # A symbol is known by its first character; end[i] is where it stops, 0 once it is merged away.
        end, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(place, i, i + 2) for i in range(n - 1) if (place := order(run[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, stop = heappop(agenda)
            right = end[left]
            if not right or right >= n or end[right] != stop:
                continue
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (place := order(run[left:end[stop]])) is not None:
                    heappush(agenda, (place, left, end[stop]))
            if left and (place := order(run[before[left]:stop])) is not None:
                heappush(agenda, (place, before[left], stop))
        out, at = [], 0
        while at < n:
            symbol, at = run[at:end[at]], end[at]
            if symbol in self.ids:
                out.append(self.ids[symbol])
            else:
                out.extend(self.byte_ids[b] for b in symbol.encode())
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; each byte that is not part of a character gives U+FFFD."""
        # Bytes on both sides of a control id do not form a character together.
        runs = np.split(ids, np.flatnonzero(self.special[ids]))
        text = "".join(b"".join(map(self.surface.__getitem__, r.tolist())).decode(errors="surrogateescape") for r in runs)
        return re.sub("[\udc80-\udcff]", "\ufffd", text).removeprefix(SPACE).replace(SPACE, " ")


def words(text: str | None) -> list[str]:
    """A text cut before each run of spaces, without the first of them; a null or empty text has no word."""
    if not text:
        return []
    found = text.replace(SPACE, " ").split(" ")
    return [w[1:] for w in re.findall(" +[^ ]*", " " + text.replace(SPACE, " "))] if "" in found else found


class Encoder:
    """Encodes texts by their words and remembers the ids of words and of their runs."""

    def __init__(self, model: PieceModel, library: sentencepiece.SentencePieceProcessor | None = None):
        self.model, self.library = model, library
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}
        self.chars = 0
        # Words to which the library gives other ids.
        self.differing: set[str] = set()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text as 32-bit numbers, without an end id."""
        if self.chars > REMEMBERED_CHARS:
            self.words.clear()
            self.runs.clear()
            self.chars = 0
        found = [words(t) for t in texts]
        new = list(set(chain.from_iterable(found)).difference(self.words))
        runs = [self.model.runs(SPACE + w.replace(" ", SPACE)) for w in new]
        new_runs = list(set(chain.from_iterable(runs)).difference(self.runs))
        self.runs.update(zip(new_runs, self.model.merge_all(new_runs), strict=True))
        ids = [b"".join(map(self.runs.__getitem__, r)) for r in runs]
        self.words.update(zip(new, ids, strict=True))
        self.chars += sum(map(len, new)) + sum(map(len, new_runs))
        if self.library and new:
            expected = self.library.encode(new, num_threads=1)
            # An empty word is a space at the end of a text, which the library does not put before an empty text.
            self.differing.update(w for w, i, e in zip(new, ids, expected, strict=True) if w and i != array("i", e).tobytes())
        return [b"".join(map(self.words.__getitem__, f)) for f in found]


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded, agrees``: every whole text encoded with the model at ``path`` and decoded again.

    ``ids`` end with the model's end id; a null or empty text has no other.  ``decoded`` is the
    text with any U+2581 as a space.  ``agrees`` is false where the library gives other ids.
    Repeated rows stay; an empty table gives an empty result.
    """
    model = PieceModel(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path).serialized_model_proto()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checker = sentencepiece.SentencePieceProcessor(model_proto=library)
        encoder, end = Encoder(model, checker), array("i", [model.end]).tobytes()
        for batch in batches:
            for doc_ids, texts in blocks(batch, BLOCK_CHARS):
                ids = [np.frombuffer(i + end, dtype=np.int32) for i in encoder.encode(texts)]
                differing = encoder.differing
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([
                    doc_ids, pa.ListArray.from_arrays(offsets, np.concatenate(ids)), pa.array(map(model.decode, ids), pa.string()),
                    pa.array([not differing or differing.isdisjoint(words(t)) for t in texts])], ["doc_id", "ids", "decoded", "agrees"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string, agrees boolean")


def model_path(folder: str | None = None, name: str = "piece_bpe_32k.model") -> str:
    """Path of a model file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
