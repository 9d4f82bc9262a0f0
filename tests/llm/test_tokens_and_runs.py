"""Piece encoding, token alignment and periodic runs, against the libraries and plain versions."""

import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from linkrank.llm import piece_bpe, token_alignment, word_runs

# Made up for the test: characters that tokenizers treat in special ways.
ODD = [" ", "  ", "▁", "\t", "\n", "\r", "\0", "\x85", "\xa0", "　", "a", "the", "in", "é", "0", "12", "中", "ﬁ", "😀", ";", "'s", "*/", "</s>", "<|endoftext|>"]


def odd_texts(n, seed=5):
    draw = random.Random(seed)
    return ["".join(draw.choices(ODD, k=draw.randint(0, 15))) for _ in range(n)] + [None, "", " ", "a ", "x" * 50_000, "la " * 5_000]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_bpe.model_path())


def test_pieces_equal_those_of_the_library(spark, library):
    texts = odd_texts(600)
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("ids", F.lit("clash"))
    rows = piece_bpe.round_trip(docs, piece_bpe.model_path()).collect()
    assert len(rows) == len(texts) + 1 and all(r.agrees for r in rows)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.decoded) == (want, library.decode(want))


def test_any_ids_decode_as_the_library_does(library):
    model, draw = piece_bpe.PieceModel(piece_bpe.model_path()), random.Random(1)
    for _ in range(3000):
        ids = [draw.choice([draw.randrange(32000), draw.randrange(259), 259]) for _ in range(draw.randint(0, 8))]
        assert model.decode(np.array(ids, dtype=np.int64)) == library.decode(ids)


def test_a_word_that_the_library_encodes_otherwise_is_marked(library):
    class Other:
        def encode(self, texts, num_threads):
            return [[0] if t == "odd" else library.encode(t) for t in texts]

    encoder = piece_bpe.Encoder(piece_bpe.PieceModel(piece_bpe.model_path()), Other())
    encoder.encode(["an odd word", "a word "])
    assert encoder.differing == {"odd"}


def plain_groups(aligner, text):
    """Groups by walking both token lists side by side."""
    if not text:
        return "", []
    first, second = aligner.first.encode(" " + text, add_special_tokens=False).ids, aligner.second.encode(text)
    sides = [[(i, table[i]) for i in ids] for ids, table in ((first, aligner.first_bytes), (second, aligner.second_bytes))]
    if any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
        return "", []
    ends = [np.cumsum([len(b) for _, b in side]).tolist() for side in sides]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end) + 1 for e in ends]
        groups.append((first[at[0]:stop[0]], second[at[1]:stop[1]]))
        at = stop
    return ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups), [(a[-1], b[-1]) for a, b in groups]


def test_alignment_equals_a_walk_over_both_sides(spark):
    pair = token_alignment.pair_of()
    texts = odd_texts(400)
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string").withColumn("links", F.lit(1))
    aligned = token_alignment.align_tokens(docs, pair).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    aligner = token_alignment.Aligner(pair)
    plain = [plain_groups(aligner, t) for t in texts]
    rows = aligned.collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        assert (r.groups, [tuple(x) for x in r.links]) == plain[r.doc_id]
        assert r.n_first + r.n_second == len(r.groups.replace("|", ",").replace(";", ",").split(",")) if r.groups else r.n_first == 0
    counts = Counter(tuple(link) for r in rows for link in r.links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = token_alignment.link_counts(aligned)
    assert {(r.first, r.second): (r.n, r.best) for r in found.collect()} == {k: (n, n == most[k[1]]) for k, n in counts.items()}
    weights = {r.row: (r.n_best, r.count_sum) for r in token_alignment.weigh_links(aligned, found).collect()}
    assert weights == {r.row: (sum(counts[tuple(x)] == most[x.second] for x in r.links), sum(counts[tuple(x)] for x in r.links))
                       for r in rows if r.links}


def plain_runs(words):
    """Runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(6, 4 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return [(start, length, period) for (start, length), period in sorted(found.items())]


def test_runs_equal_those_of_all_distances(spark):
    draw, texts = random.Random(7), [None, "", " \n ", "one", "la " * 20_000, "a b c\t" * 3_000]
    for _ in range(1500):
        words = []
        for _ in range(draw.randint(0, 8)):
            words += draw.choices("ab\x1cç", k=draw.randint(1, 5)) * draw.randint(1, 7)
        texts.append(draw.choice([" ", "\r\n"]).join(words))
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string").withColumn("runs", F.lit(1))
    rows = word_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = (texts[r.doc_id] or "").encode().split()
        runs = [(0, 20_000, 1)] if r.doc_id == 4 else [(0, 9_000, 3)] if r.doc_id == 5 else plain_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in repeated).decode()


def test_many_different_words_before_one_run_end_soon():
    # Every short run has another word before it, so its passages stand in as many lists.
    words = np.array([x for i in range(20_000) for x in (i + 10, 1, 1, 1, 1, 1, 1, 1)] + [0])
    assert word_runs.find_runs(words) == [(8 * i + 1, 7, 1) for i in range(20_000)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert piece_bpe.round_trip(docs, piece_bpe.model_path()).isEmpty()
    assert word_runs.collapse_runs(docs).isEmpty()
    aligned = token_alignment.align_tokens(docs, token_alignment.pair_of()).withColumn("row", F.lit(0))
    assert token_alignment.weigh_links(aligned, token_alignment.link_counts(aligned)).isEmpty()
