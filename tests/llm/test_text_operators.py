"""Text operators on small tables: brute-force versions, round trips and odd rows."""

import os
import random
import re
import time
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from linkrank.llm import byte_bpe, licenses, line_dedup, mixing, phrase_prints, simhash, toxicity
from linkrank.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, cut string"
ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "a" * 30_000, "word " * 5_000, "Ünï çödé 中文 🙂 \x1c\x85", "same text here now", "same text here now"]
PASSAGE = ("The river path was closed after the storm. Walkers were sent along the upper road instead. "
           "Nobody knew when the bridge would open again, and the ferry had stopped. ")


def documents(spark, texts, **columns):
    rows = [(i, t, None if i % 3 == 0 else "en", f"s{i % 2}", None if t is None else len(t), "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(n))


def test_bpe_equals_the_library_and_decodes_to_the_text(spark):
    vocabulary = byte_bpe.BytePairs(byte_bpe.vocabulary_path())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary.ids, special_tokens={})
    pick = random.Random(3)
    texts = ODD_TEXTS + ["".join(pick.choice("ab \n\t'sé½Ⅷ中🙂.!0٣") for _ in range(pick.randrange(90))) for _ in range(300)]
    ids = documents(spark, texts).select("doc_id", byte_bpe.encode(F.col("text"), vocabulary).alias("ids"))
    found = {r["doc_id"]: r for r in ids.select("*", byte_bpe.decode(F.col("ids"), vocabulary).alias("bytes")).collect()}
    for i, text in enumerate(texts):
        assert found[i]["ids"] == library.encode_ordinary(text or "")
        assert bytes(found[i]["bytes"]) == (text or "").encode()
    both = byte_bpe.round_trip(documents(spark, texts), vocabulary).collect()
    assert {r["doc_id"]: (r["ids"], r["decoded"]) for r in both} == {i: (r["ids"], r["bytes"]) for i, r in found.items()}


def brute_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    base = words(1, 400)
    texts = ODD_TEXTS + [base, base.replace("a", "a", 1), base + " more", base.upper()] + [words(i, 300) for i in range(20)]
    texts += [" ".join(base.split()[:-i]) for i in range(1, 12)]
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            group[i] = min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = simhash.near_duplicate_groups(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in found} == {
        i: (p, g) for i, (p, g) in enumerate(zip(prints, group, strict=True))}
    kept = simhash.keep_one_of_each(documents(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_anchor_links_equal_all_pairs(spark, max_bits):
    pick = random.Random(5)
    values = [pick.getrandbits(64) for _ in range(8)]
    values += [v ^ sum(1 << b for b in pick.sample(range(64), k)) for v in values for k in (1, 2, 3, 4, 5) for _ in range(4)]
    values = sorted(set(values))
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(values)]
    found = simhash.fingerprint_links(spark.createDataFrame(rows, "id long, fingerprint long"), max_bits).collect()
    expected = {(i, j) for i, v in enumerate(values) for j, w in enumerate(values) if i < j and (v ^ w).bit_count() <= max_bits}
    assert {(min(r), max(r)) for r in found} == expected


def test_repeated_passages_keep_their_first_occurrence(spark):
    own = [". ".join(words(10 * d + i, 8) for i in range(6)) + ". " for d in range(4)]
    texts = [own[0] + PASSAGE + own[1], PASSAGE + own[2], own[3], "x\n" + PASSAGE + PASSAGE, *ODD_TEXTS]
    result = line_dedup.dedup_lines(documents(spark, texts))
    assert result.columns == documents(spark, texts).columns
    found = {r["doc_id"]: r for r in result.collect()}
    assert found[0]["text"] == texts[0] and found[2]["text"] == texts[2]
    assert found[1]["text"].strip() == own[2].strip()
    assert "river" not in found[3]["text"]
    assert [found[i + 4]["text"] for i in range(8)] == ODD_TEXTS[:8]
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in found.values())


def test_a_passage_repeated_within_a_text_stays_once(spark):
    found = line_dedup.dedup_lines(documents(spark, [PASSAGE * 4])).first()
    assert found["text"].strip() == PASSAGE.strip()


def test_long_passages_of_short_lines_are_cut_and_short_ones_stay(spark):
    passage = "Go up, then left. Wait! Turn back; look down, sit, rest. Drink, eat, sleep. Wake up, get up, go on. "
    own = [". ".join(words(10 * d + i, 8) for i in range(3)) + ". " for d in range(4)]
    texts = [own[0] + passage + "Red, green, blue. ", own[1] + passage + own[2], own[3] + "Red, green, blue. ", "." * 90, "." * 90]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(documents(spark, texts), min_chars=40).collect()}
    assert found == {0: texts[0], 1: own[1] + own[2], 2: texts[2], 3: texts[3], 4: texts[4]}


def plain_line_dedup(texts, min_chars):
    """Line by line in plain Python: texts in order, each window compared as text."""
    bodies = [t.lstrip("\n.,;!? ") for t in texts]
    lines = {i: re.findall(r"[ \t]*[^\n.,;!?\s][^\n.,;!?]*(?:[\n.,;!?]|\s*\Z)(?:\s*[\n.,;!?])*(?:\s*\Z)?", t) for i, t in enumerate(bodies)}
    bare = {i: [x.strip("\n.,;!? ") for x in ls] for i, ls in lines.items()}
    first, out = {}, []
    for i, ls in bare.items():
        for at in range(len(ls) - 2):
            first.setdefault(tuple(ls[at:at + 3]), (i, at))
    for i, text in enumerate(texts):
        marked = set()
        for at in range(len(bare[i]) - 2):
            doc, start = first[tuple(bare[i][at:at + 3])]
            if (doc, start) < (i, at):
                marked |= {x for x in range(at, at + 3) if doc != i or x >= start + 3}
        kept, at = text[:len(text) - len(bodies[i])], 0
        while at < len(lines[i]):
            stop = at
            while stop in marked:
                stop += 1
            cut = "".join(lines[i][at:stop])
            if stop == at or len(cut.rstrip("\n.,;!? ")) < min_chars:
                stop = max(stop, at + 1)
                kept += "".join(lines[i][at:stop])
            elif at and stop < len(lines[i]) and "\n" in cut and not kept.endswith("\n"):
                kept = kept.rstrip(" ") + "\n"
            at = stop
        out.append(kept)
    return out


@pytest.mark.parametrize("min_chars", [0, 12])
def test_line_dedup_equals_a_plain_version(spark, min_chars):
    pick = random.Random(11)
    lines = ["red", "blue sky", "a long green field", "one", "two", "three", "x"]
    texts = ["".join(pick.choice(["", "\n", ". "]) if i == 0 else pick.choice(lines) + pick.choice([". ", ".\n", "\n\n", ", ", "! ?\n", ".\n \n"])
                     for i in range(pick.randint(1, 12))) + pick.choice(["", "end", "end."]) for _ in range(150)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(documents(spark, texts), min_chars).collect()}
    assert [found[i] for i in range(len(texts))] == plain_line_dedup(texts, min_chars)


def test_a_single_repeated_line_stays_and_paragraphs_stay_apart(spark):
    line = "The harbour office stays closed on public holidays in winter."
    texts = [f"Some words.\n{line}\nAn ending.", f"Other words.\n{line}\nNew ending.", PASSAGE + "\nMore.", "Before it. " + PASSAGE + "\nAfter it."]
    found = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1], 2: texts[2], 3: "Before it.\nAfter it."}


def files_on_disk(spark):
    """Shuffle files of a local session, and folders under its checkpoint folder that are no checkpoints."""
    held = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    folder = checkpoint_root(spark).removeprefix("file:")
    return {*held.mkString("\n").split("\n")} | {x for x in os.listdir(folder) if not x.startswith("rdd-")}


def test_line_dedup_frees_the_disk_of_its_steps(spark):
    docs = documents(spark, [words(i, 8) + ". " + PASSAGE for i in range(40)])
    before = files_on_disk(spark)
    result = line_dedup.dedup_lines(docs)
    end = time.monotonic() + 20
    while files_on_disk(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not files_on_disk(spark) - before
    assert result.where(F.contains("text", F.lit("river"))).count() == 1


def test_raked_shares_meet_their_targets(spark):
    cells = [(s, t, p, n) for s, n0 in (("a", 900), ("b", 100), (None, 50)) for t, n1 in (("en", 3), ("de", 1)) for p, n in (("x", n0 * n1), ("y", n0))]
    targets = {"source": {"a": 0.5, "b": 0.4}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"x": 0.7, "y": 0.3}}
    rows = mixing.rake(spark.createDataFrame(cells, "source string, lang string, topic string, tokens long"), targets, tolerance=1e-6).collect()
    weight = Counter()
    for r in rows:
        for d in mixing.DIMENSIONS:
            weight[d, r[d]] += r["tokens"] * r["ratio"]
    total = sum(v for (d, _), v in weight.items() if d == "lang")
    assert weight["lang", "en"] / total == pytest.approx(0.5, abs=1e-4)
    assert weight["topic", "x"] / total == pytest.approx(0.7, abs=1e-4)
    assert weight["source", "a"] / weight["source", "b"] == pytest.approx(5 / 4, abs=1e-3)


def test_mix_is_repeatable_and_near_its_probabilities(spark):
    docs = documents(spark, [*ODD_TEXTS, *(words(i, 20) for i in range(400))])
    rows = mixing.choose_documents(docs).collect()
    assert len(rows) == 410 and max(r["probability"] for r in rows) == pytest.approx(1.0)
    taken = mixing.sample_mix(docs)
    assert taken.columns == docs.columns
    assert {r["doc_id"] for r in taken.collect()} == {r["row"]["doc_id"] for r in rows if r["chosen"]}
    assert taken.count() == pytest.approx(sum(r["probability"] for r in rows), rel=0.15)


def test_fingerprints_survive_shifts_and_part_texts(spark):
    one, other = words(1, 900), words(2, 900)
    texts = [one, one, "shifted by this " + one, one[:len(one) // 2] + other[:len(other) // 2], other, *ODD_TEXTS]
    prints = documents(spark, texts).select("doc_id", phrase_prints.fingerprint(F.col("text")).alias("f")).collect()
    f = {r["doc_id"]: r["f"] for r in prints}
    assert f[0] == f[1] and f[5] == f[6] and f[13] == f[14] and f[8] != f[9]
    pairs = spark.createDataFrame([(k, f[0], f[k]) for k in range(5)], "k int, a string, b string")
    near = {r["k"]: r["n"] for r in pairs.select("k", phrase_prints.likeness(F.col("a"), F.col("b")).alias("n")).collect()}
    assert near[1] == 1.0 and near[2] > 0.8 and 0.15 < near[3] < 0.6 and near[4] < 0.1


def test_licences_are_named_and_plain_text_is_not(spark):
    stated = {0: "Licensed under the Apache License, Version 2.0.", 1: "Released under the MIT License.", 2: "Licensed under CC BY-NC 4.0."}
    texts = [words(i, 30) + "\n" + stated.get(i, words(i + 900, 9)) for i in range(300)] + ODD_TEXTS
    found = {r["doc_id"]: (r["line_no"], r["family"]) for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: (1, "Apache-2.0"), 1: (1, "MIT"), 2: (1, "CC-BY-NC")}


def test_every_notice_form_is_named_alone_and_inside_a_longer_line(spark):
    forms = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT",
             "Licensed under CC BY-NC 4.0.": "CC-BY-NC", "All rights reserved.": "proprietary",
             "This work is licensed under the GNU General Public License, version 3.": "GPL"}
    lines = [line for i, form in enumerate(forms) for line in (form, f"{words(i, 12)}. {form} {words(i + 50, 12)}")]
    texts = lines + [words(i + 100, 30) for i in range(300)]
    found = {r["doc_id"]: r["family"] for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert found == {i: family for i, family in enumerate(f for f in forms.values() for _ in range(2))}


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    judged = toxicity.score_documents(docs.where(held_out), model).join(labels, on="doc_id")
    share = {r["toxic"]: r["p"] for r in judged.groupBy("toxic").agg(F.avg("predicted").alias("p")).collect()}
    assert share[1] > 0.85 and share[0] < 0.02


def test_toxicity_without_labels_scores_every_row(spark):
    docs = documents(spark, ODD_TEXTS)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    assert all(r["predicted"] == 0 and 0 <= r["score"] < 0.01 for r in toxicity.score_documents(docs, model).collect())
    assert toxicity.drop_toxic(docs, model).count() == len(ODD_TEXTS)


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_one_of_each(docs).count() == 0
    assert line_dedup.dedup_lines(docs).count() == 0
    assert mixing.sample_mix(docs).count() == 0
    assert licenses.scan_licenses(docs).count() == 0
