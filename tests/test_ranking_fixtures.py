"""Hand-traced small dumps: parsing, link sets and the first rank rounds."""

import pytest
from helpers import close, dump_folder

from linkrank.plans import dump, ranking

# A made-up dump: seven pages covering two revisions of one page, a self-link, a
# repeated link, a bare MAIN, a page linking only to itself and one with no MAIN.
SMALL_DUMP = [
    "REVISION 1 101 A 2008-01-01T00:00:00Z u1 11\nCATEGORY Y\nMAIN B C\nTALK Z",
    "REVISION 1 102 A 2008-02-01T00:00:00Z u2 12\nMAIN C A X",
    "REVISION 2 201 B 2008-01-15T00:00:00Z u1 11\nMAIN C C",
    "REVISION 3 301 C 2008-01-20T00:00:00Z u3 13\nMAIN A",
    "REVISION 4 401 D 2008-01-25T00:00:00Z u3 13\nMAIN",
    "REVISION 5 501 E 2008-01-26T00:00:00Z u1 11\nMAIN E",
    "REVISION 6 601 F 2008-01-27T00:00:00Z u1 11\nTALK A",
]

EXPECTED_ADJ = {"A": ["A", "B", "C", "X"], "B": ["C"], "C": ["A"], "D": [], "E": ["E"]}
EXPECTED_ROUNDS = {
    0: {"A": 1.0, "B": 1.0, "C": 1.0, "D": 1.0, "E": 1.0},
    1: {"A": 1.2125, "B": 0.3625, "C": 1.2125, "D": 0.15, "E": 1.0, "X": 0.3625},
    2: {"A": 1.43828125, "B": 0.40765625, "C": 0.71578125, "D": 0.15, "E": 1.0, "X": 0.40765625},
}


@pytest.fixture(scope="module")
def small(spark):
    return dump_folder(SMALL_DUMP)


def test_adjacency(spark, small):
    rows = dump.adjacency_all_links(spark, small).collect()
    assert {r.title: r.links for r in rows} == EXPECTED_ADJ


@pytest.mark.parametrize("rounds", [0, 1, 2])
def test_rounds(spark, small, rounds):
    rows = ranking.pagerank_rounds(spark, small, rounds=rounds).collect()
    got = {r.title: r.rank for r in rows}
    assert set(got) == set(EXPECTED_ROUNDS[rounds])
    for t, v in EXPECTED_ROUNDS[rounds].items():
        assert close(got[t], v, 1e-12), (t, got[t], v)
    links = {r.title: r.links for r in rows}
    assert links.get("X", []) == []
    assert links["A"] == ["A", "B", "C", "X"]


def test_negative_rounds_refused(spark, small):
    with pytest.raises(ValueError):
        ranking.pagerank_rounds(spark, small, rounds=-1)


def test_existing_output_refused_unless_asked(spark, small, tmp_dir):
    ranking.pagerank_rounds(spark, small, rounds=1, out_dir=tmp_dir)
    with pytest.raises(FileExistsError):
        ranking.pagerank_rounds(spark, small, rounds=1, out_dir=tmp_dir)
    again = ranking.pagerank_rounds(spark, small, rounds=2, out_dir=tmp_dir, mode="overwrite").collect()
    assert close({r.title: r.rank for r in again}["A"], 1.43828125, 1e-12)


def test_round_text_folders(spark, small, tmp_dir):
    ranking.pagerank_rounds(spark, small, rounds=2, out_dir=tmp_dir)
    lines = [r.value.split("\t") for r in spark.read.text(f"{tmp_dir}/iter01").collect()]
    got = {f[0]: (float(f[1]), f[2]) for f in lines}
    assert set(got) == set(EXPECTED_ROUNDS[1])
    for t, v in EXPECTED_ROUNDS[1].items():
        assert close(got[t][0], v, 1e-12)
    assert got["A"][1] == "A B C X" and got["D"][1] == "" and got["X"][1] == ""
    assert len(spark.read.text(f"{tmp_dir}/iter00").collect()) == 5


def test_history_resumes_without_recomputing(spark, small, tmp_dir):
    h = ranking.pagerank_history(spark, small, rounds=2, out_dir=tmp_dir).collect()
    assert {(r.iteration, r.title) for r in h} == {(k, t) for k, m in EXPECTED_ROUNDS.items() for t in m}
    before = spark.read.parquet(f"{tmp_dir}/state/iteration=1").inputFiles()
    h2 = ranking.pagerank_history(spark, small, rounds=2, out_dir=tmp_dir).collect()
    assert spark.read.parquet(f"{tmp_dir}/state/iteration=1").inputFiles() == before
    assert sorted((r.iteration, r.title, r.rank) for r in h2) == sorted((r.iteration, r.title, r.rank) for r in h)


def test_awkward_records(spark):
    folder = dump_folder([
        "MAIN Q",
        "REVISION 1 1 A t u 1\nMAIN Paris_Hilton Paris",
        "REVISION 2 2 DOMAIN t u 1\nMAIN B",
        "REVISION 3 3 C t u 1\nMAIN B\nCOMMENT fix MAIN page",
        "REVISION 4\nMAIN B",
        "REVISION 5 5 E t u 1\nMAIN B  C \nMAIN D",
        "REVISION 6 6 G t u 1\nMAIN TV/news B",
        "REVISION 7 7 H t u 1\r\nMAIN K\r\n\r\nREVISION 8 8 I t u 1\r\nMAIN J",
    ])
    revs = {r.title: r for r in dump.revisions_parsed(spark, folder).collect()}
    assert revs["A"].links == ["Paris_Hilton", "Paris"]
    assert revs["DOMAIN"].links == ["B"]
    assert revs["C"].links == ["B"]
    assert revs["E"].links == ["B", "C", "D"]
    assert revs["G"].links == ["TV/news", "B"]
    assert revs["H"].links == ["K"] and revs["I"].links == ["J"]
    assert "" not in revs and len(revs) == 7


def test_resume_rewrites_missing_text_rounds(spark, small, tmp_dir):
    # A run whose rounds 0 and 1 were saved but whose text exports never happened.
    adj = dump.union_adjacency(spark, small)
    ranking.rank_graph_job(spark, adj, rounds=1, out_dir=tmp_dir, write_text=False)
    ranking.pagerank_rounds(spark, small, rounds=2, out_dir=tmp_dir, mode="resume")
    assert len(spark.read.text(f"{tmp_dir}/iter00").collect()) == len(EXPECTED_ROUNDS[0])
    lines = spark.read.text(f"{tmp_dir}/iter01").collect()
    assert len(lines) == len(EXPECTED_ROUNDS[1])
    assert len(spark.read.text(f"{tmp_dir}/iter02").collect()) == len(EXPECTED_ROUNDS[2])
