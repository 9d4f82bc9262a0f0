"""Revisions delivered file by file, and links left behind by page moves."""

import pytest

from linkrank.plans import deliveries as D


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def one_run(spark, data_root):
    """All files taken in at once."""
    return _rows(D.stream_revision_dedup_by_file(spark, str(data_root / "odd"), files_per_run=1000))


@pytest.mark.parametrize("files_per_run", [1, 4])
def test_stops_change_nothing(spark, odd_dir, one_run, files_per_run):
    assert _rows(D.stream_revision_dedup_by_file(spark, odd_dir, files_per_run=files_per_run)) == one_run


def test_same_files_again_add_nothing(spark, odd_dir, one_run, tmp_dir):
    for _ in range(2):
        assert _rows(D.stream_revision_dedup_by_file(spark, odd_dir, base=tmp_dir, files_per_run=5)) == one_run


def test_stale_links(spark):
    """Made-up moves: 1 moves twice, 2 and 3 swap titles, 4 and 5 both had the title X, 6 has a null title once."""
    rows = [
        ("01", "1", "A", 1, []), ("02", "1", "B", 2, ["A"]), ("03", "1", "C", 3, None),
        ("04", "2", "P", 1, None), ("05", "3", "Q", 1, None), ("06", "2", "Q", 2, []), ("07", "3", "P", 2, ["P", "Q"]),
        ("08", "4", "X", 1, []), ("09", "4", "Y", 2, []), ("10", "5", "X", 3, []), ("11", "5", "Z", 4, ["X", "X", "B", None]),
        ("12", "6", None, 1, ["B"]), ("13", "6", "N", 1, ["Nowhere", "C"]), ("14", "6", "Untimed", None, ["A"]),
    ]
    revisions = spark.createDataFrame(rows, "rev_id string, article_id string, title string, epoch_ms long, links array<string>")
    assert _rows(D.stale_links(revisions)) == sorted([
        ("1", "C", "A", "1", "C"),
        ("5", "Z", "B", "1", "C"), ("5", "Z", "X", "4", "Y"), ("5", "Z", "X", "5", "Z"),
    ], key=repr)
    assert _rows(D.stale_links(revisions.limit(0))) == []
