"""Words of edit comments, counted without holding which revisions use them."""

from helpers import dump_folder
from linkrank.plans import activity


def test_words_and_their_revisions(spark):
    """Repeats within and across comments, both letter cases, a composed and a decomposed letter, and a repeated revision."""
    head = "REVISION 1 {} p 2006-05-17T07:47:46Z u 1\n"
    records = [head.format(1) + "COMMENT Fix fix  typo\nCOMMENT café FIX", head.format(2) + "COMMENT Café fix", head.format(3) + "COMMENT ",
               head.format(4) + "MINOR 0", head.format(1) + "COMMENT later copy"]
    found = activity.comment_word_counts(spark, dump_folder(records))
    assert {r.word: (r.n, r.revisions) for r in found.collect()} == {"fix": (4, 2), "typo": (1, 1), "café": (2, 2)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "distinct" not in plan and "Expand" not in plan
