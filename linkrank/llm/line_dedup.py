"""Line dedup: passages repeated across a corpus keep only their first occurrence.

A text is cut into lines at line ends and, since many texts hold whole paragraphs on
one line, also after sentence and clause marks.  Marks and blanks between two lines belong to
the first one, so no line is blank.  Every three consecutive lines form a window, windows
overlap, and each is hashed without the marks and blanks around its lines.
A window seen before -- in a document with a smaller ``doc_id``, or earlier in the same
one -- marks its three lines; the marks of overlapping windows merge, and marked lines
are cut out.  Whatever is cut therefore still stands where it occurred first.  Where a cut
takes the line end between two paragraphs with it, one line end stays.

Every repeated window is cut, however short.  Where a few short lines in a row mean nothing,
``min_chars`` spares runs of marked lines with fewer characters; the length counts for the whole
run, so a long passage of short lines is cut like any other.

Only window hashes are shuffled to find repeats.  Counting is combined before the shuffle
and its result saved, so repeats are matched to their windows by joins whose sides are
all plain exchanges, and a passage held by a third of all documents is split over tasks.  Counting
takes one hash of 64 bits; windows count as equal only if a second one agrees.  Each step frees
the disk that its shuffle took before the next one begins, and the texts are shuffled last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.session import passing_steps

MARKS = "\n.,;!?"
BLANKS = " \t\r\f\x0b"
# A line starts after a mark, blanks apart, where something else than a mark follows.
LINE_START = rf"(?<=[{MARKS}])(?=[ \t]*+[^{MARKS}\s])"
WINDOW = 3


def _after_marks(text: Column) -> Column:
    """The text without marks and blanks at its start; null counts as empty."""
    return F.ltrim(F.coalesce(text, F.lit("")), F.lit(MARKS + BLANKS))


def text_lines(text: Column) -> Column:
    """The lines of a text, which joined give the text again but for marks and blanks at its start."""
    return F.split(_after_marks(text), LINE_START)


def _windows(docs: DataFrame, *more: str) -> DataFrame:
    """``window, doc_id, text_hash, pos`` of every window, ``pos`` counted from 0, and ``check``, its second hash, if asked for."""
    lines = F.transform(text_lines(F.col("text")), lambda x: F.xxhash64(F.trim(x, F.lit(MARKS + BLANKS))))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    # Up to the last full window; texts under three lines have none.
    threes = hashed.select("doc_id", "text_hash", F.slice(F.arrays_zip(
        F.col("lines").alias("a"), F.slice("lines", F.lit(2), F.size("lines")).alias("b"), F.slice("lines", F.lit(3), F.size("lines")).alias("c")),
        F.lit(1), F.greatest(F.size("lines") - (WINDOW - 1), F.lit(0))).alias("threes"))
    exploded = threes.select("doc_id", "text_hash", F.posexplode("threes").alias("pos", "w"))
    hashes = {"window": F.xxhash64("w.a", "w.b", "w.c"), "check": F.xxhash64(F.lit(1), "w.c", "w.a", "w.b")}
    return exploded.select(*(hashes[name].alias(name) for name in ("window", *more)), "doc_id", "text_hash", "pos")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, marked``: the positions of repeated lines in each document that has any."""
    with passing_steps(docs.sparkSession, "lines") as saved:
        repeated = saved(_windows(docs).groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"))
        found = saved(_windows(docs, "check").join(repeated, on="window"))
        place = F.struct("doc_id", "text_hash", "pos")
        first = saved(found.groupBy("window", "check").agg(F.min(place).alias("first")))
        same_text = (F.col("first.doc_id").eqNullSafe(F.col("doc_id"))) & (F.col("first.text_hash") == F.col("text_hash"))
        # A later window that overlaps the first one in its own text spares the lines they share.
        start = F.when(same_text, F.greatest("pos", F.col("first.pos") + WINDOW)).otherwise(F.col("pos"))
        end = F.col("pos") + (WINDOW - 1)
        later = found.join(first, on=["window", "check"]).where(place > F.col("first")).where(start <= end)
        return saved(later.select("doc_id", "text_hash", F.explode(F.sequence(start, end)).alias("pos")).groupBy(
            "doc_id", "text_hash").agg(F.collect_set("pos").alias("marked"))).checkpoint()


def _without(lines: Column, marked: Column, min_chars: int) -> Column:
    """``lines`` joined, without the unbroken runs of ``marked`` lines that have ``min_chars`` characters together."""
    def joined(first: Column, stop: Column) -> Column:
        return F.array_join(F.slice(lines, first + 1, stop - first), "")

    def stretches(at: Column) -> Column:
        """Runs of marked lines, and at the end the empty run after the last line, in order."""
        firsts = F.filter(at, lambda x, i: (i == 0) | (F.get(at, i - 1) != x - 1))
        lasts = F.filter(at, lambda x, i: (i == F.size(at) - 1) | (F.get(at, i + 1) != x + 1))
        runs = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), (b + 1).alias("stop"), joined(a, b + 1).alias("text")))
        end = F.struct(F.size(lines).alias("first"), F.size(lines).alias("stop"), F.lit("").alias("text"))
        return F.array_append(F.filter(runs, lambda r: F.length(F.rtrim(r["text"], F.lit(MARKS + BLANKS))) >= min_chars), end)

    def rest(runs: Column) -> Column:
        def before(run: Column, i: Column) -> Column:
            kept = joined(F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["stop"]), run["first"])
            between = (kept != "") & (run["stop"] < F.size(lines)) & F.contains(run["text"], F.lit("\n")) & ~F.endswith(kept, F.lit("\n"))
            return F.when(between, F.concat(F.rtrim(kept), F.lit("\n"))).otherwise(kept)

        return F.array_join(F.transform(runs, before), "")

    # As the only element of an array a value is bound to a name, so it is computed once.
    return F.get(F.transform(F.transform(F.array(F.sort_array(marked)), stretches), rest), 0)


def dedup_lines(docs: DataFrame, min_chars: int = 0) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``; every row and other column stays.

    A text that only repeats others becomes empty; a null text stays null, texts under
    three lines stay whole.  Rows equal in ``doc_id`` and text count as one document and
    get the same result.  ``n_chars``, where present, is the length of the new text.
    """
    # The row travels as one struct, so none of its columns can clash with those added here.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    cuts = repeated_lines(docs).withColumnRenamed("doc_id", "cut_id").withColumnRenamed("text_hash", "cut_hash")
    same = F.col("doc_id").eqNullSafe(F.col("cut_id")) & (F.col("text_hash") == F.col("cut_hash"))
    split = rows.join(cuts, same, "left").select("row", "marked", F.when(F.col("marked").isNotNull(), text_lines(F.col("row.text"))).alias("lines"))
    text = F.col("row.text")
    start = F.substring(text, F.lit(1), F.length(text) - F.length(_after_marks(text)))
    cut = F.concat(start, _without(F.col("lines"), F.col("marked"), min_chars))
    result = split.select("row", F.when(F.col("marked").isNull(), text).otherwise(cut).alias("new_text"))
    new = {"text": F.col("new_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("new_text").cast(docs.schema["n_chars"].dataType)
    return result.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
