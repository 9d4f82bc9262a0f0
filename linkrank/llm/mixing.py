"""Mixing: sample documents so that sources, languages and topics reach target shares.

Token weights are summed per cell -- one combination of source, language and topic --
and the cells are raked by iterative proportional fitting: scale them so that the
sources have their target shares, then the languages, then the topics, and again until
all three fit.  A cell's raked weight over its own weight says how much more or less of
it the mix needs; divided by the largest such ratio it is the probability with which each
of its documents is taken.  The choice hashes the document's id, so a task that runs
again after a lost executor chooses the same documents.

Everything runs as DataFrame expressions.  After the first aggregate only the cells are
shuffled, whose number is that of the named sources, languages and topics combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_root

DIMENSIONS = ("source", "lang", "topic")
# Documents are assigned the first topic whose condition holds, else ``prose``.
TOPICS = {
    "tables": "contains(text, ' | ')",
    "legal": "text rlike '(?i)licen[cs]e|copyright|warrant'",
    "contact": "contains(text, '@')",
}
# Cells up to this number are sent to every task for the last join.
BROADCAST_CELLS = 100_000


def text_topic() -> Column:
    """The topic of the ``text`` column, by the conditions of ``TOPICS``."""
    topic = F.lit("prose")
    for name, condition in reversed(TOPICS.items()):
        topic = F.when(F.expr(condition), name).otherwise(topic)
    return topic


def text_tokens(text: Column) -> Column:
    """Words of a text plus one for its end, so that an empty text still has a weight."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def _with_target(cells: DataFrame, dimension: str, shares: dict[str, float] | None, temper: float) -> DataFrame:
    """Add the dimension's target share; values missing from ``shares`` keep their own share."""
    own = F.sum("tokens").over(Window.partitionBy(dimension))
    if shares is None:
        return cells.withColumn(f"{dimension}_target", F.pow(own, F.lit(temper)))
    given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
    return cells.withColumn(f"{dimension}_target", F.coalesce(F.try_element_at(given, F.col(dimension)), own / F.col("all_tokens")))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = 0.9,
         tolerance: float = 1e-3, max_rounds: int = 30) -> DataFrame:
    """``source, lang, topic, tokens`` to the same cells with ``ratio``: raked over own weight.

    ``targets`` gives shares per dimension.  A dimension without them aims at its present
    weights raised to ``temper``, which lifts small sources and tames one that holds a third
    of all tokens.  Rounds end once every source, language and topic is within
    ``tolerance`` of its share; targets that no mix of the cells meets end after ``max_rounds``.
    """
    checkpoint_root(cells.sparkSession)
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("all_tokens", F.lit(float(total)))
    for d in DIMENSIONS:
        cells = _with_target(cells, d, (targets or {}).get(d), temper)
    cells = cells.withColumn("raked", F.col("tokens").cast("double")).checkpoint()
    scale = {}
    for d in DIMENSIONS:
        row = cells.groupBy(d).agg(F.first(f"{d}_target").alias("t")).agg(F.sum("t")).first()
        scale[d] = row[0] or 1.0
    for _ in range(max_rounds):
        gaps = []
        for d in DIMENSIONS:
            share = F.sum("raked").over(Window.partitionBy(d)) / F.lit(float(total))
            wanted = F.col(f"{d}_target") / F.lit(scale[d])
            cells = cells.withColumn(f"{d}_fit", wanted / share).withColumn("raked", F.col("raked") * F.col(f"{d}_fit"))
            gaps.append(F.max(F.abs(F.col(f"{d}_fit") - 1)))
        cells = cells.checkpoint()
        worst = cells.agg(F.greatest(*gaps)).first()[0]
        if worst is None or worst <= tolerance:
            break
    return cells.select(*DIMENSIONS, "tokens", (F.col("raked") / F.col("tokens")).alias("ratio"))


def mixing_plan(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = 0.9) -> DataFrame:
    """Cells with ``probability``, the share of each cell's documents that the mix takes."""
    weighed = docs.select("source", "lang", text_topic().alias("topic"), text_tokens(F.col("text")).alias("tokens"))
    cells = rake(weighed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), targets, temper)
    most = cells.agg(F.max("ratio")).first()[0] or 1.0
    return cells.select(*DIMENSIONS, (F.col("ratio") / F.lit(most)).alias("probability"))


def choose_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = 0.9,
                     seed: int = 1) -> DataFrame:
    """``row, topic, probability, chosen``: every row of ``docs``, as a struct, with its chance in the mix.

    Null sources and languages are values of their own.  Rows equal in ``doc_id`` share one
    choice; an empty table gives an empty result.
    """
    plan = mixing_plan(docs, targets, temper)
    if plan.count() <= BROADCAST_CELLS:
        plan = F.broadcast(plan)
    cells = plan.select(F.struct(*DIMENSIONS).alias("cell"), "probability")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_topic().alias("topic"))
    cell = F.struct(F.col("row.source").alias("source"), F.col("row.lang").alias("lang"), F.col("topic").alias("topic"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id")), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(cells, F.col("cell") == cell).select("row", "topic", "probability", (draw < F.col("probability")).alias("chosen"))


def sample_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, temper: float = 0.9,
               seed: int = 1) -> DataFrame:
    """The documents that the mix takes, with the columns of ``docs``."""
    return choose_documents(docs, targets, temper, seed).where("chosen").select("row.*")
