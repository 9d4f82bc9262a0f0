"""Ranking jobs: the fixed-round ranking of the dump's union link graph, its full
history, resuming from a saved state, and the ranking variants."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from linkrank.functions.times import parse_iso8601_ms
from linkrank.operators import links as L
from linkrank.operators import rank as R
from linkrank.operators.rank import (
    DAMPING,
    RoundStore,
    attach_links,
    build_rank_graph,
    rank_step,
    run_rounds,
    teleport,
)
from linkrank.plans.dump import ISO_EPOCH_MS_SQL, PARSED_CTE, union_adjacency, wide_revisions
from linkrank.session import checkpoint_root, path_exists, scratch_dir
from linkrank.sinks.text import rank_state_lines, write_lines
from linkrank.sources.tables import read_table
from linkrank.sources.text import parse_rank_state_lines

ROUNDS = 5
MODES = ("error", "overwrite", "resume")


def rank_rounds_sql(adj: str, rounds: int, damping: float = DAMPING, start: str | None = None) -> str:
    """DuckDB CTEs ``r0`` .. ``r<rounds>`` ranking the link sets of CTE ``adj``.

    One CTE per round: every node gets (1 - d) + d * the shares of its linkers.
    Round 0 is every page of ``adj`` at 1.0, or the ``title, rank`` rows of CTE
    ``start``.
    """
    base = float(f"{1.0 - damping:.12g}")
    parts = [
        f"w AS (SELECT title AS src, unnest(links) AS dst, 1.0 / len(links) AS wt FROM {adj} WHERE len(links) > 0)",
        f"v AS (SELECT title FROM {adj} UNION SELECT dst FROM w)",
        f"r0 AS (SELECT title, {'rank' if start else '1.0::DOUBLE AS rank'} FROM {start or adj})",
    ]
    for k in range(1, rounds + 1):
        parts.append(
            f"r{k} AS (SELECT v.title, {base}::DOUBLE + {damping}::DOUBLE * coalesce(sum(p.rank * w.wt), 0) AS rank "
            f"FROM v LEFT JOIN w ON w.dst = v.title LEFT JOIN r{k - 1} p ON p.title = w.src GROUP BY v.title)"
        )
    return ",\n".join(parts)


def _final_sql(adj: str, rounds: int, damping: float = DAMPING) -> str:
    return (
        f",\n{rank_rounds_sql(adj, rounds, damping)}\n"
        f"SELECT r{rounds}.title, r{rounds}.rank, coalesce({adj}.links, []::VARCHAR[]) AS links "
        f"FROM r{rounds} LEFT JOIN {adj} USING (title)"
    )


# Reference SQL (DuckDB) for the ranking jobs, on the parsing CTE's link sets.
PAGERANK_ROUNDS_SQL = "WITH" + PARSED_CTE + _final_sql("adj", ROUNDS)

PAGERANK_DAMPING_SQL = "WITH" + PARSED_CTE + _final_sql("adj", ROUNDS, 0.9)

PAGERANK_NO_SELF_LINKS_SQL = (
    "WITH" + PARSED_CTE + ",\nadj2 AS (SELECT title, list_filter(links, lambda x: x <> title) AS links FROM adj)"
    + _final_sql("adj2", ROUNDS)
)

PAGERANK_AS_OF_SQL = (
    "WITH" + PARSED_CTE + ",\nkept AS (SELECT * FROM parsed WHERE " + ISO_EPOCH_MS_SQL.format(c="ts_raw")
    + " < 1167609600000),\nocc2 AS (SELECT title AS src, unnest(CASE WHEN len(links) = 0 THEN [NULL::VARCHAR] "
    "ELSE links END) AS dst FROM kept WHERE links IS NOT NULL),\nadj2 AS (SELECT src AS title, "
    "coalesce(list_sort(list_distinct(list(dst) FILTER (WHERE dst IS NOT NULL))), []::VARCHAR[]) AS links "
    "FROM occ2 GROUP BY src)" + _final_sql("adj2", ROUNDS)
)

PAGERANK_HISTORY_SQL = (
    "WITH" + PARSED_CTE + ",\n" + rank_rounds_sql("adj", ROUNDS) + "\n"
    + "\nUNION ALL\n".join(
        f"SELECT {k}::INTEGER AS iteration, r{k}.title, r{k}.rank, coalesce(adj.links, []::VARCHAR[]) AS links "
        f"FROM r{k} LEFT JOIN adj USING (title)" for k in range(ROUNDS + 1)
    )
)

PAGERANK_ROUND_SUMMARY_SQL = (
    "WITH h AS (" + PAGERANK_HISTORY_SQL + "),\n"
    "p AS (SELECT iteration + 1 AS iteration, title, rank AS prev FROM h WHERE iteration < " + str(ROUNDS) + "),\n"
    "b AS (SELECT coalesce(h.iteration, p.iteration) AS iteration, h.rank, p.prev "
    "FROM h FULL OUTER JOIN p ON h.iteration = p.iteration AND h.title = p.title)\n"
    "SELECT iteration::INTEGER AS iteration, count(rank) AS nodes, coalesce(sum(rank), 0.0) AS rank_sum, "
    "CASE WHEN iteration > 0 THEN sum(abs(coalesce(rank, 0.0) - coalesce(prev, 0.0))) END AS l1_change, "
    "CASE WHEN iteration > 0 THEN max(abs(coalesce(rank, 0.0) - coalesce(prev, 0.0))) END AS max_change "
    "FROM b GROUP BY iteration"
)

PAGERANK_LATEST_LINKS_SQL = (
    "WITH" + PARSED_CTE + ",\nt AS (SELECT *, " + ISO_EPOCH_MS_SQL.format(c="ts_raw") + " AS ms FROM parsed),\n"
    "adj2 AS (SELECT title, list_sort(list_distinct(arg_max(links, (ms, rev_id::HUGEINT)))) AS links "
    "FROM t WHERE links IS NOT NULL AND ms IS NOT NULL GROUP BY title)" + _final_sql("adj2", ROUNDS)
)

RANK_CHANGE_BETWEEN_DATES_SQL = (
    "WITH a AS (" + PAGERANK_AS_OF_SQL + "),\nb AS ("
    + PAGERANK_AS_OF_SQL.replace("1167609600000", "1199145600000") + ")\n"
    "SELECT coalesce(a.title, b.title) AS title, a.rank AS rank_before, b.rank AS rank_after, "
    "b.rank - a.rank AS change FROM a FULL OUTER JOIN b ON a.title = b.title"
)

# The saved lines read back to the ranking itself.
RANK_STATE_LINES_SQL = PAGERANK_ROUNDS_SQL

TOP_RANKED_PAGES_SQL = (
    "SELECT row_number() OVER (ORDER BY rank DESC, title)::INTEGER AS position, title, rank, "
    "len(links)::INTEGER AS out_degree FROM (" + PAGERANK_ROUNDS_SQL + ") ORDER BY rank DESC, title LIMIT 100"
)


def _round_folder(out_dir: str, k: int) -> str:
    return f"{out_dir}/iter{k:02d}"


def _describe_run(graph: R.RankGraph, damping: float) -> str:
    """What the ranks of a run depend on: the damping and the links of the graph."""
    links = graph.adjacency.where(F.size("links") > 0).select(F.xxhash64("title", F.array_sort("links")).cast("decimal(38,0)").alias("h"))
    row = links.agg(F.count(F.lit(1)).alias("pages"), F.coalesce(F.sum("h"), F.lit(0)).alias("sum")).first()
    return f"damping={damping} pages_with_links={row['pages']} links={row['sum']}"


def _open_run(spark: SparkSession, out: str, mode: str, about: str) -> None:
    """Claim ``out`` for a run described by ``about``, in a line of text at its top.

    ``error`` refuses a folder that holds anything; ``overwrite`` replaces all of its contents,
    as Spark's writer does; ``resume`` goes on in the folder of the same run and refuses any other.
    """
    try:
        held = spark.read.option("recursiveFileLookup", True).text(out).inputFiles()
    except AnalysisException:  # no such folder
        held = []
    if held and mode == "error":
        raise FileExistsError(f"{out} is not empty; pass mode='overwrite' to replace it or 'resume' to go on with its run")
    if held and mode == "resume":
        before = [r["value"] for r in spark.read.text(f"{out}/part-*").collect()] if path_exists(spark, f"{out}/part-*") else []
        if before != [about]:
            raise ValueError(f"{out} holds something else than this graph's ranks: {before}, not {about}")
        return
    line = spark.createDataFrame([(about,)], "value string").coalesce(1)
    write_lines(line, out, "overwrite" if mode == "overwrite" else "append")


def rank_graph_job(spark: SparkSession, adj: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING,
                   out_dir: str | None = None, mode: str = "error", write_text: bool = True,
                   start: DataFrame | None = None, first_round_number: int = 0) -> DataFrame:
    """Rank ``adj`` (``title, links``) for ``rounds`` rounds and save every round.

    Each round's state goes to ``<out_dir>/state/iteration=<k>`` (Parquet, used to
    resume) and, with ``write_text``, to ``<out_dir>/iterNN`` as ``title TAB rank TAB
    links`` lines.  ``mode``: ``error`` refuses a folder that holds anything, ``overwrite``
    replaces everything in it, ``resume`` keeps the rounds already written and computes the
    rest, but only for the same graph and damping.  ``start`` holds the ranks of round
    ``first_round_number``, which is not exported again.  Returns ``title, rank, links`` of
    the last round.
    """
    if rounds < 0:
        raise ValueError(f"rounds must be at least 0, got {rounds}")
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    out = (out_dir or scratch_dir(spark, "pagerank")).rstrip("/")
    store = RoundStore(spark, f"{out}/state")
    graph = build_rank_graph(adj)
    if out_dir:
        _open_run(spark, out, mode, _describe_run(graph, damping))
    pending = []

    with ThreadPoolExecutor(max_workers=2) as pool:
        # A round's text export reads the saved round and feeds nothing else, so
        # it runs as a concurrent Spark job while the next round is computed.
        def export(k: int, ranks: DataFrame) -> None:
            if write_text:
                lines = rank_state_lines(attach_links(ranks, graph.adjacency))
                pending.append(pool.submit(write_lines, lines, _round_folder(out, k), "overwrite"))

        # Rounds saved by an earlier, stopped run may lack their text export.
        first = first_round_number
        for k in range(first + (first > 0), store.last_written(first + rounds, first) + 1):
            if write_text and not path_exists(spark, f"{_round_folder(out, k)}/_SUCCESS"):
                export(k, store.read(k))
        final = run_rounds(graph, rounds, store, damping, start=start, on_round=export, first=first)
        for job in pending:
            job.result()
    return attach_links(final, graph.adjacency)


# The flagship job --------------------------------------------------------------------


def pagerank_rounds(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, out_dir: str | None = None,
                    mode: str = "error") -> DataFrame:
    """Parse the dump, build each page's link set over all revisions, run ``rounds``
    rank rounds and save each round as text: ``title, rank, links`` of the last round."""
    return rank_graph_job(spark, union_adjacency(spark, tables_dir), rounds, out_dir=out_dir, mode=mode)


def pagerank_history(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS,
                     out_dir: str | None = None, mode: str = "resume") -> DataFrame:
    """Every round 0..N as one table ``iteration, title, rank, links``.

    Rounds are stored partitioned by iteration; a rerun on the same folder resumes
    and never recomputes a round already written.
    """
    return rank_history_job(spark, union_adjacency(spark, tables_dir), rounds, out_dir, mode)


def rank_history_job(spark: SparkSession, adj: DataFrame, rounds: int, out_dir: str | None = None,
                     mode: str = "resume") -> DataFrame:
    """Rank ``adj`` and return every round the run's folder then holds up to ``rounds``."""
    out = (out_dir or scratch_dir(spark, "pagerank-history")).rstrip("/")
    graph = build_rank_graph(adj)
    if out_dir:
        _open_run(spark, out, mode, _describe_run(graph, DAMPING))
    run_rounds(graph, rounds, RoundStore(spark, f"{out}/state"))
    hist = spark.read.parquet(f"{out}/state").where(F.col("iteration") <= rounds)
    hist = attach_links(hist.select(F.col("iteration").cast("int"), "title", "rank"), graph.adjacency)
    return hist.select("iteration", "title", "rank", "links")


def pagerank_round_summary(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS) -> DataFrame:
    """Per round: nodes, rank total, and L1 / max change from the round before."""
    hist = pagerank_history(spark, tables_dir, rounds).select("iteration", "title", "rank")
    prev = hist.select((F.col("iteration") + 1).alias("iteration"), "title", F.col("rank").alias("prev"))
    both = hist.join(prev, on=["iteration", "title"], how="full").where(F.col("iteration") <= rounds)
    diff = F.abs(F.coalesce(F.col("rank"), F.lit(0.0)) - F.coalesce(F.col("prev"), F.lit(0.0)))
    agg = both.groupBy("iteration").agg(
        F.count("rank").alias("nodes"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank_sum"),
        F.sum(diff).alias("l1"),
        F.max(diff).alias("mx"),
    )
    first = F.col("iteration") == 0
    return agg.select(
        F.col("iteration").cast("int"),
        "nodes",
        "rank_sum",
        F.when(~first, F.col("l1")).alias("l1_change"),
        F.when(~first, F.col("mx")).alias("max_change"),
    )


def top_ranked_pages(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages after five rounds, ties by title."""
    ranks = pagerank_rounds(spark, tables_dir)
    top = ranks.orderBy(F.col("rank").desc(), F.col("title").asc()).limit(k)
    # A window over at most k rows: numbering the top-k list, not the table.
    w = Window.orderBy(F.col("rank").desc(), F.col("title").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"),
        "title",
        "rank",
        F.size("links").cast("int").alias("out_degree"),
    )


# Variants ------------------------------------------------------------------------------


def pagerank_no_self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking with each page's own title removed from its link set; the page stays a node."""
    adj = L.remove_self_from_links(union_adjacency(spark, tables_dir))
    return rank_graph_job(spark, adj, ROUNDS, write_text=False)


def pagerank_damping(spark: SparkSession, tables_dir: str, damping: float = 0.9) -> DataFrame:
    """Ranking with damping ``d``: rank = (1 - d) + d * inflow."""
    return rank_graph_job(spark, union_adjacency(spark, tables_dir), ROUNDS, damping=damping, write_text=False)


def _cutoff_ms(iso: str) -> int:
    return int(datetime.fromisoformat(iso.replace("Z", "+00:00")).astimezone(timezone.utc).timestamp() * 1000)


def adjacency_as_of(spark: SparkSession, tables_dir: str, cutoff: str) -> DataFrame:
    """Link sets built only from revisions with a valid time before ``cutoff``."""
    revs = wide_revisions(spark, tables_dir).select("title", "links", "ts_raw")
    ms = parse_iso8601_ms("ts_raw")
    kept = revs.where(ms.isNotNull() & (ms < F.lit(_cutoff_ms(cutoff))))
    return L.adjacency(L.link_occurrences(kept))


def pagerank_as_of(spark: SparkSession, tables_dir: str, cutoff: str = "2007-01-01T00:00:00Z") -> DataFrame:
    """Rank the link graph as it stood at ``cutoff``."""
    return rank_graph_job(spark, adjacency_as_of(spark, tables_dir, cutoff), ROUNDS, write_text=False)


def rank_change_between_dates(spark: SparkSession, tables_dir: str, before: str = "2007-01-01T00:00:00Z",
                              after: str = "2008-01-01T00:00:00Z") -> DataFrame:
    """How each page's rank moved between two cutoffs of history."""
    a = pagerank_as_of(spark, tables_dir, before).select("title", F.col("rank").alias("rank_before"))
    b = pagerank_as_of(spark, tables_dir, after).select("title", F.col("rank").alias("rank_after"))
    both = a.join(b, on="title", how="full")
    return both.select("title", "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("change"))


def latest_links_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's link set from its latest revision with links and a valid time."""
    revs = wide_revisions(spark, tables_dir).select("title", "rev_id", "links", "ts_raw")
    ms = parse_iso8601_ms("ts_raw")
    cand = revs.where(F.col("links").isNotNull() & ms.isNotNull()).withColumn("epoch_ms", ms)
    order = F.struct("epoch_ms", F.col("rev_id").try_cast("decimal(38,0)"))
    latest = cand.groupBy("title").agg(F.max_by("links", order).alias("links"))
    return latest.select("title", F.array_sort(F.array_distinct("links")).alias("links"))


def pagerank_latest_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank pages by the links of their latest revision only."""
    return rank_graph_job(spark, latest_links_adjacency(spark, tables_dir), ROUNDS, write_text=False)


def pagerank_converged(spark: SparkSession, tables_dir: str, tolerance: float = 1e-6,
                       max_rounds: int = 100) -> DataFrame:
    """Run rounds until no title is new and every rank moves by less than ``tolerance``."""
    checkpoint_root(spark)
    adj = union_adjacency(spark, tables_dir).checkpoint()
    ranks, rounds = R.converged_ranks(adj, tolerance, max_rounds)
    return attach_links(ranks, adj).select("title", "rank", "links", F.lit(rounds).cast("int").alias("rounds"))


# Jobs on a saved rank state ------------------------------------------------------------------

SNAPSHOT = "rank_snapshot"

# Reference SQL (DuckDB) for the well-formed lines of a saved rank state and the
# shares they send along their links in one round.
RANK_STATE_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), chr(9)) AS t FROM rank_snapshot)
SELECT t[1] AS title, CAST(t[2] AS DOUBLE) AS rank,
       list_sort(list_distinct(regexp_extract_all(coalesce(t[3], ''), '\S+'))) AS links
FROM f
WHERE t[1] <> '' AND len(t) >= 2
  AND regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""

# Well-formed saved-state lines as (title, rank, distinct links, file_name); the
# reference SQL below builds on it.
_STATE_CTE = r"""
f AS (
  SELECT file_name, string_split(regexp_replace(value, '\r$', ''), chr(9)) AS t FROM rank_snapshot),
s AS (
  SELECT file_name, t[1] AS title, CAST(t[2] AS DOUBLE) AS rank,
         list_sort(list_distinct(regexp_extract_all(coalesce(t[3], ''), '\S+'))) AS links
  FROM f
  WHERE t[1] <> '' AND len(t) >= 2
    AND regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))"""

RANK_CONTRIBUTIONS_SQL = "WITH" + _STATE_CTE + r"""
SELECT title AS src, unnest(links) AS dst, rank / len(links) AS share FROM s WHERE len(links) > 0
"""

RANK_WITH_LINKS_SQL = "WITH" + _STATE_CTE + r""",
i AS (
  SELECT dst AS title, sum(share) AS inflow
  FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s WHERE len(links) > 0)
  GROUP BY dst)
SELECT coalesce(s.title, i.title) AS title, coalesce(i.inflow, 0.0) AS inflow,
       coalesce(s.links, []::VARCHAR[]) AS links
FROM s FULL OUTER JOIN i ON s.title = i.title
"""

PAGERANK_STEP_SQL = "WITH" + _STATE_CTE + r""",
i AS (
  SELECT dst AS title, sum(share) AS inflow
  FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s WHERE len(links) > 0)
  GROUP BY dst)
SELECT coalesce(s.title, i.title) AS title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(i.inflow, 0.0) AS rank,
       coalesce(s.links, []::VARCHAR[]) AS links
FROM s FULL OUTER JOIN i ON s.title = i.title
"""

RANK_SNAPSHOT_REPORT_SQL = "WITH" + _STATE_CTE + r""",
g AS (SELECT file_name, count(*) AS good, sum(rank) AS rank_sum, count(*) FILTER (WHERE len(links) = 0) AS dangling
      FROM s GROUP BY file_name),
a AS (SELECT file_name, count(*) AS lines FROM rank_snapshot GROUP BY file_name)
SELECT a.file_name, a.lines, coalesce(g.good, 0) AS good, a.lines - coalesce(g.good, 0) AS bad,
       coalesce(g.rank_sum, 0.0) AS rank_sum, coalesce(g.dangling, 0) AS dangling
FROM a LEFT JOIN g ON a.file_name = g.file_name
"""

PAGERANK_RESUME_SQL = "WITH" + _STATE_CTE + ",\n" + rank_rounds_sql("s", 2, start="s") + """
SELECT r2.title, r2.rank, coalesce(s.links, []::VARCHAR[]) AS links FROM r2 LEFT JOIN s USING (title)
"""

RANK_INFLOW_SQL = r"""
WITH f AS (
  SELECT string_split(regexp_replace(value, '\r$', ''), chr(9)) AS t FROM rank_snapshot),
s AS (
  SELECT t[1] AS title, CAST(t[2] AS DOUBLE) AS rank,
         list_distinct(regexp_extract_all(coalesce(t[3], ''), '\S+')) AS links
  FROM f
  WHERE t[1] <> '' AND len(t) >= 2
    AND regexp_full_match(t[2], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
SELECT dst AS title, sum(share) AS inflow
FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s WHERE len(links) > 0)
GROUP BY dst
"""


def snapshot_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_rank_state_lines(read_table(spark, tables_dir, SNAPSHOT))


def snapshot_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_parsed(spark, tables_dir).where(F.col("reason").isNull()).select("title", "rank", "links")


def rank_state_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A saved rank state as ``title, rank, links``; unreadable lines are set aside."""
    return snapshot_state(spark, tables_dir)


def rank_state_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved-state lines that cannot be read: ``line_id, file_name, value, reason``."""
    bad = snapshot_parsed(spark, tables_dir).where(F.col("reason").isNotNull())
    return bad.select("line_id", "file_name", "value", "reason")


def rank_snapshot_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard file of a saved state: lines, good, bad, rank total and dangling pages."""
    p = snapshot_parsed(spark, tables_dir)
    good = F.col("reason").isNull()
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(good, 1)).alias("good"),
        F.count(F.when(~good, 1)).alias("bad"),
        F.coalesce(F.sum(F.when(good, F.col("rank"))), F.lit(0.0)).alias("rank_sum"),
        F.count(F.when(good & (F.size("links") == 0), 1)).alias("dangling"),
    )


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares each page of the saved state sends along its links in one round."""
    return R.rank_contributions(snapshot_state(spark, tables_dir))


def rank_inflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of the shares reaching each title in one round of the saved state."""
    return R.rank_inflow(R.rank_contributions(snapshot_state(spark, tables_dir)))


def rank_with_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's inflow with its link list, keeping titles that have only one of them."""
    state = snapshot_state(spark, tables_dir)
    return R.attach_inflow(state, R.rank_inflow(R.rank_contributions(state)))


def pagerank_step(spark: SparkSession, tables_dir: str, damping: float = DAMPING) -> DataFrame:
    """One rank round applied to the saved state: ``title, rank, links``."""
    r = rank_with_links(spark, tables_dir)
    return r.select("title", (F.lit(teleport(damping)) + F.lit(damping) * F.col("inflow")).alias("rank"), "links")


def pagerank_resume(spark: SparkSession, tables_dir: str, rounds: int = 2, out_dir: str | None = None) -> DataFrame:
    """Load the saved state, set bad lines aside, and run ``rounds`` further rounds.

    The resumed rounds are written as new round folders numbered after the saved
    round (taken from the ``iterNN`` folder in the state's file names), and the
    unreadable lines to ``<out_dir>/quarantine``.
    """
    out = (out_dir or scratch_dir(spark, "pagerank-resume")).rstrip("/")
    parsed = snapshot_parsed(spark, tables_dir)
    saved_round = parsed.agg(
        F.max(F.regexp_extract("file_name", r"iter(\d+)", 1).try_cast("int")).alias("k")
    ).first()["k"] or 0
    state = parsed.where(F.col("reason").isNull()).select("title", "rank", "links")
    resumed = rank_graph_job(spark, state.select("title", "links"), rounds, out_dir=out, mode="resume",
                             start=state.select("title", "rank"), first_round_number=saved_round)
    parsed.where(F.col("reason").isNotNull()).select("line_id", "file_name", "value", "reason").write.mode(
        "overwrite"
    ).parquet(f"{out}/quarantine")
    return resumed
