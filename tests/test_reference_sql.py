"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import math

import duckdb
import pytest

from linkrank.plans import (
    activity,
    counts,
    deliveries,
    dump,
    exports,
    feed,
    graph_reports,
    graph_shape,
    history,
    quality,
    ranking,
    revision_table,
    streams,
)

TABLES = ["revision_dump", "revision_feed", "rank_snapshot", "rank_seeds", "feed_files"]

CASES = [
    ("numbered_link_graph", graph_shape.numbered_link_graph, graph_shape.NUMBERED_LINK_GRAPH_SQL),
    ("link_validity_periods", history.link_validity_periods, history.LINK_VALIDITY_PERIODS_SQL),
    ("word_counts", counts.word_counts, counts.WORD_COUNTS_SQL),
    ("revision_counts", counts.revision_counts, counts.REVISION_COUNTS_SQL),
    ("timestamp_iso_utc", feed.timestamp_iso_utc, feed.TIMESTAMP_ISO_UTC_SQL),
    ("duplicate_records", quality.duplicate_records, quality.DUPLICATE_RECORDS_SQL),
    ("rank_state_parse", ranking.rank_state_parse, ranking.RANK_STATE_SQL),
    ("rank_inflow", ranking.rank_inflow, ranking.RANK_INFLOW_SQL),
    ("rank_contributions", ranking.rank_contributions, ranking.RANK_CONTRIBUTIONS_SQL),
    ("rank_with_links", ranking.rank_with_links, ranking.RANK_WITH_LINKS_SQL),
    ("pagerank_step", ranking.pagerank_step, ranking.PAGERANK_STEP_SQL),
    ("rank_snapshot_report", ranking.rank_snapshot_report, ranking.RANK_SNAPSHOT_REPORT_SQL),
    ("dump_lines", dump.dump_lines, dump.DUMP_LINES_SQL),
    ("revision_header_ids", dump.revision_header_ids, dump.REVISION_HEADER_IDS_SQL),
    ("revisions_parsed", dump.revisions_parsed, dump.REVISIONS_PARSED_SQL),
    ("link_occurrences", dump.link_occurrences, dump.LINK_OCCURRENCES_SQL),
    ("edges_without_self_links", dump.edges_without_self_links, dump.EDGES_WITHOUT_SELF_LINKS_SQL),
    ("adjacency_all_links", dump.adjacency_all_links, dump.ADJACENCY_ALL_LINKS_SQL),
    ("initial_rank_state", dump.initial_rank_state, dump.INITIAL_RANK_STATE_SQL),
    ("in_degree", graph_reports.in_degree, graph_reports.IN_DEGREE_SQL),
    ("out_degree_histogram", graph_reports.out_degree_histogram, graph_reports.OUT_DEGREE_HISTOGRAM_SQL),
    ("dangling_pages", graph_reports.dangling_pages, graph_reports.DANGLING_PAGES_SQL),
    ("red_links", graph_reports.red_links, graph_reports.RED_LINKS_SQL),
    ("reciprocal_links", graph_reports.reciprocal_links, graph_reports.RECIPROCAL_LINKS_SQL),
    ("revision_times_utc", dump.revision_times_utc, dump.REVISION_TIMES_UTC_SQL),
    ("timestamp_epoch_ms", feed.timestamp_epoch_ms, feed.TIMESTAMP_EPOCH_MS_SQL),
    ("graph_statistics", quality.graph_statistics, quality.GRAPH_STATISTICS_SQL),
    ("link_lists", exports.link_lists, exports.LINK_LISTS_SQL),
    ("link_list_lines", exports.link_list_lines, exports.LINK_LIST_LINES_SQL),
    ("word_counts_single_space", counts.word_counts_single_space, counts.WORD_COUNTS_SINGLE_SPACE_SQL),
    ("count_tuple_lines", counts.count_tuple_lines, counts.COUNT_TUPLE_LINES_SQL),
    ("count_tsv_lines", counts.count_tsv_lines, counts.COUNT_TSV_LINES_SQL),
    ("top_words", counts.top_words, counts.TOP_WORDS_SQL),
    ("monthly_revisions", activity.monthly_revisions, activity.MONTHLY_REVISIONS_SQL),
    ("editor_revision_counts", activity.editor_revision_counts, activity.EDITOR_REVISION_COUNTS_SQL),
    ("anonymous_edit_share", activity.anonymous_edit_share, activity.ANONYMOUS_EDIT_SHARE_SQL),
    ("top_editors_per_article", activity.top_editors_per_article, activity.TOP_EDITORS_PER_ARTICLE_SQL),
    ("article_first_last_revision", activity.article_first_last_revision, activity.ARTICLE_FIRST_LAST_REVISION_SQL),
    ("category_page_counts", activity.category_page_counts, activity.CATEGORY_PAGE_COUNTS_SQL),
    ("external_link_hosts", activity.external_link_hosts, activity.EXTERNAL_LINK_HOSTS_SQL),
    ("malformed_record_quarantine", quality.malformed_record_quarantine, quality.MALFORMED_RECORD_QUARANTINE_SQL),
    ("new_titles_in_feed", feed.new_titles_in_feed, feed.NEW_TITLES_IN_FEED_SQL),
    ("hot_articles_last_day", feed.hot_articles_last_day, feed.HOT_ARTICLES_LAST_DAY_SQL),
    ("stream_hourly_edits", streams.stream_hourly_edits, streams.STREAM_HOURLY_EDITS_SQL),
    ("stream_patrol_queue", streams.stream_patrol_queue, streams.STREAM_PATROL_QUEUE_SQL),
    ("stream_revision_dedup_by_file", deliveries.stream_revision_dedup_by_file, deliveries.REVISIONS_BY_FILE_SQL),
    ("stale_links_after_moves", deliveries.stale_links_after_moves, deliveries.STALE_LINKS_SQL),
    ("stream_latest_links_upsert", streams.stream_latest_links_upsert, feed.STREAM_LATEST_LINKS_SQL),
    ("stream_link_churn", streams.stream_link_churn, feed.STREAM_LINK_CHURN_SQL),
    ("pagerank_rounds", ranking.pagerank_rounds, ranking.PAGERANK_ROUNDS_SQL),
    ("rank_state_lines", exports.rank_state_lines, ranking.RANK_STATE_LINES_SQL),
    ("pagerank_damping", ranking.pagerank_damping, ranking.PAGERANK_DAMPING_SQL),
    ("pagerank_no_self_links", ranking.pagerank_no_self_links, ranking.PAGERANK_NO_SELF_LINKS_SQL),
    ("pagerank_as_of", ranking.pagerank_as_of, ranking.PAGERANK_AS_OF_SQL),
    ("pagerank_history", ranking.pagerank_history, ranking.PAGERANK_HISTORY_SQL),
    ("top_ranked_pages", ranking.top_ranked_pages, ranking.TOP_RANKED_PAGES_SQL),
    ("pagerank_round_summary", ranking.pagerank_round_summary, ranking.PAGERANK_ROUND_SUMMARY_SQL),
    ("pagerank_latest_links", ranking.pagerank_latest_links, ranking.PAGERANK_LATEST_LINKS_SQL),
    ("rank_change_between_dates", ranking.rank_change_between_dates, ranking.RANK_CHANGE_BETWEEN_DATES_SQL),
    ("pagerank_with_feed", feed.pagerank_with_feed, feed.PAGERANK_WITH_FEED_SQL),
    ("article_title_history", activity.article_title_history, activity.ARTICLE_TITLE_HISTORY_SQL),
    ("rank_by_category", activity.rank_by_category, activity.RANK_BY_CATEGORY_SQL),
    ("revision_table_ingest", revision_table.revision_table_ingest, revision_table.REVISION_TABLE_INGEST_SQL),
    ("two_hop_reach", graph_reports.two_hop_reach, graph_reports.TWO_HOP_REACH_SQL),
    ("link_triangles", graph_reports.link_triangles, graph_reports.LINK_TRIANGLES_SQL),
    ("revision_table_merge", revision_table.revision_table_merge, revision_table.REVISION_TABLE_MERGE_SQL),
    ("comment_word_counts", activity.comment_word_counts, activity.COMMENT_WORD_COUNTS_SQL),
    ("pagerank_resume", ranking.pagerank_resume, ranking.PAGERANK_RESUME_SQL),
    ("title_variant_links", graph_reports.title_variant_links, graph_reports.TITLE_VARIANT_LINKS_SQL),
    ("link_distance_from_seed", graph_reports.link_distance_from_seed, graph_reports.LINK_DISTANCE_FROM_SEED_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, dataset, name, job, sql):
    d = data_root / dataset
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = sorted((tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in row) for row in job(spark, str(d)).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9)) for a, b in zip(g, w)), (g, w)
