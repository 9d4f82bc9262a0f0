"""Golden figures on a dump rendered from the order tables: a customer is an
article, an order a revision, and the order's parts are its links."""

import pytest

from linkrank.plans import quality, ranking

RENDER_SQL = """
SELECT o_orderkey AS record_id, 'orders.txt' AS file_name, concat(
  concat_ws(' ', 'REVISION', o_custkey, o_orderkey, concat('P', lpad(o_custkey, 9, '0')),
            date_format(o_orderdate, "yyyy-MM-dd'T'HH:mm:ss'Z'"), 'u', '0'),
  '\\n', concat_ws(' ', 'MAIN', array_sort(collect_list(concat('P', lpad(l_partkey, 9, '0')))))) AS value
FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey AND o_custkey % 50 <> 0
GROUP BY o_orderkey, o_custkey, o_orderdate
"""

# scale: (revisions, distinct edges, self-links, nodes round 0, without links, nodes round 1,
#         rank sum round 5, top page, its rank)
EXPECTED = {
    "sf0.001": (1500, 5275, 24, 150, 3, 200, 92.010427, "P000000007", 0.648465),
    "sf0.01": (15000, 58206, 28, 1500, 30, 2000, 909.272424, "P000000558", 0.674696),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_rendered_dump_figures(spark, data_root, tmp_dir, scale):
    src = data_root / scale
    spark.read.parquet(f"{src}/orders.parquet").createOrReplaceTempView("orders")
    spark.read.parquet(f"{src}/lineitem.parquet").createOrReplaceTempView("lineitem")
    spark.sql(RENDER_SQL).write.parquet(f"{tmp_dir}/revision_dump.parquet")
    stats = quality.graph_statistics(spark, tmp_dir).first()
    want = EXPECTED[scale]
    assert (stats.revisions, stats.distinct_edges, stats.self_links, stats.nodes_round0,
            stats.nodes_without_links, stats.nodes_round1) == want[:6]
    rows = ranking.pagerank_rounds(spark, tmp_dir).collect()
    assert len(rows) == want[5]
    assert abs(sum(r.rank for r in rows) - want[6]) < 1e-6
    top = max(rows, key=lambda r: (r.rank, [-ord(c) for c in r.title]))
    assert top.title == want[7] and round(top.rank, 6) == want[8]
