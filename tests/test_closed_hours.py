"""Hourly tables of the feed: each hour is written once, also when the stream stops in the middle of one."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linkrank.operators.ordered import number_in_order
from linkrank.streaming import feed_streams as S

START = datetime(2009, 1, 5, 10)
FEED = pa.schema([("event_id", pa.int64()), ("rev_id", pa.int64()), ("article_id", pa.int64()), ("title", pa.string()),
                  ("ts_raw", pa.string()), ("user_name", pa.string()), ("user_id", pa.int64()), ("links", pa.list_(pa.string())),
                  ("arrival_ts", pa.timestamp("us", tz="UTC"))])


def _deliver(folder, number, edits):
    """One made-up feed file of ``(rev_id, title, minutes of arrival, minutes of the edit or None)``."""
    rows = []
    for rev, title, arrival, edit in edits:
        edited = None if edit is None else (START + timedelta(minutes=edit)).strftime("%Y-%m-%dT%H:%M:%SZ")
        rows.append((1000 * number + rev, rev, len(title), title, edited, "Ann", 7, [], START + timedelta(minutes=arrival)))
    pq.write_table(pa.table({f.name: [r[i] for r in rows] for i, f in enumerate(FEED)}, schema=FEED), f"{folder}/part-{number}.parquet")


def _written(base, name):
    """The files of closed hours that hold rows, and when they were written."""
    return {p: p.stat().st_mtime_ns for p in Path(base, name).rglob("*.parquet") if pq.read_metadata(p).num_rows}


def test_hours_close_once_across_restarts(spark, tmp_dir):
    feed, base = Path(tmp_dir, "feed"), f"{tmp_dir}/jobs"
    feed.mkdir()
    ranks = spark.createDataFrame([("Hub", 9.0), ("Low", 0.2)], "title string, rank double")

    def run():
        """The queue by hour, and the folders of closed hours, after all files that have arrived."""
        S.run(S.start_dedup(S.feed_stream(spark, str(feed), schema), base))
        S.run(S.start_patrol_queue(spark, base, schema, ranks))
        S.run(S.start_hourly_edits(spark, base, schema))
        rows = S.patrol_queue(spark, base, schema, ranks).so_far().orderBy("window_start", "position").collect()
        hours = S.hourly_edits(spark, base, schema).so_far().orderBy("window_start").collect()
        return ([(r.window_start.hour, r.position, r.rev_id) for r in rows], [(h.window_start.hour, h.revisions) for h in hours])

    _deliver(feed, 0, [(1, "None", 1, 0), (2, "Low", 5, 4), (3, "Hub", 20, None)])
    schema = spark.read.parquet(str(feed)).schema
    queue, hours = run()
    assert queue == [(10, 1, 3), (10, 2, 2), (10, 3, 1)]
    assert hours == [(10, 2)]
    assert not _written(base, "patrol_queue")

    # The stream stopped in the middle of the hour: edits that follow still find their place in it.
    # Edit 5 claims a time far ahead, which must not close the hours before it.
    _deliver(feed, 1, [(3, "Hub", 30, None), (4, "Hub", 59, 58), (5, "Low", 61, 60 * 9)])
    queue, hours = run()
    assert queue == [(10, 1, 3), (10, 2, 4), (10, 3, 2), (10, 4, 1), (11, 1, 5)]
    assert hours == [(10, 3), (19, 1)]
    first_hour = _written(base, "patrol_queue")
    assert first_hour and not _written(base, "hourly_edits")

    # Edit 6 arrives two hours after it was made and still counts; edit 7 closes its hour.
    _deliver(feed, 2, [(6, "Low", 179, 59), (7, "Hub", 181, 180), (8, "Hub", 182, 59)])
    queue, hours = run()
    assert queue[:4] == [(10, 1, 3), (10, 2, 4), (10, 3, 2), (10, 4, 1)]
    assert queue[4:] == [(11, 1, 5), (12, 1, 6), (13, 1, 7), (13, 2, 8)]
    assert hours == [(10, 4), (13, 1), (19, 1)]
    closed = {name: _written(base, name) for name in ("patrol_queue", "hourly_edits")}
    assert first_hour.items() <= closed["patrol_queue"].items() and closed["hourly_edits"]

    # A batch whose commit was lost runs again; closed hours stay as they are.
    for job in ("patrol_queue", "on_time_edits"):
        for name in ("2", ".2.crc"):
            Path(base, "_checkpoints", job, "commits", name).unlink()
    assert run() == (queue, hours)
    assert {name: _written(base, name) for name in closed} == closed


def test_places_in_a_group_larger_than_one_range(spark):
    """One group holds nearly all rows; ties in the first column are settled by the second."""
    rows = spark.range(3000).select(F.when(F.col("id") < 2900, "big").otherwise("small").alias("g"), (F.col("id") % 7).alias("a"), "id")
    numbered = number_in_order(rows.repartition(5), "g", [F.desc("a"), F.asc("id")], "place")
    got = [(r.g, r.place, r.id) for r in numbered.collect()]
    want = [("big", n, i) for n, i in enumerate(sorted(range(2900), key=lambda i: (-(i % 7), i)), 1)]
    want += [("small", n, i) for n, i in enumerate(sorted(range(2900, 3000), key=lambda i: (-(i % 7), i)), 1)]
    assert sorted(got) == sorted(want)
