"""Hourly tables of a stream: an hour is written once, when nothing more can fall into it.

Events arrive in order of their arrival time.  An hour is therefore complete as soon as an event
arrives that is later than its end by the time that the job waits for late ones.  Arrival times
decide, not the times that events claim, so one event dated in the future closes nothing.

Layout: ``<base>/<name>/closed_until=<ms>`` holds all hours since the folder before it.  A folder is
moved in when it is complete and never touched again, so a batch that is repeated after a restart
finds its hours closed and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import make_folder, move_folder, subfolders

HOUR_MS = 3_600_000
_CLOSED = "closed_until="


@dataclass(frozen=True)
class HourlyTable:
    """``<base>/<name>``, made by ``make`` from the events of whole hours.

    ``events`` returns all events so far; the timestamp column ``time`` says which hour one belongs
    to.  ``wait_ms`` is how long after an hour's end its events may still arrive.
    """

    spark: SparkSession
    base: str
    name: str
    events: Callable[[], DataFrame]
    time: str
    make: Callable[[DataFrame], DataFrame]
    wait_ms: int = 0

    def closed_until(self) -> int | None:
        """End of the last hour written, in epoch milliseconds; None before the first."""
        ends = [int(f.removeprefix(_CLOSED)) for f in subfolders(self.spark, f"{self.base}/{self.name}") if f.startswith(_CLOSED)]
        return max(ends, default=None)

    def close(self, arrived: DataFrame) -> None:
        """Write the hours that are complete now that the events of ``arrived`` are here."""
        newest = arrived.agg(F.unix_millis(F.max("arrival_ts"))).first()[0]
        if newest is None:
            return
        done, until = self.closed_until(), (newest - self.wait_ms) // HOUR_MS * HOUR_MS
        if done is not None and until <= done:
            return
        aside, table = f"{self.base}/_unpublished/{self.name}", f"{self.base}/{self.name}"
        complete = self._since(done).where(F.col(self.time) < F.timestamp_millis(F.lit(until)))
        self.make(complete).write.mode("overwrite").parquet(aside)
        make_folder(self.spark, table)
        move_folder(self.spark, aside, f"{table}/{_CLOSED}{until}")

    def so_far(self) -> DataFrame:
        """The closed hours as written, and the open ones as they stand now."""
        done = self.closed_until()
        still_open = self.make(self._since(done))
        if done is None:
            return still_open
        closed = self.spark.read.schema(still_open.schema).parquet(f"{self.base}/{self.name}")
        return closed.select(*still_open.columns).unionByName(still_open)

    def _since(self, done: int | None) -> DataFrame:
        events = self.events()
        return events if done is None else events.where(F.col(self.time) >= F.timestamp_millis(F.lit(done)))
