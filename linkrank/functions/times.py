"""ISO-8601 instants on an epoch-millisecond axis, independent of the session time zone.

Accepted text is exactly ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a ``+hh:mm`` /
``-hh:mm`` offset, with a valid calendar date.  Anything else (no zone, fractional
seconds, ``+hhmm``, 30 February, trailing text) is null rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shape gate: the whole text must be a second-precision instant with a zone.
ISO_INSTANT_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"

_MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso8601_ms(text: Column | str) -> Column:
    """bigint epoch milliseconds of an ISO-8601 instant, or null when it is not valid."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(ISO_INSTANT_PATTERN))
    return F.when(t.rlike(ISO_INSTANT_REGEX), F.unix_millis(parsed)).cast("bigint")


def epoch_ms_from_timestamp(ts: Column | str) -> Column:
    """bigint milliseconds of a timestamp, floored (also for instants before 1970)."""
    micros = F.unix_micros(_col(ts))
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("bigint")


def _floor_div(a: Column, b: int) -> Column:
    return ((a - F.pmod(a, F.lit(b))) / b).cast("bigint")


def iso_utc_from_epoch_ms(ms: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` in UTC for epoch milliseconds, seconds floored.

    Built from integer arithmetic and a date, so no session time zone is involved.
    """
    m = _col(ms).cast("bigint")
    day = F.date_from_unix_date(_floor_div(m, _MS_PER_DAY).cast("int"))
    sec_of_day = _floor_div(F.pmod(m, F.lit(_MS_PER_DAY)), 1000)
    hh = F.lpad((sec_of_day / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(F.pmod((sec_of_day / 60).cast("int"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(sec_of_day, F.lit(60)).cast("string"), 2, "0")
    return F.when(
        m.isNotNull(), F.concat(day.cast("string"), F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("Z"))
    )


def month_from_epoch_ms(ms: Column | str) -> Column:
    """``yyyy-MM`` of the UTC calendar month of epoch milliseconds."""
    m = _col(ms).cast("bigint")
    day = F.date_from_unix_date(_floor_div(m, _MS_PER_DAY).cast("int"))
    return F.substring(day.cast("string"), 1, 7)


def timestamp_from_epoch_ms(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def parse_timestamps(df: DataFrame, column: str, out: str = "epoch_ms") -> DataFrame:
    """``df`` plus ``out``: ``column`` read as an ISO-8601 instant in epoch ms (null if invalid)."""
    return df.withColumn(out, parse_iso8601_ms(column))


def format_timestamps(df: DataFrame, column: str, out: str = "iso_utc") -> DataFrame:
    """``df`` plus ``out``: epoch-ms ``column`` as ``yyyy-MM-ddTHH:mm:ssZ`` UTC text."""
    return df.withColumn(out, iso_utc_from_epoch_ms(column))
