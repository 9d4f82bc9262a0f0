"""Column expressions shared by the operators; all are built-in Spark expressions
except the Unicode fold, which needs NFC normalization that Spark SQL lacks."""

from linkrank.functions.text import (
    first_token,
    lines_any_break,
    lines_lf,
    single_space_tokens,
    whitespace_tokens,
)
from linkrank.functions.times import epoch_ms_from_timestamp, iso_utc_from_epoch_ms, month_from_epoch_ms, parse_iso8601_ms

__all__ = [
    "epoch_ms_from_timestamp",
    "first_token",
    "iso_utc_from_epoch_ms",
    "lines_any_break",
    "lines_lf",
    "month_from_epoch_ms",
    "parse_iso8601_ms",
    "single_space_tokens",
    "whitespace_tokens",
]
