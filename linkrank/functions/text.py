"""Line and token expressions over string columns.

Two line conventions occur in the data work:

* ``lines_lf``        -- split at LF and drop one trailing CR per line (how revision
                         records are read, so a lone CR stays inside a line);
* ``lines_any_break`` -- split at CR LF, LF or CR as a plain text scan does; a
                         terminator at the very end starts no further line and an
                         empty value is one empty line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate whitespace tokens: space, TAB, LF, CR and form feed.
# Vertical tab is deliberately not among them.
WHITESPACE_TOKEN_REGEX = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def lines_lf(value: Column | str) -> Column:
    """array<string>: the value split at LF, one trailing CR removed per line."""
    return F.transform(F.split(_col(value), "\n", -1), strip_one_cr)


def lines_any_break(value: Column | str) -> Column:
    """array<string>: the value split at CR LF, LF or CR, as a line reader gives it."""
    v = _col(value)
    parts = F.split(v, "\r\n|\n|\r", -1)
    return F.when(v.rlike(r"[\r\n]\z"), F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)


def first_token(line: Column) -> Column:
    """The first single-space-separated token of a line (the line's tag)."""
    return F.substring_index(line, " ", 1)


def whitespace_tokens(text: Column | str) -> Column:
    """array<string>: maximal runs of characters other than space, TAB, LF, CR, FF."""
    return F.regexp_extract_all(_col(text), F.lit(WHITESPACE_TOKEN_REGEX), 0)


def single_space_tokens(line: Column) -> Column:
    """array<string>: a line split at every single space, trailing empty pieces dropped.

    Leading and inner empty pieces are kept, an empty line gives one empty token
    and a line of only spaces gives none; TAB stays inside tokens.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
