"""Token counts over text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.text import lines_any_break, single_space_tokens, whitespace_tokens


def word_count(df: DataFrame, column: str = "value") -> DataFrame:
    """Frequency of whitespace-separated tokens: ``word, n``.

    Tokens are runs of characters other than space, TAB, LF, CR and form feed;
    case and punctuation are kept.  Hash aggregation is partial on the map side.
    """
    tokens = df.select(F.explode(whitespace_tokens(F.col(column))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_single_space(df: DataFrame, column: str = "value") -> DataFrame:
    """Frequency of single-space tokens line by line: ``word, n``.

    Empty tokens count (an empty line gives one, inner double spaces give one),
    trailing ones do not, and TAB stays inside tokens.
    """
    lines = df.select(F.explode(lines_any_break(F.col(column))).alias("line"))
    tokens = lines.select(F.explode(single_space_tokens(F.col("line"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
