"""Title and word folding: NFC normalization, then Unicode default lower case.

Spark SQL has no Unicode normalization function, so non-ASCII strings go through a
vectorized (Arrow) pandas UDF.  ASCII strings are already in NFC and fold with the
built-in ``lower``; callers use :func:`fold_column` which routes only non-ASCII rows
to Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def nfc_lower(s: pd.Series) -> pd.Series:
    return s.map(lambda x: None if x is None else unicodedata.normalize("NFC", x).lower())


def is_ascii(c: Column) -> Column:
    return c.rlike(r"^[\x00-\x7F]*\z")


def with_fold(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out`` = fold(``column``); only non-ASCII rows are sent to Python."""
    src = F.col(column)
    ascii_rows = df.where(src.isNull() | is_ascii(src)).withColumn(out, F.lower(src))
    other_rows = df.where(~is_ascii(src)).withColumn(out, nfc_lower(src))
    return ascii_rows.unionByName(other_rows)
