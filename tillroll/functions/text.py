"""Text comparison.

The warehouse compares text ignoring letter case and trailing spaces, while leading
spaces and accents count. Every grouping, distinct count and join on text goes through
:func:`key`, and a group shows its smallest spelling by code point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key(col: str | Column) -> Column:
    """Comparison key of a text value: lower case after removing trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def smallest_spelling(df: DataFrame, key_col: str, text_col: str, out_col: str | None = None) -> DataFrame:
    """(key_col, smallest spelling of text_col) per key.

    The distinct (key, spelling) pairs are found first with a hash aggregate, so the
    sort-based ``min`` over strings only runs on that much smaller set.
    """
    out = out_col or text_col
    pairs = df.select(key_col, text_col).where(F.col(key_col).isNotNull()).distinct()
    return pairs.groupBy(key_col).agg(F.min(text_col).alias(out))
