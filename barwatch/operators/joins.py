"""Filtering a table by a list of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key list is inlined into the Parquet scan filter only below this size.
INLINE_KEY_LIMIT = 10_000


def keep_keys(df: DataFrame, keys: DataFrame, column: str, max_inline: int = INLINE_KEY_LIMIT) -> DataFrame:
    """Semi-join ``df`` to the distinct values of ``keys[column]``, matched exactly.

    A short key list becomes an ``IN`` filter that Catalyst pushes into the
    Parquet scan; a long one becomes a semi join.
    """
    distinct = keys.select(column).where(F.col(column).isNotNull()).distinct()
    values = [r[0] for r in distinct.limit(max_inline + 1).collect()]
    if len(values) > max_inline:
        return df.join(distinct, on=column, how="left_semi")
    return df.where(F.col(column).isin(values)) if values else df.where(F.lit(False))
