"""Grouping operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; a null key is its own group. Counts combine map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def keyed_sum(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Sum of ``value`` per ``key`` with partial sums before the shuffle; null
    when a group has no non-null value."""
    return df.groupBy(key).agg(F.sum(value).alias(out))
