"""Small relational building blocks used by the table definitions.

They are thin on purpose: each is one DataFrame call with the NULL and ordering
semantics the pipeline relies on spelled out, so every definition states them
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is present and above zero (no upper bound)."""
    return df.where(F.col(column) > 0)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose value equals ``value`` exactly (case-sensitive text)."""
    return df.where(F.col(column) == F.lit(value))


def ascending_nulls_last(columns: list[str]) -> list[Column]:
    """Ascending sort keys with NULL last, in binary order for text."""
    return [F.col(c).asc_nulls_last() for c in columns]


def descending_nulls_first(column: str) -> Column:
    """A descending sort key with NULL first."""
    return F.col(column).desc_nulls_first()


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a bounded per-task top-k."""
    return df.orderBy(*order).limit(k)
