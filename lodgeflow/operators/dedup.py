"""Deduplication: exact copies, repeated keys and the latest record per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_distinct(df: DataFrame) -> DataFrame:
    """One row per distinct row; NULLs compare equal. Hashes all columns, so a
    hot key value does not concentrate rows in one task."""
    return df.distinct()


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by two or more rows, with ``copies`` (rows) and ``versions``
    (distinct rows, NULLs equal).

    Two aggregations with map-side combining: rows collapse to distinct versions
    with their multiplicity, then versions collapse to keys. Neither step ever
    gathers a key's rows in one place.
    """
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*keys).agg(
        F.sum("_copies").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.where(F.col("copies") > 1)


def latest_per_key(df: DataFrame, key: str, recency: list[Column]) -> DataFrame:
    """One whole row per non-NULL ``key``: the one with the greatest ``recency``
    tuple, NULL counting as oldest. Remaining ties keep any one row.

    ``max_by`` over a struct is a declarative aggregate with partial
    aggregation, so each task forwards one candidate per key.
    """
    payload = F.struct(*[F.col(c) for c in df.columns])
    order = F.struct(*recency)
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(payload, order).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in df.columns])
