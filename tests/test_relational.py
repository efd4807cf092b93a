"""The small relational operators on rows built in the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from lodgeflow.operators.relational import (
    ascending_nulls_last,
    descending_nulls_first,
    filter_equals,
    filter_positive,
    top_k,
)


def test_filters(spark):
    df = spark.createDataFrame([("a", 1), ("", 2), (None, 0), ("A", -1)], "s string, n int")
    assert [r.n for r in filter_positive(df, "n").collect()] == [1, 2]
    assert [r.s for r in filter_equals(df, "s", "a").collect()] == ["a"]


def test_null_ordering(spark):
    df = spark.createDataFrame([("b", None), (None, 2), ("a", 1), ("B", 3)], "s string, n int")
    assert [r.s for r in df.orderBy(*ascending_nulls_last(["s"])).collect()] == ["B", "a", "b", None]
    assert [r.n for r in df.orderBy(descending_nulls_first("n")).collect()] == [None, 3, 2, 1]
    assert [r.n for r in top_k(df, [F.col("n").desc_nulls_last()], 2).collect()] == [3, 2]
