"""Text conversion rules and exact rounding on edge cases."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.arithmetic import percent_half_up, ratio_half_up, unscaled
from lodgeflow.plans import marts
from lodgeflow.plans.staging import STG_CALENDAR, STG_LISTINGS, conversion_violations, stg_calendar, stg_listings
from lodgeflow.sources.raw import to_bronze
from tests.builders import text_table

BASE = {"host_id": "1", "latitude": "1", "longitude": "1", "accommodates": "1", "minimum_nights": "1",
        "maximum_nights": "1", "number_of_reviews": "1"}


def listing(spark, **cells):
    return stg_listings(to_bronze(text_table(spark, "listings_raw", [{"id": "1", **BASE, **cells}]))).collect()[0]


def test_large_id_is_exact(spark):
    assert listing(spark, id="1234567890123456789")["listing_id"] == 1234567890123456789


@pytest.mark.parametrize("cells", [{"host_id": "1.0"}, {"host_since": "2025-09"}, {"price": "free"},
                                   {"host_since": "2025-02-30"}, {"accommodates": "99999999999"}])
def test_unparsable_values_fail(spark, cells):
    with pytest.raises(Exception, match="cannot convert"):
        listing(spark, **cells)


@pytest.mark.parametrize("text,expected", [("0%", Decimal("0")), ("N/A", None), ("%", None), ("95%", Decimal("95"))])
def test_percent(spark, text, expected):
    assert listing(spark, host_response_rate=text)["host_response_rate"] == expected


@pytest.mark.parametrize("text,expected", [("1250", Decimal("1250.00")), ("$", None), ("$1,250.00", Decimal("1250.00"))])
def test_money(spark, text, expected):
    assert listing(spark, price=text)["price"] == expected


def test_flags(spark):
    assert listing(spark)["host_is_superhost"] is False
    assert listing(spark, host_is_superhost="T")["host_is_superhost"] is False
    assert listing(spark, instant_bookable="t")["instant_bookable"] is True
    days = stg_calendar(to_bronze(text_table(spark, "calendar_raw", [
        {"listing_id": "1", "date": "2025-10-01"},
        {"listing_id": "1", "date": "2025-10-02", "available": "T"},
        {"listing_id": "1", "date": "2025-10-03", "available": "t"},
    ]))).orderBy("calendar_date").collect()
    assert [r["available"] for r in days] == [None, False, True]


def test_text_is_untouched(spark):
    r = listing(spark, host_name="  Ann  ", room_type="private room", host_response_time="N/A ")
    assert (r["host_name"], r["room_type"], r["host_response_time"]) == ("  Ann  ", "private room", "N/A ")


def test_violation_report(spark):
    rows = [
        {"id": "1", **BASE, "host_id": "x1", "price": "free", "host_since": "2025-13-01"},
        {"id": "2", **BASE, "host_id": "x1", "review_scores_rating": "1e2"},
        {"id": None, **BASE, "host_id": "ignored because the row is dropped"},
    ]
    report = conversion_violations(STG_LISTINGS, to_bronze(text_table(spark, "listings_raw", rows)))
    got = sorted(tuple(r) for r in report.collect())
    assert got == [
        ("listings_raw", "host_id", "x1", 2),
        ("listings_raw", "host_since", "2025-13-01", 1),
        ("listings_raw", "price", "free", 1),
        ("listings_raw", "review_scores_rating", "1e2", 1),
    ]
    calendar = to_bronze(text_table(spark, "calendar_raw", [{"listing_id": "1", "date": "2025-10-01", "available": "maybe"}]))
    assert conversion_violations(STG_CALENDAR, calendar).count() == 0


def test_percent_rounding(spark):
    df = spark.createDataFrame([(1, 32), (2, 3), (0, 5)], "part long, whole long")
    got = [r[0] for r in df.select(percent_half_up(F.col("part"), F.col("whole"))).collect()]
    assert got == [Decimal("3.13"), Decimal("66.67"), Decimal("0.00")]


def test_mean_is_rounded_once(spark):
    # True mean 0.00499975...: rounding to a fixed scale first would give 0.01.
    values = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(values, "v decimal(18,2)")
    agg = df.agg(F.sum(unscaled(F.col("v"), 2)).alias("s"), F.count("v").alias("n"))
    assert agg.select(ratio_half_up(F.col("s"), F.col("n"))).first()[0] == Decimal("0.00")


def test_negative_means_round_away_from_zero(spark):
    df = spark.createDataFrame([(-5, 2), (5, 2), (-4, 3)], "s long, n long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("s"), F.col("n"), scale=0)).collect()]
    assert got == [Decimal("-3"), Decimal("3"), Decimal("-1")]


def test_median_of_half_cent_midpoints(spark):
    # Each group holds two adjacent cent values; the midpoint ends in 5 and must round up.
    rows = []
    for i in range(1, 20001, 7):
        rows += [(i, Decimal(i) / 100), (i, Decimal(i + 1) / 100)]
    df = spark.createDataFrame(rows, "g int, price decimal(18,2)")
    got = df.groupBy("g").agg(marts.exact_median(F.col("price")).alias("m")).collect()
    assert all(r["m"] == Decimal(r["g"] + 1) / 100 for r in got)


def test_counted_median_matches_percentile(spark, odd_dir):
    from lodgeflow.jobs import inputs

    listings = inputs.silver_listings(spark, odd_dir)
    a = Counter(tuple(r) for r in marts.neighbourhood_pricing(listings).collect())
    b = Counter(tuple(r) for r in marts.neighbourhood_pricing(listings, median="counts").collect())
    assert a == b and sum(a.values()) > 0


def test_counted_median_of_half_cent_midpoints(spark):
    rows = []
    for i in range(1, 4001, 7):
        rows += [(i, Decimal(i) / 100), (i, Decimal(i + 1) / 100), (i, None)]
    rows += [(-1, Decimal("5.00"))] * 3 + [(-1, Decimal("1.00"))]
    df = spark.createDataFrame(rows, "g int, price decimal(18,2)")
    got = {r["g"]: r["median"] for r in marts.median_by_counts(df, ["g"], "price").collect()}
    assert got.pop(-1) == Decimal("5.00")
    assert all(m == Decimal(g + 1) / 100 for g, m in got.items())


def test_a_final_line_feed_is_not_part_of_a_number(spark):
    from lodgeflow.functions.parsing import DATE_PATTERN, DECIMAL_PATTERN, INTEGER_PATTERN

    texts = spark.createDataFrame([("12\n", "1.5\n", "2025-09-12\n"), ("12", "1.5", "2025-09-12")], "i string, d string, t string")
    rows = texts.select(texts.i.rlike(INTEGER_PATTERN), texts.d.rlike(DECIMAL_PATTERN), texts.t.rlike(DATE_PATTERN)).collect()
    assert [tuple(r) for r in rows] == [(False,) * 3, (True,) * 3]
