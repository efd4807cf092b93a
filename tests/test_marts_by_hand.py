"""Marts on a small case whose answers were worked out by hand.

The listings, reviews and calendar below are made up for the test. They cover
a duplicate review, a blank review date, an orphan review, a month boundary,
unknown availability, a zero and a missing price, and a listing without an id.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from lodgeflow.plans import marts
from lodgeflow.plans.staging import stg_calendar, stg_listings, stg_reviews
from lodgeflow.sources.raw import to_bronze
from tests.builders import csv_rows, text_table

LISTINGS = """
id,host_id,host_name,host_response_rate,host_is_superhost,neighbourhood_cleansed,neighbourhood_group_cleansed,room_type,price,number_of_reviews,review_scores_rating,reviews_per_month
1,10,Ann,95%,t,North,,Entire home/apt,"$1,250.00",3,4.50,1.00
2,10,Ann,95%,t,North,,Entire home/apt,$100.01,5,5.00,
3,20,Bo,N/A,,North,,Private room,$0.00,0,,
4,20,Bo,N/A,,South,G,Private room,,1,4.00,0.50
5,30,Cy,,f,South,G,Private room,$80.00,,,
,40,Di,50%,f,South,G,Private room,$10.00,1,1.00,1.00
"""

REVIEWS = """
listing_id,id,date
1,100,2025-01-05
1,101,2025-02-01
1,101,2025-02-01
4,102,2025-03-01
2,103,
99,104,2025-03-02
"""

CALENDAR = """
listing_id,date,available,price
1,2025-09-30,t,$100.00
1,2025-10-01,f,$100.01
2,2025-10-01,t,$100.00
2,2025-10-02,,
4,2025-10-01,f,
99,2025-10-01,t,$5.00
1,,t,$1.00
"""


@pytest.fixture(scope="module")
def silver(spark):
    listings = stg_listings(to_bronze(text_table(spark, "listings_raw", csv_rows(LISTINGS))))
    reviews = stg_reviews(to_bronze(text_table(spark, "reviews_raw", csv_rows(REVIEWS))))
    calendar = stg_calendar(to_bronze(text_table(spark, "calendar_raw", csv_rows(CALENDAR))))
    return listings, reviews, calendar


def d(x):
    return None if x is None else Decimal(x)


def test_pricing(silver):
    listings, _, _ = silver
    rows = [tuple(r) for r in marts.neighbourhood_pricing(listings).orderBy(*marts.pricing_order()).collect()]
    assert rows == [
        ("South", "G", "Private room", 1, d("80.00"), d("80.00"), None, None),
        ("North", None, "Entire home/apt", 2, d("675.01"), d("675.01"), d("4.75"), d("1.00")),
    ]


@pytest.mark.parametrize("weighting", ["review_rows", "listing"])
def test_host_performance(silver, weighting):
    listings, reviews, _ = silver
    rows = [tuple(r) for r in marts.host_performance(listings, reviews, weighting).orderBy(*marts.host_order()).collect()]
    if weighting == "review_rows":
        # Listing 1 has three review rows, so its counter 3 weighs three times: 3*3 + 5.
        assert rows == [
            (30, "Cy", False, None, 1, None, None, d("80.00"), 0),
            (10, "Ann", True, d("95.0000"), 2, 14, d("4.63"), d("962.50"), 2),
            (20, "Bo", False, None, 2, 1, d("4.00"), d("0.00"), 1),
        ]
    else:
        assert rows == [
            (30, "Cy", False, None, 1, None, None, d("80.00"), 0),
            (10, "Ann", True, d("95.0000"), 2, 8, d("4.75"), d("675.01"), 2),
            (20, "Bo", False, None, 2, 1, d("4.00"), d("0.00"), 1),
        ]


def test_monthly_availability(silver):
    listings, _, calendar = silver
    rows = [tuple(r) for r in marts.monthly_availability(calendar, listings).orderBy(*marts.availability_order()).collect()]
    assert rows == [
        ("North", None, date(2025, 9, 1), 1, 1, d("100.00"), d("100.00")),
        ("South", "G", date(2025, 10, 1), 1, 0, d("0.00"), None),
        ("North", None, date(2025, 10, 1), 3, 1, d("33.33"), d("100.01")),
    ]


def test_top_neighbourhoods_ties_and_limit(spark, silver):
    listings, _, _ = silver
    pricing = marts.neighbourhood_pricing(listings)
    top = marts.top_neighbourhoods(pricing, k=1).collect()
    assert [tuple(r) for r in top] == [("North", d("675.01"), d("4.75"), 2)]


def test_keep_blanks_fails_on_strict_blank(spark):
    # Only listing 5's blank review counter is wrong once the other strict columns are filled.
    rows = [{**r, "latitude": "42.1", "longitude": "-71.1", "accommodates": "2", "minimum_nights": "1",
             "maximum_nights": "30"} for r in csv_rows(LISTINGS)]
    for r in rows:
        r.setdefault("number_of_reviews", "")
    bronze = to_bronze(text_table(spark, "listings_raw", rows), empty="keep")
    with pytest.raises(Exception, match="number_of_reviews"):
        stg_listings(bronze).collect()
    fixed = to_bronze(text_table(spark, "listings_raw", [r for r in rows if r.get("id") != "5"]), empty="keep")
    assert stg_listings(fixed).count() == 4


def test_keep_blanks_success_path(spark):
    rows = [
        {"id": "7", "host_id": "1", "host_name": "", "latitude": "42.1", "longitude": "-71.2", "accommodates": "2",
         "minimum_nights": "1", "maximum_nights": "30", "number_of_reviews": "0", "price": "", "host_is_superhost": "",
         "host_response_rate": "", "host_response_time": ""},
        {"id": "", "host_id": ""},
    ]
    out = stg_listings(to_bronze(text_table(spark, "listings_raw", rows), empty="keep")).collect()
    assert len(out) == 1
    r = out[0]
    assert r["host_name"] == "" and r["price"] is None and r["host_is_superhost"] is False
    assert r["host_response_rate"] is None and r["host_response_time"] == "" and r["bedrooms"] is None
