"""Price and demand analyses against plain Python over the given tables and over built rows."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.jobs import analysis, inputs
from lodgeflow.plans import prices
from lodgeflow.sources.raw import read_table


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, tiny_dir, odd_dir):
    return {"sf0.001": tiny_dir, "odd": odd_dir}[request.param]


def priced(spark, folder):
    """Raw listing rows with an id and a positive price, beside the price."""
    rows = [r for r in read_table(spark, folder, "listings_raw").collect() if r.id and r.price]
    return [(r, p) for r in rows if (p := Decimal(r.price.replace("$", "").replace(",", ""))) > 0]


def cents(x):
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


def close(a, b):
    return (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8))


def test_price_factors_solve_the_penalised_equations(spark, folder):
    listings = [r for r in inputs.silver_listings(spark, folder).collect() if r.price and r.price > 0]
    names = [("room_type", v) for v in {r.room_type for r in listings}] + [("neighbourhood", v) for v in {r.neighbourhood for r in listings}]
    columns, counts = [], []
    for factor, level in names:
        columns.append([float(r[factor] == level) for r in listings])
        counts.append(sum(columns[-1]))
    columns.append([float(r.host_is_superhost) for r in listings])
    counts.append(sum(columns[-1]))
    for c in ["accommodates", "bedrooms", "review_scores_rating"]:
        known = [float(r[c]) for r in listings if r[c] is not None]
        columns.append([float(r[c]) if r[c] is not None else mean(known) for r in listings])
        counts.append(len(known))
    names += [(c, None) for c in ["host_is_superhost", "accommodates", "bedrooms", "review_scores_rating"]]
    x = np.array([[1.0] * len(listings), *columns]).T
    y = np.log([float(r.price) for r in listings])
    free = np.diag([0.0] + [1.0] * len(names))
    effects = np.linalg.solve(x.T @ x + free, x.T @ y)[1:]
    want = {k: (n, 100 * (math.exp(b) - 1)) for k, n, b in zip(names, counts, effects, strict=True)}
    got = {(r.factor, r.level): (r.listings, r.effect_pct) for r in analysis.price_factors(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and close(got[k][1], want[k][1]) for k in want)


def test_price_factors_without_listings_or_numbers(spark, tiny_dir):
    listings = inputs.silver_listings(spark, tiny_dir)
    none = prices.price_factors(listings.where("false")).collect()
    assert [(r.level, r.listings, r.effect_pct) for r in none] == [(None, 0, 0.0)] * 4
    without = listings.withColumn("bedrooms", F.lit(None).cast("int"))
    row = prices.price_factors(without).where("factor = 'bedrooms'").first()
    assert row.listings == 0 and close(row.effect_pct, 0.0)


def test_amenity_prices(spark, folder):
    offered, kinds = defaultdict(list), defaultdict(list)
    for r, price in priced(spark, folder):
        kinds[r.room_type or None].append(price)
        for amenity in set(json.loads(r.amenities)) if r.amenities else ():
            offered[r.room_type or None, amenity].append(price)
    got = {(r.room_type, r.amenity): r for r in analysis.amenity_prices(spark, folder).collect()}
    assert got.keys() == offered.keys()
    for key, found in offered.items():
        row, usual = got[key], median(kinds[key[0]])
        assert (row.listings, row.median_price, row.room_type_median_price) == (len(found), cents(median(found)), cents(usual))
        assert close(row.premium_pct, 100 * (float(median(found)) / float(usual) - 1))


def test_amenity_lists(spark):
    # Made-up lists: a name twice, an escaped letter, no list at all.
    texts = ['["Wifi", "Wifi", "Caf\\u00e9", "wifi "]', "[]", "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(prices.amenity_list(F.col("t")).alias("a"))
    assert [r.a for r in found.collect()] == [["Wifi", "Café", "wifi "], [], None, None]
    with pytest.raises(Exception, match="MALFORMED|JSON"):
        spark.createDataFrame([("Wifi, Oven",)], "t string").select(prices.amenity_list(F.col("t"))).collect()


def test_listing_price_history(spark, folder):
    days = defaultdict(dict)
    for r, price in priced(spark, folder):
        if r.last_scraped:
            day = date.fromisoformat(r.last_scraped)
            days[int(r.id)][day] = max(price, days[int(r.id)].get(day, price))
    check_history(days, analysis.listing_price_history(spark, folder).collect())


def test_a_price_that_returns_starts_a_new_run(spark):
    scrapes = [(1, 3, 90), (1, 1, 100), (1, 2, 100), (1, 2, 80), (1, 4, 100), (1, 4, 100), (1, 5, 0), (1, 6, None), (2, None, 70), (None, 1, 5), (None, 2, 5)]
    rows = [(i, d and date(2025, 1, d), None if p is None else Decimal(p)) for i, d, p in scrapes]
    days = {1: {date(2025, 1, d): Decimal(p) for d, p in [(1, 100), (2, 100), (3, 90), (4, 100)]}, None: {date(2025, 1, 1): Decimal(5), date(2025, 1, 2): Decimal(5)}}
    table = spark.createDataFrame(rows, "listing_id long, last_scraped date, price decimal(18,2)")
    check_history(days, prices.listing_price_history(table).collect())


def check_history(days, rows):
    want = {}
    for listing, held in days.items():
        runs = []
        for day in sorted(held):
            if not runs or runs[-1][1] != held[day]:
                runs.append((day, held[day]))
        for i, (day, price) in enumerate(runs):
            former = runs[i - 1][1] if i else None
            want[listing, day] = (runs[i + 1][0] if i + 1 < len(runs) else None, price, former and 100 * (float(price) / float(former) - 1))
    got = {(r.listing_id, r.valid_from): (r.valid_to, r.price, r.change_pct) for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[k][:2] == want[k][:2] and close(got[k][2], want[k][2]) for k in want)


def test_neighbourhood_desirability(spark, folder):
    listings = inputs.silver_listings(spark, folder).collect()
    reviews, days = defaultdict(set), defaultdict(dict)
    for r in inputs.silver_reviews(spark, folder).collect():
        reviews[r.listing_id].add(r.review_id)
    for r in inputs.silver_calendar(spark, folder).collect():
        days[r.listing_id][r.calendar_date] = days[r.listing_id].get(r.calendar_date, False) or bool(r.available)
    got = {r.neighbourhood: r for r in analysis.neighbourhood_desirability(spark, folder).collect()}
    assert got.keys() == {r.neighbourhood for r in listings}
    for name, row in got.items():
        rows = [r for r in listings if r.neighbourhood == name]
        homes = {r.listing_id for r in rows}
        seen = set().union(*[reviews[h] for h in homes])
        free = [open_ for h in homes for open_ in days[h].values()]
        scores = [float(r.review_scores_location) for r in rows if r.review_scores_location is not None]
        assert (row.listings, row.reviews, row.nights) == (len(homes), len(seen), len(free))
        assert close(row.reviews_per_listing, len(seen) / len(homes))
        assert close(row.avg_location_score, mean(scores) if scores else None)
        assert close(row.taken_pct, 100 * free.count(False) / len(free) if free else None)


def test_abandoned_listings(spark, folder):
    snapshot = max(date.fromisoformat(r.last_scraped) for r in read_table(spark, folder, "listings_raw").collect() if r.last_scraped)
    last, free = {}, defaultdict(set)
    for r in inputs.silver_reviews(spark, folder).collect():
        last[r.listing_id] = max(r.review_date, last.get(r.listing_id, r.review_date))
    for r in inputs.silver_calendar(spark, folder).where("available").collect():
        free[r.listing_id].add(r.calendar_date)
    want = {}
    for listing in {r.listing_id for r in inputs.silver_listings(spark, folder).collect()}:
        seen = last.get(listing)
        want[listing] = (seen, len(free[listing]), not free[listing] and (seen is None or (snapshot - seen).days > 365))
    rows = analysis.abandoned_listings(spark, folder).collect()
    assert len(rows) == len(want) and {r.listing_id: tuple(r)[1:] for r in rows} == want
