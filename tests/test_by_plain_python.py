"""Silver calendar days and the availability mart against plain Python over the smallest tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from lodgeflow.jobs import gold, silver
from lodgeflow.sources.raw import read_table


def _money(text):
    return Decimal(text.replace("$", "").replace(",", "")) if text else None


def _rounded(top, bottom):
    return (Decimal(top) / bottom).quantize(Decimal("0.01"), ROUND_HALF_UP) if bottom else None


def _days(spark, folder):
    return [r for r in read_table(spark, folder, "calendar_raw").collect() if r.listing_id and r.date]


def test_silver_calendar(spark, tiny_dir):
    want = Counter((int(r.listing_id), date.fromisoformat(r.date), _money(r.price)) for r in _days(spark, tiny_dir))
    got = Counter((r.listing_id, r.calendar_date, r.price) for r in silver.stg_calendar_job(spark, tiny_dir).collect())
    assert got == want


def test_availability_by_month(spark, tiny_dir):
    places = defaultdict(list)
    for r in silver.stg_listings_job(spark, tiny_dir).collect():
        places[r.listing_id].append((r.neighbourhood, r.neighbourhood_group))
    days = defaultdict(list)
    for r in _days(spark, tiny_dir):
        for place in places.get(int(r.listing_id), []):
            days[(*place, date.fromisoformat(r.date).replace(day=1))].append((r.available == "t", _money(r.price)))
    got = {(r.neighbourhood, r.neighbourhood_group, r.month): r for r in gold.monthly_availability(spark, tiny_dir).collect()}
    assert set(got) == set(days)
    for key, rows in days.items():
        prices = [p for _, p in rows if p is not None]
        free = sum(a for a, _ in rows)
        assert (got[key].total_days, got[key].available_days) == (len(rows), free)
        assert got[key].availability_pct == _rounded(100 * free, len(rows))
        assert got[key].avg_daily_price == _rounded(sum(prices), len(prices))
