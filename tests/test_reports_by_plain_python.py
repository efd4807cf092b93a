"""Reports, deduplicated marts and refresh counts against plain Python over the silver rows of a small copy
with repeated rows, repeated keys and NULLs."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from lodgeflow.jobs import gold, inputs, refresh, silver, streams
from lodgeflow.plans import marts
from lodgeflow.plans.staging import stg_calendar, stg_listings, stg_reviews
from lodgeflow.sources.raw import read_bronze, read_table
from lodgeflow.streaming.decode import decode_messages

HOST = ("host_id", "host_name", "host_is_superhost", "host_response_rate")
PLACE = ("neighbourhood", "neighbourhood_group")


@pytest.fixture(scope="module")
def listings(spark, odd_dir):
    return inputs.silver_listings(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def reviews(spark, odd_dir):
    return inputs.silver_reviews(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def calendar(spark, odd_dir):
    return inputs.silver_calendar(spark, odd_dir).collect()


def key(row, columns):
    return tuple(row[c] for c in columns)


def cents(top, bottom=1):
    return (Decimal(top) / bottom).quantize(Decimal("0.01"), ROUND_HALF_UP) if bottom else None


def mean(values):
    known = [v for v in values if v is not None]
    return cents(sum(known), len(known)) if known else None


def groups(rows, columns):
    out = defaultdict(list)
    for r in rows:
        out[key(r, columns)].append(r)
    return out


def as_set(rows):
    rows = [tuple(r) for r in rows]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("table", ["reviews", "calendar"])
def test_exact_copies_count_once(spark, odd_dir, reviews, calendar, table):
    job, rows = {"reviews": (silver.reviews_exact_dedup, reviews), "calendar": (silver.calendar_exact_dedup, calendar)}[table]
    assert len(set(rows)) < len(rows) and as_set(job(spark, odd_dir).collect()) == {tuple(r) for r in set(rows)}


@pytest.mark.parametrize("once", [False, True])
def test_pricing(spark, odd_dir, listings, once):
    job = gold.neighbourhood_pricing_dedup if once else gold.neighbourhood_pricing
    priced = [r for r in (set(listings) if once else listings) if r.price is not None and r.price > 0]
    want = {
        (*k, len(rows), mean([r.price for r in rows]), cents(median(r.price for r in rows)), mean([r.review_scores_rating for r in rows]), mean([r.reviews_per_month for r in rows]))
        for k, rows in groups(priced, (*PLACE, "room_type")).items()
    }
    assert as_set(job(spark, odd_dir).collect()) == want


@pytest.mark.parametrize("once", [False, True])
def test_host_performance(spark, odd_dir, listings, reviews, once):
    job = gold.host_performance_dedup if once else gold.host_performance
    rows, seen = (set(listings), set(reviews)) if once else (listings, reviews)
    by_listing = groups(seen, ("listing_id",))
    want = set()
    for k, hosted in groups(rows, HOST).items():
        weighed = [(r, len(by_listing.get((r.listing_id,), [])) or 1) for r in hosted]
        means = []
        for c in ("review_scores_rating", "price"):
            known = [(r[c], w) for r, w in weighed if r[c] is not None]
            means.append(cents(sum(v * w for v, w in known), sum(w for _, w in known)) if known else None)
        counters = [r.number_of_reviews * w for r, w in weighed if r.number_of_reviews is not None]
        verified = {v.review_id for r in hosted for v in by_listing.get((r.listing_id,), [])} - {None}
        want.add((*k, len({r.listing_id for r in hosted}), sum(counters) if counters else None, *means, len(verified)))
    assert as_set(job(spark, odd_dir).collect()) == want


def test_monthly_availability_of_distinct_rows(spark, odd_dir, listings, calendar):
    places = groups(set(listings), ("listing_id",))
    days = defaultdict(list)
    for day in set(calendar):
        for r in places.get((day.listing_id,), []):
            days[(*key(r, PLACE), day.calendar_date.replace(day=1))].append(day)
    want = {(*k, len(rows), sum(r.available is True for r in rows), cents(100 * sum(r.available is True for r in rows), len(rows)), mean([r.price for r in rows])) for k, rows in days.items()}
    assert as_set(gold.monthly_availability_dedup(spark, odd_dir).collect()) == want


def test_review_activity_by_month(spark, odd_dir, listings, reviews):
    places = defaultdict(set)
    for r in listings:
        places[r.listing_id].add(key(r, PLACE))
    activity = defaultdict(list)
    for r in reviews:
        for place in places.get(r.listing_id, ()):
            activity[(*place, r.review_date.replace(day=1))].append(r.listing_id)
    want = {(*k, len(ids), len(set(ids))) for k, ids in activity.items()}
    assert as_set(gold.review_activity_by_month(spark, odd_dir).collect()) == want


def test_host_concentration(spark, odd_dir, listings, reviews):
    written = Counter(r.listing_id for r in reviews)
    hosts = defaultdict(set)
    for r in listings:
        if r.host_id is not None:
            hosts[r.host_id].add(r.listing_id)
    ranked = sorted(((len(ids), sum(written[i] for i in ids), -host) for host, ids in hosts.items()), reverse=True)
    homes, rows, running, want = sum(r[0] for r in ranked), sum(r[1] for r in ranked), 0, []
    for i, (n, seen, host) in enumerate(ranked[:10]):
        running += n
        want.append((i + 1, -host, n, seen, cents(100 * n, homes), cents(100 * seen, rows), cents(100 * running, homes)))
    assert [tuple(r) for r in gold.host_concentration(spark, odd_dir).collect()] == want


def test_neighbourhood_price_bands(spark, odd_dir, listings):
    edges = [0, 50, 100, 200, 500, 1000]

    def band(price):
        low = max(e for e in edges if e <= price)
        return f"{low}-{edges[edges.index(low) + 1]}" if low < 1000 else "1000+"

    want = set()
    for place, rows in groups([r for r in listings if r.price is not None and r.price > 0], PLACE).items():
        bands = defaultdict(list)
        for r in rows:
            bands[band(r.price)].append(r.price)
        want |= {(*place, b, len(p), min(p), max(p), cents(100 * len(p), len(rows))) for b, p in bands.items()}
    assert as_set(gold.neighbourhood_price_bands(spark, odd_dir).collect()) == want


def test_latest_listings_are_whole_rows_of_the_latest_scrape(spark, odd_dir):
    scrapes = groups(silver.listing_scrape_rows(read_bronze(spark, odd_dir, "listings_raw")).collect(), ("listing_id",))
    rank = lambda r: (r.last_scraped is not None, r.last_scraped, r.scrape_id is not None, r.scrape_id)
    rows = silver.listings_latest(spark, odd_dir).collect()
    assert len(rows) == len(scrapes)
    for row in rows:
        versions = scrapes[(row.listing_id,)]
        newest = max(map(rank, versions))
        assert tuple(row) in {tuple(v)[:-1] for v in versions if rank(v) == newest}


def test_top_neighbourhoods_break_ties_by_name(spark):
    rows = [("B", "x", 9), ("A", "y", 9), ("A", "x", 9), (None, "x", 9), ("C", "x", None), ("Z", "x", 10)]
    pricing = spark.createDataFrame([(n, g, "Entire home/apt", p and Decimal(p), None, 1) for n, g, p in rows],
                                    "neighbourhood string, neighbourhood_group string, room_type string, median_price decimal(18,2), avg_rating decimal(18,2), listing_count long")
    assert [r.neighbourhood for r in marts.top_neighbourhoods(pricing, k=5).collect()] == ["Z", "A", "A", "B", None]


def counts(report):
    return {r.table_name: r.row_count for r in report.collect()}


@pytest.mark.parametrize("once", [False, True])
def test_stream_refresh_counts(spark, odd_dir, once):
    """The marts of a drained log equal marts built in one go from the decoded messages."""
    report = counts((streams.stream_refresh_dedup if once else streams.stream_refresh)(spark, odd_dir))
    log = read_table(spark, odd_dir, "topic_messages")
    messages = {r.topic: r["count"] for r in log.groupBy("topic").count().collect()}
    bronze = {t: spark.table(f"bronze.{t}") for t in ("listings_raw", "reviews_raw", "calendar_raw")}
    for table, rows in bronze.items():
        topic = f"raw.{table.removesuffix('_raw')}"
        n = decode_messages(log.where(F.col("topic") == topic), rows.columns).distinct().count() if once else messages[topic]
        assert report[table] == rows.count() == n
    built = {
        "neighbourhood_pricing": marts.neighbourhood_pricing(stg_listings(bronze["listings_raw"])),
        "host_performance": marts.host_performance(stg_listings(bronze["listings_raw"]), stg_reviews(bronze["reviews_raw"])),
        "monthly_availability": marts.monthly_availability(stg_calendar(bronze["calendar_raw"]), stg_listings(bronze["listings_raw"])),
    }
    for name, mart in built.items():
        stored = spark.table(f"gold.{name}")
        assert report[name] == stored.count() and stored.exceptAll(mart).isEmpty() and mart.exceptAll(stored).isEmpty()


def test_gold_refresh_rebuilds_marts_from_stored_silver(spark, odd_dir):
    refresh.batch_refresh(spark, odd_dir)
    wanted = {m: sorted(map(str, spark.table(f"gold.{m}").collect())) for m in ("neighbourhood_pricing", "host_performance", "monthly_availability")}
    for name in wanted:
        spark.sql(f"drop table gold.{name}")
    assert counts(refresh.gold_refresh(spark)) == {m: len(rows) for m, rows in wanted.items()}
    assert {m: sorted(map(str, spark.table(f"gold.{m}").collect())) for m in wanted} == wanted
