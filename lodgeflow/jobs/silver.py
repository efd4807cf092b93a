"""Silver jobs: conform one bronze table, replace its silver table, return it.

A value the silver rules cannot convert fails the job before the table is
touched, because the new version is written in full before it is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.parsing import parse_date, require_valid
from lodgeflow.jobs import inputs
from lodgeflow.operators.dedup import exact_distinct, latest_per_key
from lodgeflow.plans.staging import SILVER_SPECS, STG_LISTINGS, conversion_violations
from lodgeflow.sources.lakehouse import Lakehouse
from lodgeflow.sources.raw import read_bronze


def stg_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``silver.stg_listings`` from the raw listings and return it."""
    return Lakehouse(spark).replace("silver", "stg_listings", inputs.silver_listings(spark, folder))


def stg_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``silver.stg_reviews`` from the raw reviews and return it."""
    return Lakehouse(spark).replace("silver", "stg_reviews", inputs.silver_reviews(spark, folder))


def stg_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``silver.stg_calendar`` from the raw calendar and return it."""
    return Lakehouse(spark).replace("silver", "stg_calendar", inputs.silver_calendar(spark, folder))


def bronze_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank bronze value the silver rules cannot convert, per table,
    column and value, with the number of rows holding it."""
    reports = [conversion_violations(spec, read_bronze(spark, folder, spec.bronze)) for spec in SILVER_SPECS]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Columns of the latest-record listings table.
LATEST_COLUMNS = [
    "listing_id",
    "last_scraped",
    "host_id",
    "host_name",
    "host_is_superhost",
    "host_response_rate",
    "neighbourhood",
    "neighbourhood_group",
    "room_type",
    "price",
    "number_of_reviews",
    "review_scores_rating",
    "reviews_per_month",
]


# Recency of a listing record: scrape date, then scrape id text (NULL oldest).
RECENCY = ["last_scraped", "scrape_id"]


def listing_scrape_rows(listings_bronze: DataFrame) -> DataFrame:
    """Silver listing rows (:data:`LATEST_COLUMNS`) with their scrape id.

    The scrape date is converted like any silver date; the scrape id stays text,
    since it only orders records scraped on the same day.
    """
    kept = listings_bronze.where(STG_LISTINGS.keep(listings_bronze))
    typed = kept.select(
        *[r.column(STG_LISTINGS.name) for r in STG_LISTINGS.rules],
        require_valid(parse_date(F.col("last_scraped")), "stg_listings.last_scraped").alias("last_scraped"),
        F.col("scrape_id"),
    )
    return typed.select(*LATEST_COLUMNS, "scrape_id")


def latest_listings(listings_bronze: DataFrame) -> DataFrame:
    """One row per listing id from its most recent scrape; remaining ties keep
    any one whole row. Keeps ``scrape_id`` for later merges."""
    return latest_per_key(listing_scrape_rows(listings_bronze), "listing_id", [F.col(c) for c in RECENCY])


def listings_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated silver listings: each listing id once, from its latest scrape."""
    return latest_listings(read_bronze(spark, folder, "listings_raw")).select(*LATEST_COLUMNS)


def reviews_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Silver reviews without exact copies."""
    return exact_distinct(inputs.silver_reviews(spark, folder))


def calendar_exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Silver calendar without exact repeated day rows."""
    return exact_distinct(inputs.silver_calendar(spark, folder))
