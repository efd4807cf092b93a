"""Analyses for pricing and demand questions, computed from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.functions.parsing import blank_to_null, parse_date, require_valid
from lodgeflow.jobs import inputs
from lodgeflow.jobs.silver import listing_scrape_rows
from lodgeflow.plans import demand, prices
from lodgeflow.plans.staging import STG_LISTINGS
from lodgeflow.sources.raw import read_bronze


def scrape_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The scrape date of every raw listing row."""
    text = blank_to_null(F.col("last_scraped"))
    return read_bronze(spark, folder, "listings_raw").select(require_valid(parse_date(text), "listings_raw.last_scraped").alias("last_scraped"))


def price_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How much room type, neighbourhood, size, rating and superhost status each move the price."""
    return prices.price_factors(inputs.silver_listings(spark, folder))


def amenity_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Which amenities go with higher prices than usual for the room type."""
    return prices.amenity_prices(STG_LISTINGS.build(read_bronze(spark, folder, "listings_raw"), F.col("amenities")))


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """The prices that each listing had in its scrapes, with the dates they held."""
    return prices.listing_price_history(listing_scrape_rows(read_bronze(spark, folder, "listings_raw")))


def neighbourhood_desirability(spark: SparkSession, folder: str) -> DataFrame:
    """Guest demand, location score and share of taken nights for each neighbourhood."""
    return demand.neighbourhood_desirability(
        inputs.silver_listings(spark, folder), inputs.silver_reviews(spark, folder), inputs.silver_calendar(spark, folder)
    )


def abandoned_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings still shown as active that may be abandoned."""
    return demand.abandoned_listings(
        inputs.silver_listings(spark, folder),
        inputs.silver_reviews(spark, folder),
        inputs.silver_calendar(spark, folder),
        scrape_dates(spark, folder),
    )
