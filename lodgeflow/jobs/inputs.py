"""Silver inputs built on the fly from a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators.dedup import exact_distinct
from lodgeflow.plans.staging import stg_calendar, stg_listings, stg_reviews
from lodgeflow.sources.raw import read_bronze


def silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    return stg_listings(read_bronze(spark, folder, "listings_raw"))


def silver_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return stg_reviews(read_bronze(spark, folder, "reviews_raw"))


def silver_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return stg_calendar(read_bronze(spark, folder, "calendar_raw"))


def distinct_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Silver listings with exact copies (all 32 columns equal) counted once."""
    return exact_distinct(silver_listings(spark, folder))


def distinct_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return exact_distinct(silver_reviews(spark, folder))


def distinct_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return exact_distinct(silver_calendar(spark, folder))
