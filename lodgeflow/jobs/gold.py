"""Gold jobs: build a mart from raw tables, replace its gold table, return it in
its published order; plus read-only variants (listing weighting, approximate
measures, deduplicated silver) and the documented top-neighbourhoods question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.jobs import inputs
from lodgeflow.plans import insights, marts
from lodgeflow.sources.lakehouse import Lakehouse


def neighbourhood_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``gold.neighbourhood_pricing`` and return it in published order."""
    mart = marts.neighbourhood_pricing(inputs.silver_listings(spark, folder))
    return Lakehouse(spark).replace("gold", "neighbourhood_pricing", mart).orderBy(*marts.pricing_order())


def host_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``gold.host_performance`` (review-row weighting) and return it."""
    mart = marts.host_performance(inputs.silver_listings(spark, folder), inputs.silver_reviews(spark, folder))
    return Lakehouse(spark).replace("gold", "host_performance", mart).orderBy(*marts.host_order())


def monthly_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Replace ``gold.monthly_availability`` and return it in published order."""
    mart = marts.monthly_availability(inputs.silver_calendar(spark, folder), inputs.silver_listings(spark, folder))
    return Lakehouse(spark).replace("gold", "monthly_availability", mart).orderBy(*marts.availability_order())


def top_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """The ten neighbourhoods with the highest median price for entire homes."""
    return marts.top_neighbourhoods(marts.neighbourhood_pricing(inputs.silver_listings(spark, folder)))


def host_performance_listing_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Host performance with every listing row weighted once."""
    mart = marts.host_performance(
        inputs.silver_listings(spark, folder), inputs.silver_reviews(spark, folder), weighting="listing"
    )
    return mart.orderBy(*marts.host_order())


def neighbourhood_pricing_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Pricing mart with a bounded-memory approximate median."""
    return marts.neighbourhood_pricing_approx(inputs.silver_listings(spark, folder)).orderBy(*marts.pricing_order())


def host_review_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Host groups with an approximate distinct-review count."""
    return marts.host_review_counts_approx(inputs.silver_listings(spark, folder), inputs.silver_reviews(spark, folder))


def neighbourhood_pricing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Pricing mart over silver listings with exact copies counted once."""
    return marts.neighbourhood_pricing(inputs.distinct_listings(spark, folder)).orderBy(*marts.pricing_order())


def host_performance_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Host performance over silver listings and reviews with exact copies counted once."""
    mart = marts.host_performance(inputs.distinct_listings(spark, folder), inputs.distinct_reviews(spark, folder))
    return mart.orderBy(*marts.host_order())


def monthly_availability_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly availability over silver calendar and listings with exact copies counted once."""
    mart = marts.monthly_availability(inputs.distinct_calendar(spark, folder), inputs.distinct_listings(spark, folder))
    return mart.orderBy(*marts.availability_order())


def review_activity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Review rows and reviewed listings per neighbourhood, district and month."""
    activity = insights.review_activity_by_month(inputs.silver_reviews(spark, folder), inputs.silver_listings(spark, folder))
    return activity.orderBy(*[F.col(c).asc_nulls_last() for c in ["month", "neighbourhood_group", "neighbourhood"]])


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest hosts by listings and their share of the market."""
    return insights.host_concentration(inputs.silver_listings(spark, folder), inputs.silver_reviews(spark, folder)).orderBy("rank")


def neighbourhood_price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Listings per neighbourhood, district and price band, with band shares."""
    bands = insights.neighbourhood_price_bands(inputs.silver_listings(spark, folder))
    return bands.orderBy(*[F.col(c).asc_nulls_last() for c in ["neighbourhood_group", "neighbourhood"]], F.col("min_price"))
