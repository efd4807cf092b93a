"""The medallion refresh: bronze to silver to gold inside one all-or-nothing
lakehouse refresh.

Each layer is written once and the next layer reads the written version, so
silver listings, which all three marts use, are computed a single time and
every stage starts from a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import marts
from lodgeflow.plans.staging import stg_calendar, stg_listings, stg_reviews
from lodgeflow.sources.lakehouse import Refresh

REPORT_SCHEMA = "layer string, table_name string, row_count bigint"
SILVER_OF_BRONZE = {
    "listings_raw": ("stg_listings", stg_listings),
    "reviews_raw": ("stg_reviews", stg_reviews),
    "calendar_raw": ("stg_calendar", stg_calendar),
}

MARTS = ("neighbourhood_pricing", "host_performance", "monthly_availability")


def stage_bronze(job: Refresh, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the bronze tables (concurrently); returns them as written."""
    return job.stage_all("bronze", bronze)


def stage_silver(job: Refresh, bronze: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Conform and write the three silver tables; returns them as written."""
    frames = {
        silver_name: build(bronze[bronze_name]) for bronze_name, (silver_name, build) in SILVER_OF_BRONZE.items()
    }
    return job.stage_all("silver", frames)


def stage_gold(job: Refresh, silver: dict[str, DataFrame]) -> None:
    """Build and write the three marts from silver."""
    listings, reviews, calendar = silver["stg_listings"], silver["stg_reviews"], silver["stg_calendar"]
    job.stage_all(
        "gold",
        {
            "neighbourhood_pricing": marts.neighbourhood_pricing(listings),
            "host_performance": marts.host_performance(listings, reviews),
            "monthly_availability": marts.monthly_availability(calendar, listings),
        },
    )


def report(spark: SparkSession, job: Refresh, with_layer: bool = True) -> DataFrame:
    """Rows written per table in this refresh (a handful of rows)."""
    rows = job.counts()
    if with_layer:
        return spark.createDataFrame(rows, REPORT_SCHEMA)
    return spark.createDataFrame([(n, c) for _, n, c in rows], "table_name string, row_count bigint")
