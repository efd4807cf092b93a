"""Raw rental exports and their bronze form.

Raw tables are the three exports exactly as a header-aware CSV reader with type
inference off returns them: every column is text. Bronze keeps that text but
settles how a missing field is stored: as NULL (``empty="null"``, the default)
or as the empty string (``empty="keep"``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = ("listings_raw", "reviews_raw", "calendar_raw")

# Header columns of the three raw exports, in file order.
RAW_COLUMNS = {
    "listings_raw": [
        "id", "listing_url", "scrape_id", "last_scraped", "source", "name", "description",
        "neighborhood_overview", "host_id", "host_url", "host_name", "host_since", "host_location",
        "host_about", "host_response_time", "host_response_rate", "host_acceptance_rate",
        "host_is_superhost", "host_verifications", "host_has_profile_pic", "host_identity_verified",
        "neighbourhood", "neighbourhood_cleansed", "neighbourhood_group_cleansed", "latitude",
        "longitude", "property_type", "room_type", "accommodates", "bathrooms_text", "bedrooms",
        "beds", "amenities", "price", "minimum_nights", "maximum_nights", "has_availability",
        "number_of_reviews", "number_of_reviews_ltm", "first_review", "last_review",
        "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
        "review_scores_checkin", "review_scores_communication", "review_scores_location",
        "review_scores_value", "license", "instant_bookable", "reviews_per_month",
    ],
    "reviews_raw": ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"],
    "calendar_raw": [
        "listing_id", "date", "available", "price", "adjusted_price", "minimum_nights", "maximum_nights",
    ],
}
LOG_TABLE = "topic_messages"

EMPTY_AS_NULL = "null"
EMPTY_KEPT = "keep"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def to_bronze(raw: DataFrame, empty: str = EMPTY_AS_NULL) -> DataFrame:
    """Bronze text from raw text: missing fields become NULL, or ``''`` when kept.

    Only the representation of missing fields changes; text is never trimmed or
    otherwise altered.
    """
    if empty == EMPTY_AS_NULL:
        cols = [F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns]
    elif empty == EMPTY_KEPT:
        cols = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in raw.columns]
    else:
        raise ValueError(f"empty must be {EMPTY_AS_NULL!r} or {EMPTY_KEPT!r}, got {empty!r}")
    return raw.select(*cols)


def read_bronze(spark: SparkSession, folder: str, name: str, empty: str = EMPTY_AS_NULL) -> DataFrame:
    """A raw table from ``folder`` in its bronze form."""
    return to_bronze(read_table(spark, folder, name), empty)
