"""Guest demand and activity of neighbourhoods and listings, from all three silver tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.plans.marts import SCORE_SCALE
from lodgeflow.functions.arithmetic import unscaled

# Days without a review after which a listing without open nights may be abandoned.
SILENT_DAYS = 365


def nights(calendar: DataFrame, *measures: Column) -> DataFrame:
    """One row for each listing and day of the calendar, however often it is recorded.

    A night is ``taken`` if none of its rows shows it as available."""
    free = F.coalesce(F.max("available"), F.lit(False))
    return calendar.groupBy("listing_id", "calendar_date").agg((~free).alias("taken"), *measures)


def neighbourhood_desirability(listings: DataFrame, reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Listings, reviews, location score and share of taken nights for each neighbourhood.

    A listing recorded in two neighbourhoods belongs to both; NULL is a neighbourhood of
    its own. The three tables have different grains, so each is reduced to rows a
    neighbourhood can add up (its listings, its distinct reviews, its listings' nights)
    and the four kinds meet in one aggregation, without multiplying each other.
    """
    scores = unscaled(F.col("review_scores_location"), SCORE_SCALE)
    places = listings.groupBy("listing_id", "neighbourhood").agg(
        F.sum(scores).alias("score"), F.count("review_scores_location").alias("scored")
    )
    homes = places.select("listing_id", "neighbourhood")
    reviewed = reviews.select("listing_id", "review_id").distinct().join(homes, "listing_id")
    per_listing = nights(calendar).groupBy("listing_id").agg(F.count(F.lit(1)).alias("nights"), F.count_if("taken").alias("taken"))
    kinds = [
        places.select("neighbourhood", F.lit(1).alias("listings"), "score", "scored"),
        reviewed.select("neighbourhood", "review_id").distinct().select("neighbourhood", F.lit(1).alias("reviews")),
        per_listing.join(homes, "listing_id").select("neighbourhood", "nights", "taken"),
    ]
    both = kinds[0].unionByName(kinds[1], allowMissingColumns=True).unionByName(kinds[2], allowMissingColumns=True)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["listings", "reviews", "scored", "nights", "taken"]]
    found = both.groupBy("neighbourhood").agg(*sums, F.sum("score").alias("score"))
    return found.select(
        "neighbourhood",
        "listings",
        "reviews",
        (F.col("reviews") / F.col("listings")).alias("reviews_per_listing"),
        F.try_divide(F.col("score").cast("double"), F.col("scored") * F.lit(10.0**SCORE_SCALE)).alias("avg_location_score"),
        "nights",
        share_pct(F.col("taken"), F.col("nights")).alias("taken_pct"),
    )


def share_pct(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` in percent, unrounded; NULL if there is no whole."""
    return F.try_divide(F.lit(100.0) * part, whole)


def abandoned_listings(listings: DataFrame, reviews: DataFrame, calendar: DataFrame, scraped: DataFrame) -> DataFrame:
    """Which listings may be abandoned: no open nights, and no review for a year.

    ``scraped`` holds the scrape dates; the latest of them is the snapshot date that
    silence is measured from. Reviews and days are reduced to one row a listing before
    they are joined. Without any scrape date only listings never reviewed can count.
    """
    last = reviews.groupBy("listing_id").agg(F.max("review_date").alias("last_review_date"))
    free = calendar.where("available").select("listing_id", "calendar_date").distinct()
    free = free.groupBy("listing_id").agg(F.count(F.lit(1)).alias("open_nights"))
    snapshot = scraped.agg(F.max("last_scraped")).scalar()
    silent = F.col("last_review_date").isNull() | F.coalesce(F.date_diff(snapshot, "last_review_date") > SILENT_DAYS, F.lit(False))
    found = listings.select("listing_id").distinct().join(last, "listing_id", "left").join(free, "listing_id", "left")
    return found.select(
        "listing_id",
        "last_review_date",
        F.coalesce("open_nights", F.lit(0)).cast("long").alias("open_nights"),
        (F.col("open_nights").isNull() & silent).alias("maybe_abandoned"),
    )
