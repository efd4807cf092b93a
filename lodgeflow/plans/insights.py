"""Analyses beyond the published marts, on the same silver tables.

* review activity: how much guests review each neighbourhood, month by month
  (the demand-side companion of monthly availability);
* host concentration: how much of the market the largest hosts hold;
* price bands: how listing prices spread within each neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.arithmetic import percent_half_up
from lodgeflow.functions.parsing import month_start

ACTIVITY_KEYS = ["neighbourhood", "neighbourhood_group", "month"]


def review_activity_by_month(reviews: DataFrame, listings: DataFrame) -> DataFrame:
    """Review rows and reviewed listings per neighbourhood, district and review month.

    A review counts in every place its listing id is recorded under (a listing
    with two districts counts in both); reviews of unknown listings drop out.
    Reviews are first counted per (listing, month), so the join with the
    listing places sees one row per listing and month, however many reviews a
    popular listing collects.
    """
    per_listing = reviews.groupBy("listing_id", month_start(F.col("review_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("_reviews")
    )
    places = listings.select("listing_id", "neighbourhood", "neighbourhood_group").distinct()
    joined = per_listing.join(places, "listing_id")
    return joined.groupBy(*ACTIVITY_KEYS).agg(
        F.sum("_reviews").alias("reviews"),
        F.count(F.lit(1)).alias("reviewed_listings"),
    )


def host_concentration(listings: DataFrame, reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hosts with the most distinct listings, with their share of the
    market and the running share of the hosts ranked so far.

    Per host: distinct listing ids and the review rows of those listings.
    Shares are percentages of the totals over all hosts (a listing recorded
    under two host ids counts for both). The ranking (most listings, then most
    review rows, then smallest host id) is a bounded top-k; the two market
    totals come back to the driver as two numbers, and the running share is a
    window over the ``k`` ranked rows only.
    """
    host_listing = listings.where(F.col("host_id").isNotNull()).select("host_id", "listing_id").distinct()
    review_rows = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_rows"))
    per_host = (
        host_listing.join(review_rows, "listing_id", "left")
        .groupBy("host_id")
        .agg(F.count(F.lit(1)).alias("listings"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("review_rows"))
    )
    totals = per_host.agg(F.sum("listings").alias("l"), F.sum("review_rows").alias("r")).first()
    all_listings, all_reviews = int(totals["l"] or 0), int(totals["r"] or 0)
    order = [F.col("listings").desc(), F.col("review_rows").desc(), F.col("host_id").asc()]
    top = per_host.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    running = F.sum("listings").over(Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "host_id",
        "listings",
        "review_rows",
        percent_half_up(F.col("listings"), F.lit(all_listings)).alias("listing_share_pct"),
        percent_half_up(F.col("review_rows"), F.lit(all_reviews)).alias("review_share_pct"),
        percent_half_up(running, F.lit(all_listings)).alias("cumulative_listing_share_pct"),
    )


# Lower edges of the nightly-price bands, in dollars; the last band is open.
PRICE_BAND_EDGES = [0, 50, 100, 200, 500, 1000]


def price_band(price: Column, edges: list[int] = PRICE_BAND_EDGES) -> Column:
    """Label of the band holding a positive price, such as ``100-200`` or ``1000+``."""
    label = F.lit(f"{edges[-1]}+")
    for low, high in reversed(list(zip(edges, edges[1:]))):
        label = F.when(price < F.lit(high), F.lit(f"{low}-{high}")).otherwise(label)
    return label


def neighbourhood_price_bands(listings: DataFrame) -> DataFrame:
    """Listing rows per neighbourhood, district and price band, over positive
    prices, with each band's share of the neighbourhood's priced listings.

    One aggregation by (place, band) and a window over each place's few band
    rows for the share; no place's listings are gathered in one task.
    """
    priced = listings.where(F.col("price") > 0)
    keys = ["neighbourhood", "neighbourhood_group"]
    counts = priced.groupBy(*keys, price_band(F.col("price")).alias("price_band")).agg(
        F.count(F.lit(1)).alias("listings"), F.min("price").alias("min_price"), F.max("price").alias("max_price")
    )
    total = F.sum("listings").over(Window.partitionBy(*keys))
    return counts.select(
        *keys, "price_band", "listings", "min_price", "max_price",
        percent_half_up(F.col("listings"), total).alias("share_pct"),
    )
