"""Gold marts built from the silver tables.

The marts reproduce the published definitions, including two behaviours that
look accidental but are part of the product's established numbers:

* host performance aggregates listing columns *after* a one-to-many join with
  reviews, so a listing's counter, rating and price weigh as many times as it
  has review rows (``weighting="review_rows"``, the default). ``"listing"``
  counts each listing row once.
* monthly availability counts days of unknown availability in the denominator.

Plans are shaped for large inputs: facts are aggregated to one row per listing
(or listing and month) before they meet the listing dimension, so the joins see
a few rows per listing instead of one per review or calendar day, and exact
means are carried as integer sums and rounded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lodgeflow.functions.arithmetic import MEASURE, percent_half_up, ratio_half_up, unscaled
from lodgeflow.functions.parsing import month_start
from lodgeflow.operators.relational import (
    ascending_nulls_last,
    descending_nulls_first,
    filter_equals,
    filter_positive,
    top_k,
)

PRICING_KEYS = ["neighbourhood", "neighbourhood_group", "room_type"]
HOST_KEYS = ["host_id", "host_name", "host_is_superhost", "host_response_rate"]
AVAILABILITY_KEYS = ["neighbourhood", "neighbourhood_group", "month"]

PRICING_COLUMNS = PRICING_KEYS + [
    "listing_count",
    "avg_price",
    "median_price",
    "avg_rating",
    "avg_reviews_per_month",
]
HOST_COLUMNS = HOST_KEYS + [
    "total_listings",
    "total_reviews",
    "avg_rating",
    "avg_listing_price",
    "review_count_verified",
]
AVAILABILITY_COLUMNS = AVAILABILITY_KEYS + [
    "total_days",
    "available_days",
    "availability_pct",
    "avg_daily_price",
]

# Scales of the silver decimal columns the marts average.
MONEY_SCALE = 2
SCORE_SCALE = 4

ENTIRE_HOME = "Entire home/apt"


def pricing_order() -> list[Column]:
    """Published order of the pricing mart: district, neighbourhood, room type; NULL last."""
    return ascending_nulls_last(["neighbourhood_group", "neighbourhood", "room_type"])


def host_order() -> list[Column]:
    """Hosts by total reviews, largest first with NULL first; keys break ties."""
    return [descending_nulls_first("total_reviews")] + ascending_nulls_last(HOST_KEYS)


def availability_order() -> list[Column]:
    """Month, then district, then neighbourhood; NULL last."""
    return ascending_nulls_last(["month", "neighbourhood_group", "neighbourhood"])


def exact_median(c: Column) -> Column:
    """Interpolated median of a two-decimal column, rounded half away from zero.

    ``percentile`` interpolates in double precision; the exact midpoint of two
    cent values has at most three decimals, so widening to six decimals first
    recovers it before the final rounding.
    """
    return F.round(F.percentile(c, F.lit(0.5)).cast(DecimalType(28, 6)), 2).cast(MEASURE)


def median_by_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact interpolated median of ``value`` per group, with spill-safe memory.

    Rows are first counted per (group, value), which spreads even a group that
    holds a large share of all rows over many tasks. A window over each group's
    distinct values, in value order, gives cumulative counts; the one or two
    values covering the middle ranks are averaged in decimal arithmetic and
    rounded half away from zero. Window buffers spill to disk, so memory does
    not grow with the number of distinct values. Columns: ``keys, median``.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    group = Window.partitionBy(*keys)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *keys, value, "_c", F.sum("_c").over(running).alias("_cum"), F.sum("_c").over(group).alias("_n")
    )
    low = F.floor((F.col("_n") + 1) / 2)
    high = F.ceil((F.col("_n") + 1) / 2)
    middle = ranked.where((F.col("_cum") - F.col("_c") < high) & (F.col("_cum") >= low))
    pair = middle.groupBy(*keys).agg(F.min(value).alias("_a"), F.max(value).alias("_b"))
    midpoint = ((F.col("_a") + F.col("_b")) / F.lit(2)).cast(DecimalType(28, 6))
    return pair.select(*keys, F.round(midpoint, 2).cast(MEASURE).alias("median"))


def neighbourhood_pricing(listings: DataFrame, median: str = "percentile") -> DataFrame:
    """Listing count, mean and median price, mean rating and review rate for each
    neighbourhood, district and room type, over listings with a positive price.

    One aggregation; every measure is partially aggregated before the shuffle.
    The default exact median keeps a value-to-count map per group, so its
    memory grows with the number of distinct prices in a group, not with its
    rows. ``median="counts"`` computes the same exact median with
    :func:`median_by_counts`, whose memory stays bounded for groups with very
    many distinct prices, at the cost of a second shuffle and a join on the
    group keys.
    """
    priced = filter_positive(listings, "price")
    measures = [
        F.count(F.lit(1)).alias("listing_count"),
        F.sum(unscaled(F.col("price"), MONEY_SCALE)).alias("_price_units"),
        F.sum(unscaled(F.col("review_scores_rating"), SCORE_SCALE)).alias("_rating_units"),
        F.count("review_scores_rating").alias("_rating_n"),
        F.sum(unscaled(F.col("reviews_per_month"), SCORE_SCALE)).alias("_rpm_units"),
        F.count("reviews_per_month").alias("_rpm_n"),
    ]
    if median == "percentile":
        agg = priced.groupBy(*PRICING_KEYS).agg(*measures, exact_median(F.col("price")).alias("median_price"))
    elif median == "counts":
        base = priced.groupBy(*PRICING_KEYS).agg(*measures).alias("m")
        med = median_by_counts(priced, PRICING_KEYS, "price").alias("q")
        on = [F.col(f"m.{k}").eqNullSafe(F.col(f"q.{k}")) for k in PRICING_KEYS]
        agg = base.join(med, on[0] & on[1] & on[2], "left").select("m.*", F.col("q.median").alias("median_price"))
    else:
        raise ValueError(f"unknown median method {median!r}")
    return agg.select(
        *PRICING_KEYS,
        "listing_count",
        ratio_half_up(F.col("_price_units"), F.col("listing_count")).alias("avg_price"),
        "median_price",
        ratio_half_up(F.col("_rating_units"), F.col("_rating_n"), shift=SCORE_SCALE - 2).alias("avg_rating"),
        ratio_half_up(F.col("_rpm_units"), F.col("_rpm_n"), shift=SCORE_SCALE - 2).alias("avg_reviews_per_month"),
    )


def neighbourhood_pricing_approx(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The pricing mart's counts and mean price with an approximate median.

    ``percentile_approx`` keeps a fixed-size quantile summary per group, so memory
    stays bounded however many distinct prices a group holds; its rank error is
    at most ``listing_count / accuracy``.
    """
    priced = filter_positive(listings, "price")
    agg = priced.groupBy(*PRICING_KEYS).agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.sum(unscaled(F.col("price"), MONEY_SCALE)).alias("_price_units"),
        F.percentile_approx(F.col("price"), F.lit(0.5), F.lit(accuracy)).alias("_median"),
    )
    return agg.select(
        *PRICING_KEYS,
        "listing_count",
        ratio_half_up(F.col("_price_units"), F.col("listing_count")).alias("avg_price"),
        F.col("_median").cast(MEASURE).alias("approx_median_price"),
    )


def top_neighbourhoods(pricing: DataFrame, room_type: str = ENTIRE_HOME, k: int = 10) -> DataFrame:
    """The ``k`` neighbourhoods with the highest median price for one room type.

    Ties go to the smaller neighbourhood, then the smaller district (NULL last).
    Planned as a bounded top-k (``TakeOrderedAndProject``): each task keeps only
    its best ``k`` rows.
    """
    order = [F.col("median_price").desc_nulls_last()] + ascending_nulls_last(["neighbourhood", "neighbourhood_group"])
    best = top_k(filter_equals(pricing, "room_type", room_type), order, k)
    return best.select("neighbourhood", "median_price", "avg_rating", "listing_count")


def host_listing_groups(listings: DataFrame) -> DataFrame:
    """Distinct (listing, host group) pairs: which host groups each listing id feeds."""
    return listings.select("listing_id", *HOST_KEYS).distinct()


def host_performance(listings: DataFrame, reviews: DataFrame, weighting: str = "review_rows") -> DataFrame:
    """Per host group: distinct listings, review-counter total, mean rating, mean
    price and distinct reviews.

    With ``weighting="review_rows"`` each listing row weighs ``max(1, its review
    rows)``, exactly as aggregating after a listing-to-review left join would;
    the weights come from a per-listing review count instead of materialising
    the fan-out. ``weighting="listing"`` weighs every listing row once.

    Three kinds of rows meet in one final aggregation by host group: weighted
    listing rows (sums), distinct (group, listing) pairs (listing count) and
    distinct (group, review) pairs (verified reviews). Each kind is already
    reduced before that shuffle, and no join between aggregates is needed.
    """
    if weighting == "review_rows":
        review_rows = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_review_rows"))
        weighted = listings.join(review_rows, "listing_id", "left").withColumn(
            "_w", F.coalesce(F.col("_review_rows"), F.lit(1).cast("long"))
        )
    elif weighting == "listing":
        weighted = listings.withColumn("_w", F.lit(1).cast("long"))
    else:
        raise ValueError(f"unknown weighting {weighting!r}")

    w = F.col("_w")
    rating, price = F.col("review_scores_rating"), F.col("price")
    units = DecimalType(38, 0)
    nothing_long, nothing_units = F.lit(None).cast("long"), F.lit(None).cast(units)
    measures = ["_listing", "_reviews", "_rating_units", "_rating_w", "_price_units", "_price_w", "_verified"]

    listing_rows = weighted.select(
        *HOST_KEYS,
        F.lit(0).cast("long").alias("_listing"),
        (F.col("number_of_reviews").cast("long") * w).alias("_reviews"),
        (unscaled(rating, SCORE_SCALE) * w).cast(units).alias("_rating_units"),
        F.when(rating.isNotNull(), w).alias("_rating_w"),
        (unscaled(price, MONEY_SCALE) * w).cast(units).alias("_price_units"),
        F.when(price.isNotNull(), w).alias("_price_w"),
        F.lit(0).cast("long").alias("_verified"),
    )
    groups = host_listing_groups(listings)
    listing_marks = groups.select(
        *HOST_KEYS, F.lit(1).cast("long").alias("_listing"), nothing_long.alias("_reviews"),
        nothing_units.alias("_rating_units"), nothing_long.alias("_rating_w"), nothing_units.alias("_price_units"),
        nothing_long.alias("_price_w"), F.lit(0).cast("long").alias("_verified"),
    )
    pairs = reviews.where(F.col("review_id").isNotNull()).select("listing_id", "review_id")
    review_marks = (
        pairs.join(groups, "listing_id").select(*HOST_KEYS, "review_id").distinct().select(
            *HOST_KEYS, F.lit(0).cast("long").alias("_listing"), nothing_long.alias("_reviews"),
            nothing_units.alias("_rating_units"), nothing_long.alias("_rating_w"), nothing_units.alias("_price_units"),
            nothing_long.alias("_price_w"), F.lit(1).cast("long").alias("_verified"),
        )
    )
    combined = listing_rows.unionByName(listing_marks).unionByName(review_marks)
    agg = combined.groupBy(*HOST_KEYS).agg(*[F.sum(m).alias(m) for m in measures])
    return agg.select(
        *HOST_KEYS,
        F.col("_listing").alias("total_listings"),
        F.col("_reviews").alias("total_reviews"),
        ratio_half_up(F.col("_rating_units"), F.col("_rating_w"), shift=SCORE_SCALE - 2).alias("avg_rating"),
        ratio_half_up(F.col("_price_units"), F.col("_price_w")).alias("avg_listing_price"),
        F.col("_verified").alias("review_count_verified"),
    )


def host_review_counts_approx(listings: DataFrame, reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Host groups with distinct listings and an approximate distinct-review count.

    Distinct (group, listing) pairs and the (group, review) pairs of joined
    reviews meet in one aggregation by host group: listing pairs are counted,
    review ids feed a fixed-size HyperLogLog++ sketch (relative standard error
    ``rsd``) that merges across tasks without ever gathering a group's ids.
    A group without reviews gets an empty sketch, which counts 0.
    """
    groups = host_listing_groups(listings)
    listing_marks = groups.select(*HOST_KEYS, F.lit(1).cast("long").alias("_listing"), F.lit(None).cast("long").alias("review_id"))
    pairs = reviews.where(F.col("review_id").isNotNull()).select("listing_id", "review_id")
    review_marks = pairs.join(groups, "listing_id").select(*HOST_KEYS, F.lit(0).cast("long").alias("_listing"), "review_id")
    agg = listing_marks.unionByName(review_marks).groupBy(*HOST_KEYS).agg(
        F.sum("_listing").alias("total_listings"),
        F.approx_count_distinct("review_id", rsd).alias("approx_review_count"),
    )
    return agg.select(*HOST_KEYS, "total_listings", "approx_review_count")


def monthly_availability(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Listing-days, available days, availability percentage and mean calendar
    price per neighbourhood, district and month, over calendar days inner-joined
    to listing rows.

    Calendar days are first summed per (listing, month); because every measure
    is a sum or count, joining those partial sums to the listing rows and summing
    again gives the same result as joining the days themselves, with a join input
    about thirty times smaller.
    """
    per_listing_month = calendar.groupBy("listing_id", month_start(F.col("calendar_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("_days"),
        F.count_if(F.col("available")).alias("_available"),
        F.sum(unscaled(F.col("price"), MONEY_SCALE)).alias("_price_units"),
        F.count("price").alias("_price_n"),
    )
    places = listings.select("listing_id", "neighbourhood", "neighbourhood_group")
    joined = per_listing_month.join(places, "listing_id")
    agg = joined.groupBy(*AVAILABILITY_KEYS).agg(
        F.sum("_days").alias("total_days"),
        F.sum("_available").alias("available_days"),
        F.sum("_price_units").alias("_price_units"),
        F.sum("_price_n").alias("_price_n"),
    )
    return agg.select(
        *AVAILABILITY_KEYS,
        "total_days",
        "available_days",
        percent_half_up(F.col("available_days"), F.col("total_days")).alias("availability_pct"),
        ratio_half_up(F.col("_price_units"), F.col("_price_n")).alias("avg_daily_price"),
    )
