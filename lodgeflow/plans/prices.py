"""What listings charge, and what goes with it: pricing factors, amenities, price history.

All analyses work on the rows that the pricing mart aggregates: silver listings
with a positive price, repeats included unless stated.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lodgeflow.functions.arithmetic import MEASURE
from lodgeflow.operators.relational import filter_positive

FACTOR_LEVELS = ["room_type", "neighbourhood"]
FACTOR_FLAG = "host_is_superhost"
FACTOR_NUMBERS = ["accommodates", "bedrooms", "review_scores_rating"]
FACTOR_SCHEMA = "factor string, level string, listings bigint, effect_pct double"


def price_factors(listings: DataFrame, penalty: float = 1.0) -> DataFrame:
    """How many percent each factor moves the nightly price, the others held equal.

    Penalised least squares on the logarithm of the price: an intercept, one
    coefficient for each room type and each neighbourhood (NULL is a value of its
    own), one for superhosts, and one for each unit of capacity, bedrooms and rating,
    where a missing number takes the mean of the others (0 if there are none). The
    intercept is free; ``penalty`` weighs the other squared coefficients.

    One aggregation gathers the sums of products of every (room type, neighbourhood)
    pair, so what reaches the driver grows with the pairs of levels, not with the
    listings. Without priced listings all four numeric effects are 0.
    """
    numbers = [F.col(c).cast("double") for c in FACTOR_NUMBERS]
    terms = [
        F.lit(1.0),
        F.col(FACTOR_FLAG).cast("double"),
        *[F.coalesce(c, F.lit(0.0)) for c in numbers],
        *[c.isNull().cast("double") for c in numbers],
        F.log(F.col("price").cast("double")),
    ]
    places = list(combinations_with_replacement(range(len(terms)), 2))
    priced = filter_positive(listings, "price").select(*FACTOR_LEVELS, *[t.alias(f"t{i}") for i, t in enumerate(terms)])
    sums = priced.groupBy(*FACTOR_LEVELS).agg(*[F.sum(F.col(f"t{i}") * F.col(f"t{j}")).alias(f"s{i}_{j}") for i, j in places])
    groups = sums.collect()
    products = np.zeros((len(groups), len(terms), len(terms)))
    for g, row in enumerate(groups):
        for (i, j), value in zip(places, row[len(FACTOR_LEVELS) :], strict=True):
            products[g, i, j] = products[g, j, i] = value
    counts, effects = _effects(products, [[row[c] for row in groups] for c in FACTOR_LEVELS], penalty)
    rows = [(*key, int(round(n)), float(100 * np.expm1(b))) for (key, n), b in zip(counts, effects, strict=True)]
    return listings.sparkSession.createDataFrame(rows, FACTOR_SCHEMA)


def _effects(products: np.ndarray, levels: list[list], penalty: float) -> tuple[list, np.ndarray]:
    """Each coefficient's (factor, level) with its listings, and the fitted coefficients.

    Neighbourhoods exclude each other, so their part of the equations is diagonal and
    is eliminated first. The system left to solve has one row for each other factor.
    """
    numeric = len(FACTOR_NUMBERS)
    total = products.sum(axis=0)
    present = total[0, 0] - total[0, 2 + numeric : 2 + 2 * numeric]
    means = np.divide(total[0, 2 : 2 + numeric], present, out=np.zeros(numeric), where=present > 0)
    # Put the means in place of missing numbers: a filled number is its value plus the mean where it is missing.
    fill = np.zeros((3 + numeric, products.shape[1]))
    fill[:2, :2] = np.eye(2)
    fill[-1, -1] = 1
    fill[2:-1, 2 : 2 + numeric] = np.eye(numeric)
    fill[2:-1, 2 + numeric : 2 + 2 * numeric] = np.diag(means)
    filled = fill @ products @ fill.T
    rooms, neighbourhoods = [{v: i for i, v in enumerate(dict.fromkeys(column))} for column in levels]
    room = np.zeros((len(products), len(rooms)))
    room[np.arange(len(products)), [rooms[v] for v in levels[0]]] = 1
    place = np.zeros((len(neighbourhoods), len(products)))
    place[[neighbourhoods[v] for v in levels[1]], np.arange(len(products))] = 1

    n = filled[:, 0, 0]
    shared = filled[:, 0, :-1]
    core = filled.sum(axis=0)[:-1, :-1]
    matrix = np.block([[core, shared.T @ room], [room.T @ shared, np.diag(room.T @ n)]])
    target = np.concatenate([filled.sum(axis=0)[:-1, -1], room.T @ filled[:, 0, -1]])
    penalties = np.full(len(target), penalty)
    penalties[0] = 0 if len(products) else 1
    by_place = place @ np.hstack([shared, room * n[:, None]])
    place_target = place @ filled[:, 0, -1]
    weight = 1 / (place @ n + penalty)
    left = matrix + np.diag(penalties) - by_place.T @ (weight[:, None] * by_place)
    solved = np.linalg.solve(left, target - by_place.T @ (weight * place_target))
    place_effects = weight * (place_target - by_place @ solved)

    keys = [((FACTOR_FLAG, None), total[0, 1]), *[((c, None), k) for c, k in zip(FACTOR_NUMBERS, present, strict=True)]]
    keys += [(("room_type", v), k) for v, k in zip(rooms, room.T @ n, strict=True)]
    keys += [(("neighbourhood", v), k) for v, k in zip(neighbourhoods, place @ n, strict=True)]
    return keys, np.concatenate([solved[1:], place_effects])


def amenity_list(text: Column) -> Column:
    """The distinct strings of a JSON list held as text; none for NULL and empty text.

    Text that is no JSON list fails the query rather than count as no amenities."""
    listed = F.from_json(F.nullif(text, F.lit("")), "array<string>", {"mode": "FAILFAST"})
    return F.array_distinct(F.array_compact(listed))


def exact_middle(price: Column, frequency: Column) -> Column:
    """Interpolated median of counted two-decimal prices, unrounded."""
    return F.percentile(price, F.lit(0.5), frequency).cast(DecimalType(28, 6))


def amenity_prices(listings: DataFrame) -> DataFrame:
    """Median price of the listings offering each amenity, against the median of their room type.

    ``listings`` has the text column ``amenities`` beside silver's ``room_type`` and
    ``price``. Offers are counted by price before the medians are taken, so an amenity
    that nearly every listing has is spread over many tasks, and a median's memory
    grows with the distinct prices only.
    """
    priced = filter_positive(listings, "price")
    offers = priced.select("room_type", "price", F.explode(amenity_list(F.col("amenities"))).alias("amenity"))
    counted = offers.groupBy("room_type", "amenity", "price").agg(F.count(F.lit(1)).alias("n"))
    each = counted.groupBy("room_type", "amenity").agg(F.sum("n").alias("listings"), exact_middle(F.col("price"), F.col("n")).alias("middle"))
    prices = priced.groupBy("room_type", "price").agg(F.count(F.lit(1)).alias("n"))
    usual = prices.groupBy(F.col("room_type").alias("kind")).agg(exact_middle(F.col("price"), F.col("n")).alias("usual"))
    return each.join(usual, F.col("room_type").eqNullSafe(F.col("kind"))).select(
        "room_type",
        "amenity",
        "listings",
        F.round("middle", 2).cast(MEASURE).alias("median_price"),
        F.round("usual", 2).cast(MEASURE).alias("room_type_median_price"),
        _change_pct(F.col("middle"), F.col("usual")).alias("premium_pct"),
    )


def _change_pct(now: Column, before: Column) -> Column:
    return F.lit(100.0) * (now.cast("double") / before.cast("double") - F.lit(1.0))


def listing_price_history(scrapes: DataFrame) -> DataFrame:
    """The prices each listing had and the dates they held, from all its scrapes.

    ``scrapes`` has ``listing_id, last_scraped, price``. A listing's price on a date is
    the highest of that date's rows; dates with the same price in a row form one run,
    which lasts until the next run's first date. Rows without a date or a positive
    price take no part. Repeated rows and the order of loading change nothing: the
    rows are reduced to one a listing and date first, which also bounds what a window
    sees of a listing that was scraped very often.
    """
    known = filter_positive(scrapes, "price").where(F.col("last_scraped").isNotNull())
    daily = known.groupBy("listing_id", "last_scraped").agg(F.max("price").alias("price"))
    in_order = Window.partitionBy("listing_id").orderBy("last_scraped")
    former = F.lag("price").over(in_order)
    runs = daily.withColumn("former", former).where(F.col("former").isNull() | (F.col("former") != F.col("price")))
    return runs.select(
        "listing_id",
        F.col("last_scraped").alias("valid_from"),
        F.lead("last_scraped").over(in_order).alias("valid_to"),
        "price",
        _change_pct(F.col("price"), F.col("former")).alias("change_pct"),
    )
