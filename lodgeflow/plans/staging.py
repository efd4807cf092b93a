"""Silver tables: typed, renamed and filtered copies of the bronze text tables.

Each silver table is declared as a list of :class:`Conversion` rules, one per
output column. The same rules drive the silver build (which fails on a value it
cannot convert) and :func:`conversion_violations`, which reports such values
ahead of the build.

The builders accept bronze in either empty-field mode. Where bronze stores
missing fields as NULL (the default), blank handling is a no-op. Where it keeps
them as ``''``, optional conversions treat ``''`` as missing while strict ones
(identifiers, coordinates, capacity, nights, review counters) fail on it, and
flags read ``''`` as false.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

from lodgeflow.functions.parsing import (
    Parsed,
    blank_to_null,
    flag_nullable,
    flag_or_false,
    non_blank,
    parse_date,
    parse_decimal,
    parse_integer,
    require_valid,
    sentinel_to_null,
    strip_money,
    strip_percent,
)

MONEY = DecimalType(18, 2)
SCORE = DecimalType(9, 4)
COORDINATE = DecimalType(21, 18)


@dataclass(frozen=True)
class Conversion:
    """How one bronze text column becomes one silver column.

    ``kind`` is ``text`` (copied), ``flag`` (boolean, no failure possible) or
    ``parse`` (converted to ``data_type`` after ``prepare``; unparsable text fails).
    A ``strict`` column has no value for a blank, so ``''`` fails as well.
    """

    source: str
    target: str
    kind: str
    data_type: DataType | None = None
    prepare: Callable[[Column], Column] = lambda c: c
    strict: bool = False

    def parsed(self, c: Column) -> Parsed:
        text = self.prepare(c)
        if isinstance(self.data_type, (LongType, IntegerType)):
            return parse_integer(text, self.data_type)
        if isinstance(self.data_type, DecimalType):
            return parse_decimal(text, self.data_type)
        if isinstance(self.data_type, DateType):
            return parse_date(text)
        raise TypeError(f"no parser for {self.data_type}")

    def column(self, table: str) -> Column:
        """The silver column; a ``parse`` column fails the task on bad text."""
        c = F.col(self.source)
        if self.kind == "parse":
            out = require_valid(self.parsed(c), f"{table}.{self.source}")
        else:
            out = self.prepare(c)
        return out.alias(self.target)


def _text(source: str, target: str | None = None, prepare=lambda c: c) -> Conversion:
    return Conversion(source, target or source, "text", prepare=prepare)


def _flag(source: str, rule: Callable[[Column], Column]) -> Conversion:
    return Conversion(source, source, "flag", prepare=rule)


def _strict(source: str, data_type: DataType, target: str | None = None) -> Conversion:
    return Conversion(source, target or source, "parse", data_type, strict=True)


def _optional(source: str, data_type: DataType, target: str | None = None, prepare=blank_to_null) -> Conversion:
    return Conversion(source, target or source, "parse", data_type, prepare)


SCORE_COLUMNS = [
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
]

LISTING_RULES: list[Conversion] = [
    _strict("id", LongType(), "listing_id"),
    _strict("host_id", LongType()),
    _text("host_name"),
    _optional("host_since", DateType()),
    _text("host_response_time", prepare=sentinel_to_null),
    _optional("host_response_rate", SCORE, prepare=strip_percent),
    _optional("host_acceptance_rate", SCORE, prepare=strip_percent),
    _flag("host_is_superhost", flag_or_false),
    _text("neighbourhood_cleansed", "neighbourhood"),
    _text("neighbourhood_group_cleansed", "neighbourhood_group"),
    _strict("latitude", COORDINATE),
    _strict("longitude", COORDINATE),
    _text("property_type"),
    _text("room_type"),
    _strict("accommodates", IntegerType()),
    _optional("bedrooms", IntegerType()),
    _optional("beds", IntegerType()),
    _optional("price", MONEY, prepare=strip_money),
    _strict("minimum_nights", IntegerType()),
    _strict("maximum_nights", IntegerType()),
    _strict("number_of_reviews", IntegerType()),
    _optional("first_review", DateType()),
    _optional("last_review", DateType()),
    *[_optional(name, SCORE) for name in SCORE_COLUMNS],
    _flag("instant_bookable", flag_or_false),
    _optional("reviews_per_month", SCORE),
]

REVIEW_RULES: list[Conversion] = [
    _strict("listing_id", LongType()),
    _strict("id", LongType(), "review_id"),
    _optional("date", DateType(), "review_date"),
    _strict("reviewer_id", LongType()),
    _text("reviewer_name"),
]

CALENDAR_RULES: list[Conversion] = [
    _strict("listing_id", LongType()),
    _optional("date", DateType(), "calendar_date"),
    _flag("available", flag_nullable),
    _optional("price", MONEY, prepare=strip_money),
    _optional("adjusted_price", MONEY, prepare=strip_money),
    _optional("minimum_nights", IntegerType()),
    _optional("maximum_nights", IntegerType()),
]


def listings_keep(bronze: DataFrame) -> Column:
    """Silver listings keep rows with a non-blank id."""
    return non_blank(F.col("id"))


def reviews_keep(bronze: DataFrame) -> Column:
    """Silver reviews need both ids present (an empty id reaches conversion and
    fails) and a non-blank date."""
    return F.col("listing_id").isNotNull() & F.col("id").isNotNull() & non_blank(F.col("date"))


def calendar_keep(bronze: DataFrame) -> Column:
    """Silver calendar days need a listing id present and a non-blank date."""
    return F.col("listing_id").isNotNull() & non_blank(F.col("date"))


@dataclass(frozen=True)
class SilverSpec:
    """A silver table: its bronze source, row filter and column rules."""

    name: str
    bronze: str
    keep: Callable[[DataFrame], Column]
    rules: list[Conversion]

    @property
    def columns(self) -> list[str]:
        return [r.target for r in self.rules]

    @property
    def renames(self) -> dict[str, str]:
        """Bronze column to silver column, for the kept columns."""
        return {r.source: r.target for r in self.rules}

    def build(self, bronze: DataFrame, *beside: Column) -> DataFrame:
        """Filter to the kept rows, then convert and rename every kept column.

        ``beside`` names further columns of bronze that an analysis needs next to silver's."""
        return bronze.where(self.keep(bronze)).select(*[r.column(self.name) for r in self.rules], *beside)


STG_LISTINGS = SilverSpec("stg_listings", "listings_raw", listings_keep, LISTING_RULES)
STG_REVIEWS = SilverSpec("stg_reviews", "reviews_raw", reviews_keep, REVIEW_RULES)
STG_CALENDAR = SilverSpec("stg_calendar", "calendar_raw", calendar_keep, CALENDAR_RULES)
SILVER_SPECS = [STG_LISTINGS, STG_REVIEWS, STG_CALENDAR]


def stg_listings(listings_bronze: DataFrame) -> DataFrame:
    """Silver listings: rows with an id, 32 typed and renamed columns."""
    return STG_LISTINGS.build(listings_bronze)


def stg_reviews(reviews_bronze: DataFrame) -> DataFrame:
    """Silver reviews: both ids and a date present; comment text dropped."""
    return STG_REVIEWS.build(reviews_bronze)


def stg_calendar(calendar_bronze: DataFrame) -> DataFrame:
    """Silver calendar: listing id and date present; availability may be unknown."""
    return STG_CALENDAR.build(calendar_bronze)


def strict_blanks(spec: SilverSpec, bronze: DataFrame) -> int:
    """Cells of the kept rows that are ``''`` in a column whose conversion has no value for a blank."""
    strict = [F.col(r.source) for r in spec.rules if r.kind == "parse" and r.strict]
    blanks = reduce(lambda a, b: a + b, [c.eqNullSafe(F.lit("")).cast("long") for c in strict])
    return bronze.where(spec.keep(bronze)).agg(F.coalesce(F.sum(blanks), F.lit(0))).first()[0]


def conversion_violations(spec: SilverSpec, bronze: DataFrame) -> DataFrame:
    """Every non-blank bronze value the silver rules cannot convert, with counts.

    One pass over the kept rows. Rows whose values all convert, which is nearly
    all of them, are dropped by a single predicate; only the remaining rows
    build the array of their invalid ``(column, value)`` pairs, which is
    exploded and counted. Partial aggregation happens before the shuffle, so a
    repeated bad value costs one row per task.
    Columns: ``table_name, column_name, value, rows``.
    """
    invalid = []
    for rule in spec.rules:
        if rule.kind != "parse":
            continue
        parsed = rule.parsed(F.col(rule.source))
        invalid.append((rule.source, ~parsed.valid))
    any_invalid = reduce(lambda a, b: a | b, [cond for _, cond in invalid])
    checks = [
        F.when(cond, F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"))) for name, cond in invalid
    ]
    bad = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        bronze.where(spec.keep(bronze) & any_invalid)
        .select(F.explode(bad).alias("v"))
        .groupBy(F.lit(spec.bronze).alias("table_name"), F.col("v.column_name").alias("column_name"), F.col("v.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
