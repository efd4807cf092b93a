"""Text-to-value rules for raw rental exports.

Each ``parse_*`` function returns a :class:`Parsed` pair: the converted value and a
boolean that says whether the (non-NULL) input text was acceptable. The silver
builders turn an invalid value into a job failure with :func:`require_valid`; the
bronze validation report groups the same invalid values instead. Both therefore
share one definition of "parsable".

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType

# Accepted text shapes: optional sign and digits for integers; optional sign,
# digits and at most one decimal point for decimals; ISO calendar dates.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


@dataclass(frozen=True)
class Parsed:
    """A converted column together with the validity of its source text."""

    text: Column
    value: Column
    valid: Column


def blank_to_null(c: Column) -> Column:
    """The empty string becomes NULL; anything else, including spaces, is kept."""
    return F.nullif(c, F.lit(""))


def sentinel_to_null(c: Column, sentinel: str = "N/A") -> Column:
    """The exact sentinel text becomes NULL; the empty string is kept."""
    return F.nullif(c, F.lit(sentinel))


def non_blank(c: Column) -> Column:
    """True when the text is neither NULL nor the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def strip_percent(c: Column) -> Column:
    """Rate text ready for a decimal parse: ``N/A`` is NULL, every ``%`` removed,
    nothing left is NULL. ``95%`` becomes ``95``, not ``0.95``."""
    return blank_to_null(F.replace(sentinel_to_null(c), F.lit("%"), F.lit("")))


def strip_money(c: Column) -> Column:
    """Money text ready for a decimal parse: every ``$`` and ``,`` removed and an
    empty remainder NULL. ``$1,250.00`` becomes ``1250.00``."""
    return blank_to_null(F.translate(c, "$,", ""))


def flag_or_false(c: Column) -> Column:
    """``t`` is true; any other text and NULL are false."""
    return c.eqNullSafe(F.lit("t"))


def flag_nullable(c: Column) -> Column:
    """``t`` is true, other text false, NULL stays NULL."""
    return c == F.lit("t")


def month_start(c: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(c, "month")


def parse_integer(text: Column, data_type: DataType = LongType()) -> Parsed:
    """Signed decimal digits that fit the integer type."""
    if not isinstance(data_type, (LongType, IntegerType)):
        raise TypeError(f"integer type expected, got {data_type}")
    value = text.try_cast(data_type)
    valid = text.isNull() | (text.rlike(INTEGER_PATTERN) & value.isNotNull())
    return Parsed(text, value, valid)


def parse_decimal(text: Column, data_type: DecimalType) -> Parsed:
    """Plain decimal notation whose integer part fits the type; extra fraction
    digits are rounded half away from zero to the type's scale."""
    value = text.try_cast(data_type)
    valid = text.isNull() | (text.rlike(DECIMAL_PATTERN) & value.isNotNull())
    return Parsed(text, value, valid)


def parse_date(text: Column) -> Parsed:
    """A real calendar date written ``YYYY-MM-DD``."""
    value = F.try_to_date(text, DATE_FORMAT)
    valid = text.isNull() | (text.rlike(DATE_PATTERN) & value.isNotNull())
    return Parsed(text, value, valid)


def require_valid(parsed: Parsed, label: str) -> Column:
    """The parsed value, or a task failure naming the column and the bad text."""
    message = F.concat(F.lit(f"cannot convert {label}: '"), parsed.text, F.lit("'"))
    return F.when(parsed.valid, parsed.value).otherwise(F.raise_error(message))
