"""Column expressions: text parsing, flags, months and exact decimal rounding."""

from lodgeflow.functions.arithmetic import (
    percent_half_up,
    ratio_half_up,
    unscaled,
)
from lodgeflow.functions.parsing import (
    Parsed,
    blank_to_null,
    flag_nullable,
    flag_or_false,
    month_start,
    non_blank,
    parse_date,
    parse_decimal,
    parse_integer,
    require_valid,
    sentinel_to_null,
    strip_money,
    strip_percent,
)

__all__ = [
    "Parsed",
    "blank_to_null",
    "flag_nullable",
    "flag_or_false",
    "month_start",
    "non_blank",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "percent_half_up",
    "ratio_half_up",
    "require_valid",
    "sentinel_to_null",
    "strip_money",
    "strip_percent",
    "unscaled",
]
