"""Exact decimal rounding for aggregated measures.

Spark's decimal ``avg`` and division round to a fixed scale before any final
``round``, so a mean can be rounded twice and land a cent off. The helpers here
keep sums as exact integers of the smallest unit (cents, ten-thousandths) and
divide once with integer arithmetic, rounding halves away from zero.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_INTEGER = DecimalType(38, 0)
MEASURE = DecimalType(18, 2)


def unscaled(c: Column, scale: int) -> Column:
    """A decimal of the given scale as an exact integer count of its last digit."""
    return (c * F.lit(10**scale)).cast(EXACT_INTEGER)


def ratio_half_up(numerator: Column, denominator: Column, shift: int = 0, scale: int = 2) -> Column:
    """``numerator / (denominator * 10**shift)`` rounded half away from zero to
    ``scale`` decimals, as ``decimal(18, scale)``.

    ``numerator`` is an exact integer already expressed in units of
    ``10**-scale`` (for example a sum of cents when ``scale`` is 2), and
    ``denominator`` a positive count. NULL or zero denominators give NULL.
    """
    num = numerator.cast(EXACT_INTEGER)
    den = (denominator.cast(EXACT_INTEGER) * F.lit(10**shift)).cast(EXACT_INTEGER)
    magnitude = F.call_function(
        "div", (F.abs(num) * F.lit(2) + den).cast(EXACT_INTEGER), (den * F.lit(2)).cast(EXACT_INTEGER)
    )
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    step = F.lit(Decimal(1).scaleb(-scale))
    result = (signed.cast(EXACT_INTEGER) * step).cast(DecimalType(18, scale))
    return F.when(den > 0, result)


def percent_half_up(part: Column, whole: Column, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero, as ``decimal(18, scale)``."""
    return ratio_half_up(part.cast(EXACT_INTEGER) * F.lit(100 * 10**scale), whole, 0, scale)
