"""Shared text rules: words, white space and rows kept whole beside derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space separates words; every other character belongs to one.
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL, empty or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAP))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so that results do not depend on a locale or Unicode version."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def packed(rows: DataFrame, name: str = "row") -> Column:
    """All columns of a row as one value, safe from clashes with added columns."""
    return F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias(name)
