"""CSV input and output.

Raw exports are headered CSV files whose quoted fields may hold commas, doubled
quotes and line breaks. They are read as all-text tables (no type inference).
Multi-line parsing and gzip both make a file unsplittable, so a file is read by
one task; large inputs should arrive as many files, which Spark reads in
parallel.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.sources.raw import EMPTY_AS_NULL, to_bronze


def read_csv_text(spark: SparkSession, path: str, empty: str = EMPTY_AS_NULL, mode: str = "PERMISSIVE") -> DataFrame:
    """A headered CSV file (plain or ``.gz``) as text columns named by its header.

    Empty fields, quoted or not, become NULL (``empty="null"``) or ``''``
    (``empty="keep"``); no other token counts as missing. Short records are
    padded with NULL in ``PERMISSIVE`` mode; ``FAILFAST`` rejects them.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", mode)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return to_bronze(df, empty)


def cell_census(df: DataFrame) -> tuple[Column, Column]:
    """Aggregates counting NULL cells and empty-string cells over all columns."""
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in df.columns])
    blanks = reduce(lambda a, b: a + b, [F.col(c).eqNullSafe(F.lit("")).cast("long") for c in df.columns])
    return F.coalesce(F.sum(nulls), F.lit(0)).alias("null_cells"), F.coalesce(F.sum(blanks), F.lit(0)).alias("blank_cells")


# Characters that force a CSV field into quotes.
CSV_SPECIAL = '[,"\\r\\n]'


def csv_field(c: Column) -> Column:
    """One CSV field: NULL is empty, numbers are plain text (decimals keep their
    scale, so two-decimal measures print two decimals), and text holding a
    comma, quote or line break is quoted with inner quotes doubled."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike(CSV_SPECIAL), quoted).otherwise(text), F.lit(""))


def csv_lines(df: DataFrame) -> Column:
    """The row as one CSV line without its line break."""
    return F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns])


def write_single_csv(spark: SparkSession, df: DataFrame, order: list[Column], path: str) -> None:
    """Replace ``path`` with one headered CSV file of ``df`` in the given order.

    The rows are sorted by range partitions and then coalesced, which keeps the
    global order, into the single writer task a one-file export needs. Meant for
    marts, whose size is bounded by their number of groups.
    """
    header = spark.createDataFrame([(",".join(df.columns),)], "value string").select(
        F.lit(0).alias("_part"), "value"
    )
    body = df.select(F.lit(1).alias("_part"), *[F.col(c) for c in df.columns], csv_lines(df).alias("value"))
    ordered = header.unionByName(body.select("_part", "value", *df.columns), allowMissingColumns=True)
    (
        ordered.orderBy(F.col("_part"), *order)
        .select("value")
        .coalesce(1)
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a single-file text export with their 1-based line numbers."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line")
    )
    # A single file: one window in file order numbers its lines.
    return lines.select(F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"), "line")
