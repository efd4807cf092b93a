"""Small bronze tables built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.sources.raw import RAW_COLUMNS


def text_table(spark: SparkSession, table: str, rows: list[dict[str, str | None]]) -> DataFrame:
    """A raw-shaped all-text table: the given cells, every other column NULL."""
    cols = RAW_COLUMNS[table]
    schema = ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def csv_rows(text: str) -> list[dict[str, str | None]]:
    """Rows from a small CSV literal; an empty field is left out (NULL)."""
    import csv
    import io

    reader = csv.DictReader(io.StringIO(text.strip()))
    return [{k: v for k, v in row.items() if v != ""} for row in reader]
