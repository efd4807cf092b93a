"""Writing tables to and reading them from an external database over JDBC.

Spark's JDBC writer inserts in parallel batches from every task. Replacing a
table uses ``truncate`` so the database keeps its definition and grants. The
database must provide its own transaction if readers must never see a
half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Replace the rows of ``table`` with ``df``."""
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a database table."""
    return spark.read.jdbc(url, table, properties=properties)
