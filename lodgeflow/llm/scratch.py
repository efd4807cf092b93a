"""Intermediate tables on shared storage.

Writing a step's result and reading it back cuts its lineage, lets several
later steps use it without repeating the work, survives the loss of any
executor and gives the planner its true size.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import checkpoint_root

SMALL_ROWS = 500_000
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def small(stored: DataFrame, most: int = SMALL_ROWS) -> DataFrame:
    """A stored table of short keys for the right side of a join: broadcast if it
    has at most ``most`` rows, else left to the planner."""
    return F.broadcast(stored) if stored.count() <= most else stored


class Scratch:
    """Tables of one run, in a new folder under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
        self._tables: list[tuple[DataFrame, str]] = []
        self._count = 0

    def store(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read back. The shuffle files behind it are removed at once."""
        self._count += 1
        path = f"{self._root}/{self._count}"
        before = self._spark.conf.get(REMOVE_SHUFFLE_FILES)
        self._spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
        try:
            table.write.option("compression", "zstd").parquet(path)
        finally:
            self._spark.conf.set(REMOVE_SHUFFLE_FILES, before)
        stored = self._spark.read.schema(table.schema).parquet(path)
        self._tables.append((stored, path))
        return stored

    def drop(self, stored: DataFrame) -> None:
        """Remove a table that this object wrote and nothing will read again."""
        self.keep(*[table for table, _ in self._tables if table is not stored])

    def keep(self, *needed: DataFrame) -> None:
        """Remove all tables that this object wrote but those that will still be read."""
        kept = [(table, path) for table, path in self._tables if any(table is n for n in needed)]
        for name in {path for _, path in self._tables} - {path for _, path in kept}:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        self._tables = kept
