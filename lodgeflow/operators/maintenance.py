"""Incremental table maintenance without a transactional table format.

* :class:`KeyedTable` keeps one row per key in Parquet folders, one for each
  hash bucket of the key. A merge writes new versions of the buckets its batch
  touches and commits them together, so the cost of an upsert follows the
  batch, not the table.
* :func:`append_new_keys` appends only rows whose key the table lacks.
* :func:`overwrite_partitions` replaces exactly the partitions present in a
  batch, e.g. the months of a new calendar batch.
"""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lodgeflow.operators.dedup import latest_per_key
from lodgeflow.sources.commit_log import CommitLog

BUCKET_COLUMN = "_bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    """A stable hash bucket in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class KeyedTable:
    """A table holding the latest row per key, stored by key bucket.

    Every merge writes the buckets it touches to a new version folder and then
    commits one small record of which version each bucket has. Files that
    readers use are never overwritten, so a merge that fails at any point
    leaves the table as it was. Replaced versions stay on storage until its
    retention expires them. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, recency: list[str], buckets: int = 64, bucket_rows: int = 2_000_000):
        """``buckets`` is the number a new table starts with; it doubles when the
        buckets hold more than ``bucket_rows`` rows each on average, so that a
        small batch rewrites a small part of a table of any size."""
        self.spark, self.path, self.key, self.recency = spark, path.rstrip("/"), key, recency
        self.buckets, self.bucket_rows = buckets, bucket_rows
        self.commits = CommitLog(spark, f"{self.path}/_commits")

    def read(self) -> DataFrame | None:
        """The table as of its latest commit; None before the first."""
        _, state = self.commits.latest()
        return None if state is None else self._buckets_of(state, state["versions"]).drop(BUCKET_COLUMN)

    def _buckets_of(self, state: dict, buckets: Iterable[str]) -> DataFrame:
        folders = [f"{self.path}/{state['versions'][b]}/{BUCKET_COLUMN}={b}" for b in buckets]
        return self.spark.read.parquet(*folders)

    def merge(self, updates: DataFrame) -> None:
        """Replace a key's row when the update is more recent; insert new keys.

        Merging is idempotent and order-independent: the kept row is always the
        most recent one ever merged for its key (NULL recency counts as oldest),
        and of equally recent rows the stored one. Only the buckets of the
        batch's keys are read and rewritten. Bucket numbers, versions and row
        counts are the only values that reach the driver, one of each per bucket.
        """
        number, state = self.commits.latest()
        state = state or {"buckets": self.buckets, "versions": {}, "rows": {}}
        buckets, stored = state["buckets"], sum(state["rows"].values())
        while stored > self.bucket_rows * buckets:
            buckets *= 2
        order = [F.col(c) for c in self.recency]
        # The batch's latest rows are used twice (bucket list, merge): keep them
        # rather than recompute the batch; lost blocks recompute from lineage.
        latest = latest_per_key(updates, self.key, order).persist()
        try:
            bucket = bucket_of(F.col(self.key), buckets)
            touched = {str(r[0]) for r in latest.select(bucket).distinct().collect()}
            if not touched:
                return
            present = state["versions"].keys()
            if buckets == state["buckets"]:
                present = present & touched
            merged = latest
            if present:
                affected = self._buckets_of(state, sorted(present)).select(*latest.columns)
                both = affected.withColumn("_stored", F.lit(True)).unionByName(latest.withColumn("_stored", F.lit(False)))
                merged = latest_per_key(both, self.key, [*order, F.col("_stored")]).drop("_stored")
            version = f"merge-{uuid4().hex}"
            rows = merged.withColumn(BUCKET_COLUMN, bucket).repartition(BUCKET_COLUMN)
            rows.write.partitionBy(BUCKET_COLUMN).parquet(f"{self.path}/{version}")
        finally:
            latest.unpersist()
        written = self.spark.read.parquet(f"{self.path}/{version}").groupBy(BUCKET_COLUMN).count().collect()
        kept = state if buckets == state["buckets"] else {"versions": {}, "rows": {}}
        self.commits.append(
            number + 1,
            {
                "buckets": buckets,
                "versions": kept["versions"] | {str(r[0]): version for r in written},
                "rows": kept["rows"] | {str(r[0]): r[1] for r in written},
            },
        )


def append_new_keys(spark: SparkSession, path: str, batch: DataFrame, key: str) -> None:
    """Append the distinct batch rows whose ``key`` the table at ``path`` lacks.

    Rows of keys already present are never touched; a new key with several
    differing rows keeps them all; re-applying a batch appends nothing.
    """
    current = read_parquet_if_present(spark, path)
    fresh = batch.distinct()
    if current is not None:
        known = current.select(key).distinct()
        fresh = fresh.join(known, key, "left_anti")
    fresh = fresh.select(*batch.columns)
    fresh.write.mode("append").parquet(path)


def overwrite_partitions(batch: DataFrame, path: str, partition_column: str) -> None:
    """Replace exactly the partitions of ``path`` present in ``batch``; leave the rest."""
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column)
        .parquet(path)
    )
