"""Layered table storage on the Spark catalog with all-or-nothing refreshes.

Tables live in the catalog databases ``bronze``, ``silver`` and ``gold`` as
external Parquet tables. A refresh writes every new table to its own fresh
version folder first; only when all of them have been written does it point
the catalog entries at the new folders. A failure anywhere (a bad cast, a lost
job) therefore leaves every table exactly as it was. Earlier version folders are
kept, so a table can be rolled back by pointing it at an older folder; pruning
them is left to the storage's retention policy.

The root folder defaults to the session's ``spark.sql.warehouse.dir``, which a
cluster sets to shared storage.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lodgeflow.sources.commit_log import CommitLog, WrittenByAnother

LAYERS = ("bronze", "silver", "gold")
# Seconds without progress after which a publication's run is taken for lost.
LOST_AFTER = 30.0


@dataclass
class StagedTable:
    layer: str
    name: str
    path: str
    observation: Observation | None = None
    known_rows: int | None = None

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def rows(self) -> int | None:
        """Rows written, when observed during the write or given by the writer."""
        if self.known_rows is not None:
            return self.known_rows
        if self.observation is not None:
            return int(self.observation.get["rows"])
        return None


@dataclass
class Refresh:
    """Tables written during one refresh, published together on success."""

    lake: Lakehouse
    version: str
    staged: list[StagedTable] = field(default_factory=list)

    def stage(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version of ``layer.name`` and return it read back.

        The row count is observed during the write, so no second pass is needed.
        Later steps of the same refresh read the staged version, which also cuts
        the lineage between layers.
        """
        staged = self._write_version(layer, name, df)
        self.staged.append(staged)
        return self.lake.spark.read.parquet(staged.path)

    def stage_all(self, layer: str, frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Stage several independent tables of one layer as concurrent Spark jobs.

        Spark schedules jobs submitted from different threads side by side, so
        tables whose scans leave executors idle overlap instead of queueing.
        The first failure is raised after all writes have finished; nothing is
        published in that case.
        """
        if len(frames) <= 1:
            return {name: self.stage(layer, name, df) for name, df in frames.items()}
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            futures = {name: pool.submit(self._write_version, layer, name, df) for name, df in frames.items()}
            results = {name: f.exception() or f.result() for name, f in futures.items()}
        errors = [r for r in results.values() if isinstance(r, BaseException)]
        if errors:
            raise errors[0]
        out = {}
        for name in frames:
            staged = results[name]
            self.staged.append(staged)
            out[name] = self.lake.spark.read.parquet(staged.path)
        return out

    def _write_version(self, layer: str, name: str, df: DataFrame) -> StagedTable:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        path = self.lake.version_path(layer, name, self.version)
        obs = Observation(f"rows_{layer}_{name}_{self.version}".replace("-", "_"))
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        writer.option("compression", self.lake.compression).parquet(path)
        return StagedTable(layer, name, path, observation=obs)

    def path(self, layer: str, name: str) -> str:
        """The folder of the next version of ``layer.name`` in this refresh."""
        return self.lake.version_path(layer, name, self.version)

    def adopt(self, layer: str, name: str, path: str, rows: int | None = None) -> DataFrame:
        """Publish, with the others, a version some other writer (such as a
        streaming sink) already wrote to ``path``; ``rows`` is its row count
        when the caller knows it."""
        self.staged.append(StagedTable(layer, name, path, known_rows=rows))
        return self.lake.spark.read.parquet(path)

    def counts(self) -> list[tuple[str, str, int]]:
        """Rows per staged table; a version of unknown size is counted from its files."""
        out = []
        for t in self.staged:
            rows = t.rows
            if rows is None:
                rows = self.lake.spark.read.parquet(t.path).count()
            out.append((t.layer, t.name, rows))
        return out


# Parquet codec for table versions: zstd stores the long free-text columns of
# bronze about a third smaller than snappy and writes at least as fast.
DEFAULT_COMPRESSION = "zstd"


class Lakehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, compression: str = DEFAULT_COMPRESSION):
        self.spark = spark
        self.root = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        self.compression = compression
        self.publications = CommitLog(spark, f"{self.root}/_publications")

    def ensure_layers(self) -> None:
        """Create the three layer databases if absent; never drop them."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")

    def version_path(self, layer: str, name: str, version: str) -> str:
        return f"{self.root}/{layer}.db/{name}/{version}"

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{layer}.{name}")

    def table(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{layer}.{name}")

    @staticmethod
    def new_version() -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"v{stamp}-{uuid.uuid4().hex[:8]}"

    @contextmanager
    def refresh(self):
        """Stage tables inside the block; publish them all when it completes.

        Runs that publish at the same time take turns. If an earlier run was lost
        while it published, its publication is finished first."""
        self.ensure_layers()
        self._finish_publication()
        job = Refresh(self, self.new_version())
        yield job
        self._publish(job.staged)

    def _publish(self, staged: list[StagedTable]) -> None:
        """Point every table at its new version; if one can't be, point those before it back.

        The intended versions are recorded first, so that a run which dies halfway,
        between dropping a definition and creating the new one, can be completed.
        """
        turn = self._claim([[t.layer, t.name, t.path] for t in staged])
        done: list[tuple[StagedTable, str | None]] = []
        try:
            for t in staged:
                done.append((t, self._location(t)))
                self._point(t, t.path)
        except Exception:
            for t, former in reversed(done):
                if former is not None:
                    self._point(t, former)
                else:
                    self.spark.sql(f"DROP TABLE IF EXISTS {t.qualified}")
            self._release(turn)
            raise
        self._release(turn)

    def _claim(self, pending: list[list[str]]) -> int:
        """Note which tables are about to move to which folder, once no other publication
        is under way; the number of that record."""
        while True:
            number = self._finish_publication() + 1
            try:
                self.publications.append(number, {"pending": pending})
                return number
            except WrittenByAnother:
                continue

    def _release(self, turn: int) -> None:
        """Note that a claimed publication has ended."""
        try:
            self.publications.append(turn + 1, {"pending": []})
        except WrittenByAnother:
            pass  # a slow run was taken for lost, and another has completed its publication

    def _finish_publication(self) -> int:
        """Wait until no publication is under way; the number of the latest record.

        One that its run recorded but didn't live to finish is completed here."""
        number, last = self.publications.latest()
        since = time.monotonic()
        while last and last["pending"]:
            if time.monotonic() - since < LOST_AFTER:
                time.sleep(0.1)
            else:
                self._take_over(number, last["pending"])
            newest, last = self.publications.latest()
            if newest != number:
                number, since = newest, time.monotonic()
        return number

    def _take_over(self, number: int, pending: list[list[str]]) -> None:
        """Complete a lost run's publication, unless another run has begun to."""
        try:
            self.publications.append(number + 1, {"pending": pending})
        except WrittenByAnother:
            return
        for layer, name, path in pending:
            self._point(StagedTable(layer, name, path), path)
        self._release(number + 1)

    def _location(self, t: StagedTable) -> str | None:
        """Where a table's current version lies; None if there is no such table."""
        if not self.exists(t.layer, t.name):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {t.qualified}").where("col_name = 'Location'")
        return described.first()["data_type"]

    def _point(self, t: StagedTable, path: str) -> None:
        """Define the table anew over a version's files, with the columns they have.

        The tables are external, so dropping a definition leaves all files.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {t.qualified}")
        self.spark.catalog.createTable(t.qualified, path=path, source="parquet")

    def replace(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Replace one table and return it as now stored."""
        with self.refresh() as job:
            job.stage(layer, name, df)
        return self.table(layer, name)
