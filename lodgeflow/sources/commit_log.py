"""Numbered commit records in a folder of shared storage.

Each record is one small JSON file. It is written under another name first and
then renamed, so readers see a whole record or none, and the highest number is
the state that counts. Records are never changed; storage retention may expire
all but the latest.
"""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import SparkSession

SUFFIX = ".json"


class WrittenByAnother(RuntimeError):
    """Another writer has taken the record's number first."""


class CommitLog:
    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = folder.rstrip("/")
        self._files = self._path(self._folder).getFileSystem(spark._jsc.hadoopConfiguration())
        self._text = spark._jvm.org.apache.commons.io.IOUtils

    def latest(self) -> tuple[int, dict | None]:
        """The highest record number and its content; ``(0, None)`` before the first."""
        if not self._files.exists(self._path(self._folder)):
            return 0, None
        names = [s.getPath().getName() for s in self._files.listStatus(self._path(self._folder))]
        numbers = [int(n.removesuffix(SUFFIX)) for n in names if n.endswith(SUFFIX) and not n.startswith("_")]
        if not numbers:
            return 0, None
        stream = self._files.open(self._path(self._name(max(numbers))))
        try:
            return max(numbers), json.loads(self._text.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def append(self, number: int, state: dict) -> None:
        """Write record ``number``; an error if another writer has written it first."""
        draft = self._path(f"{self._folder}/_{uuid4().hex}{SUFFIX}")
        stream = self._files.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(state).encode()))
        finally:
            stream.close()
        target = self._path(self._name(number))
        if self._files.exists(target) or not self._files.rename(draft, target):
            self._files.delete(draft, False)
            raise WrittenByAnother(f"{self._name(number)} was written by someone else")

    def _name(self, number: int) -> str:
        return f"{self._folder}/{number:012d}{SUFFIX}"
