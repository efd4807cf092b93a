"""Streaming queries from the topic log into bronze and silver tables.

All queries use Spark's file stream source over the log and a checkpoint
folder for progress. Sinks are exactly-once: the Parquet file sink commits each
micro-batch in its metadata log, so after a stop and restart from the same
checkpoint every message is written once. Bounded drains use the
``availableNow`` trigger: they read what the log holds when they start, in as
many micro-batches as the rate limits require, and then stop.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import checkpoint_root
from lodgeflow.sources.topic_log import read_log, stream_log
from lodgeflow.streaming.decode import decode_messages, first_message_keys


# Files one micro-batch of a drain may take: large logs are drained in bounded
# batches, each committed to the checkpoint, so a restart repeats at most one.
DEFAULT_FILES_PER_BATCH = 2000


@dataclass(frozen=True)
class LogSource:
    """Where a log lives: its folder, an optional file-name filter and the
    number of files one micro-batch may take."""

    path: str
    file_filter: str | None = None
    max_files_per_trigger: int | None = DEFAULT_FILES_PER_BATCH

    def batch(self, spark: SparkSession) -> DataFrame:
        return read_log(spark, self.path, self.file_filter)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_log(spark, self.path, self.file_filter, self.max_files_per_trigger)

    def identity(self) -> str:
        """Stable short id of this log, used to keep per-log progress apart."""
        return hashlib.sha1(f"{self.path}|{self.file_filter}".encode()).hexdigest()[:12]


def progress_folder(spark: SparkSession, *parts: str) -> str:
    """A checkpoint folder under the session's shared checkpoint root."""
    return "/".join([checkpoint_root(spark), "lodgeflow", *parts])


def decoded_topic(spark: SparkSession, source: LogSource, topic: str, columns: list[str]) -> DataFrame:
    """A stream of decoded bronze rows of one topic."""
    messages = source.stream(spark).where(F.col("topic") == F.lit(topic))
    return decode_messages(messages, columns)


def start_file_sink(
    df: DataFrame, sink_path: str, checkpoint: str, name: str, available_now: bool = True, compression: str = "zstd"
):
    """Append a stream to a Parquet folder with exactly-once commits."""
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("compression", compression)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.outputMode("append").start(sink_path)


def await_all(queries) -> None:
    """Wait for every query; re-raise the first failure after stopping the rest."""
    error = None
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:
            error = error or err
    if error is not None:
        for q in queries:
            if q.isActive:
                q.stop()
        raise error


def drain_topics(
    spark: SparkSession,
    source: LogSource,
    routes: dict[str, str],
    sink_for: Callable[[str], str],
    checkpoint_for: Callable[[str], str],
    columns: dict[str, list[str]] | None = None,
    transform: Callable[[str, DataFrame], DataFrame] | None = None,
) -> dict[str, str]:
    """Drain each routed topic from its saved progress (or the start) to the end
    of the log, one concurrent ``availableNow`` query per topic.

    ``routes`` maps topic to table name. Columns default to the keys of each
    topic's first message. ``transform`` may reshape the decoded rows (for
    example into silver). Returns the sink folder of every topic drained.
    """
    log = source.batch(spark)
    queries, sinks = [], {}
    for topic, table in routes.items():
        cols = (columns or {}).get(topic) or first_message_keys(log, topic)
        if not cols:
            continue
        rows = decoded_topic(spark, source, topic, cols)
        if transform is not None:
            rows = transform(topic, rows)
        sinks[topic] = sink_for(table)
        queries.append(start_file_sink(rows, sinks[topic], checkpoint_for(table), f"drain_{table}_{id(rows)}"))
    await_all(queries)
    return sinks
