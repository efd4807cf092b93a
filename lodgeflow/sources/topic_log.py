"""The topic log: published JSON messages stored as Parquet.

Paths may be folders or glob patterns; a pattern matching a folder reads every
file below it.

A log holds one row per message with the columns of :data:`LOG_SCHEMA`;
``(topic, partition, offset)`` identifies a message and offsets rise with
publication order inside a partition, possibly with gaps. A log is a folder of
Parquet files that only ever grows by new files, so Spark's file stream source
can replay it from the start or continue from saved progress, and a batch read
sees everything. Logs written here are partitioned by topic (``topic=<name>``
folders), so a reader of one topic lists and reads only that topic's files;
unpartitioned logs, with ``topic`` as a plain column, read the same way.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

LOG = logging.getLogger(__name__)

LOG_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("value", StringType()),
    ]
)

# Topic of each raw table, and the reverse.
TOPIC_OF_TABLE = {
    "listings_raw": "raw.listings",
    "reviews_raw": "raw.reviews",
    "calendar_raw": "raw.calendar",
}
TABLE_OF_TOPIC = {v: k for k, v in TOPIC_OF_TABLE.items()}


def read_log(spark: SparkSession, path: str, file_filter: str | None = None) -> DataFrame:
    """Everything the log holds, as a batch."""
    reader = spark.read.schema(LOG_SCHEMA)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(path)


def stream_log(
    spark: SparkSession, path: str, file_filter: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The log as a stream of new files; with a fresh checkpoint it starts at the
    earliest message, with a saved one it continues after the last file read."""
    # Files count as new whatever their age: a log file may arrive long after it was written.
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", "36500d")
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def replay_counts(log: DataFrame) -> DataFrame:
    """Per topic partition: messages, first and last offset, first and last timestamp."""
    return log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def encode_rows(df: DataFrame) -> Column:
    """Each row as a JSON object of its columns in column order, NULL as JSON
    ``null`` and the empty string as ``""``; text is sent unchanged."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


@dataclass(frozen=True)
class Publication:
    """What one call of :func:`publish` appended to the log."""

    messages: DataFrame
    sent: dict[str, int]


def publish(
    spark: SparkSession,
    log_path: str,
    tables: dict[str, DataFrame],
    partitions: int = 3,
) -> Publication:
    """Append every row of each DataFrame as one unkeyed message on its topic.

    Messages spread over ``partitions`` log partitions the way an unkeyed
    producer spreads its batches: each Spark task sends its rows to one
    partition. Offsets continue after the log's current last offset per topic
    and rise within every partition (``monotonically_increasing_id`` is
    increasing inside a task and across tasks), with gaps allowed. Nothing
    earlier in the log is rewritten.

    Returns the messages of this publication, read back from the log, and how
    many were sent on each topic, counted while they were written.
    """
    existing = _last_offsets(spark, log_path)
    frames = []
    for topic, df in tables.items():
        base = existing.get(topic, -1) + 1
        frames.append(
            df.select(
                F.lit(topic).alias("topic"),
                F.pmod(F.spark_partition_id(), F.lit(partitions)).cast("int").alias("partition"),
                (F.monotonically_increasing_id() + F.lit(base)).alias("offset"),
                F.localtimestamp().cast(TimestampNTZType()).alias("ts"),
                encode_rows(df).alias("value"),
            )
        )
    messages = frames[0]
    for f in frames[1:]:
        messages = messages.unionByName(f)
    counted = Observation()
    counts = [F.count_if(F.col("topic") == F.lit(topic)).alias(f"n{i}") for i, topic in enumerate(tables)]
    messages.observe(counted, *counts).write.mode("append").partitionBy("topic").parquet(log_path)
    sent = {topic: int(counted.get[f"n{i}"]) for i, topic in enumerate(tables)}
    for topic, n in sent.items():
        LOG.info("%s: %d messages sent", topic, n)
    published = read_log(spark, log_path)
    cond = None
    for topic in tables:
        term = (F.col("topic") == F.lit(topic)) & (F.col("offset") >= F.lit(existing.get(topic, -1) + 1))
        cond = term if cond is None else cond | term
    return Publication(published.where(cond), sent)


def _last_offsets(spark: SparkSession, log_path: str) -> dict[str, int]:
    """Largest offset per topic already in the log (one small row per topic)."""
    try:
        log = read_log(spark, log_path)
        rows = log.groupBy("topic").agg(F.max("offset").alias("m")).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return {}
        raise
    return {r["topic"]: int(r["m"]) for r in rows}
