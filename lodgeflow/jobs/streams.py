"""Topic-log jobs: publishing, replay reports, draining topics into bronze,
the scheduled stream refresh, and continuous silver streams.

The raw folder's ``topic_messages`` table is the log; it is addressed with a
glob that matches it as one file or as a folder of part files, and the same code
reads a dedicated log folder unchanged.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.jobs.silver import LATEST_COLUMNS, RECENCY, listing_scrape_rows
from lodgeflow.operators.dedup import exact_distinct
from lodgeflow.operators.maintenance import KeyedTable, read_parquet_if_present
from lodgeflow.plans import pipeline
from lodgeflow.plans.staging import STG_CALENDAR, STG_LISTINGS, STG_REVIEWS, SilverSpec
from lodgeflow.sources.lakehouse import Lakehouse, Refresh
from lodgeflow.sources.raw import LOG_TABLE, RAW_COLUMNS, RAW_TABLES, read_table
from lodgeflow.sources.topic_log import TABLE_OF_TOPIC, TOPIC_OF_TABLE, Publication, publish, replay_counts
from lodgeflow.streaming.decode import first_message_keys, sort_messages
from lodgeflow.streaming.ingest import (
    LogSource,
    await_all,
    decoded_topic,
    drain_topics,
    progress_folder,
    start_file_sink,
)

QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string, value string"


def folder_log(folder: str) -> LogSource:
    """The log table kept in a folder of raw tables, whether it is stored as one
    Parquet file or as a folder of part files (the glob matches either)."""
    return LogSource(f"{folder.rstrip('/')}/{LOG_TABLE}.parquet*")


def topic_replay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, offset range and timestamp range per topic partition; reads the
    whole log and saves no progress."""
    return replay_counts(folder_log(folder).batch(spark))


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every raw row as a JSON message on its topic, appending to the
    lakehouse's topic log; returns this publication's topic and value."""
    return publish_raw(spark, folder, f"{Lakehouse(spark).root}/topics").messages.select("topic", "value")


def publish_raw(spark: SparkSession, folder: str, log_path: str) -> Publication:
    """Append every row of the folder's raw tables to a log; an error if a table is missing."""
    return publish(spark, log_path, {TOPIC_OF_TABLE[t]: read_table(spark, folder, t) for t in RAW_TABLES})


def drain_into_bronze(
    spark: SparkSession, job: Refresh, source: LogSource, tables: list[str], dedupe: bool = False
) -> dict[str, DataFrame]:
    """Drain the topics of ``tables`` from the earliest offset into new bronze
    versions of this refresh. A topic without messages leaves its table as it
    is. With ``dedupe``, repeated decoded records are kept once."""
    routes = {TOPIC_OF_TABLE[t]: t for t in tables}
    run = job.version

    def sink_for(table: str) -> str:
        # Deduplicated drains land in a scratch folder first; plain drains
        # write straight into the table's next version.
        if dedupe:
            return progress_folder(spark, "drains", run, table, "data")
        return job.path("bronze", table)

    def checkpoint_for(table: str) -> str:
        return progress_folder(spark, "drains", run, table, "progress")

    sinks = drain_topics(spark, source, routes, sink_for=sink_for, checkpoint_for=checkpoint_for)
    drained = {}
    for topic, path in sinks.items():
        table = TABLE_OF_TOPIC[topic]
        rows = spark.read.parquet(path)
        n = rows.count()
        if n == 0:
            continue
        if dedupe:
            drained[table] = job.stage("bronze", table, exact_distinct(rows))
        else:
            drained[table] = job.adopt("bronze", table, path, n)
    return drained


def _stream_bronze(spark: SparkSession, folder: str, table: str) -> DataFrame:
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        drain_into_bronze(spark, job, folder_log(folder), [table])
    return lake.table("bronze", table)


def stream_bronze_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Drain ``raw.listings`` from the start into bronze ``listings_raw``."""
    return _stream_bronze(spark, folder, "listings_raw")


def stream_bronze_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Drain ``raw.reviews`` from the start into bronze ``reviews_raw``."""
    return _stream_bronze(spark, folder, "reviews_raw")


def stream_bronze_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Drain ``raw.calendar`` from the start into bronze ``calendar_raw``."""
    return _stream_bronze(spark, folder, "calendar_raw")


def stream_to_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Drain all three topics into bronze; report rows per topic with messages."""
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        drain_into_bronze(spark, job, folder_log(folder), list(RAW_TABLES))
    rows = [(TOPIC_OF_TABLE[name], name, n) for _, name, n in job.counts()]
    return spark.createDataFrame(rows, "topic string, table_name string, row_count bigint")


def quarantine_refresh(spark: SparkSession, source: LogSource) -> DataFrame:
    """Drain the topics into bronze, setting aside messages that don't fit their columns.

    One stream per topic writes each message once, as a bronze record or with the
    reason it is set aside, so a message can't be lost or counted twice between the
    two however the stream is batched or restarted. The records then replace the
    topic's bronze table and the messages set aside replace ``bronze.quarantine``,
    all together. A topic without messages leaves its table as it is.
    """
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        folders, streams = {}, []
        for table in RAW_TABLES:
            topic = TOPIC_OF_TABLE[table]
            folders[table] = progress_folder(spark, "sorted", job.version, table, "data")
            rows = sort_messages(source.stream(spark).where(F.col("topic") == F.lit(topic)), RAW_COLUMNS[table])
            progress = progress_folder(spark, "sorted", job.version, table, "progress")
            streams.append(start_file_sink(rows, folders[table], progress, f"sort_{table}_{job.version}"))
        await_all(streams)
        aside = spark.createDataFrame([], QUARANTINE_SCHEMA)
        for table, path in folders.items():
            found = read_parquet_if_present(spark, path)
            if found is None or found.isEmpty():
                continue
            job.stage("bronze", table, found.where("reason is null").select("record.*"))
            aside = aside.unionByName(found.where("reason is not null").drop("record"))
        job.stage("bronze", "quarantine", aside)
    return lake.table("bronze", "quarantine")


def topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The messages of the folder's log that were set aside while the others replaced bronze."""
    return quarantine_refresh(spark, folder_log(folder))


def _stream_refresh(spark: SparkSession, folder: str, dedupe: bool) -> DataFrame:
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        drained = drain_into_bronze(spark, job, folder_log(folder), list(RAW_TABLES), dedupe=dedupe)
        bronze = {t: drained[t] if t in drained else lake.table("bronze", t) for t in RAW_TABLES}
        silver = pipeline.stage_silver(job, bronze)
        pipeline.stage_gold(job, silver)
    return pipeline.report(spark, job)


def stream_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the three topics into bronze, then rebuild silver and marts."""
    return _stream_refresh(spark, folder, dedupe=False)


def stream_refresh_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The stream refresh with republished copies of a record kept once in bronze."""
    return _stream_refresh(spark, folder, dedupe=True)


def _silver_stream(spark: SparkSession, source: LogSource, spec: SilverSpec, name: str) -> DataFrame:
    """Run the continuous silver stream of one topic until the log is caught up.

    Progress and output are keyed by the log's identity, so running again on the
    same log appends only messages not yet processed.
    """
    lake = Lakehouse(spark)
    lake.ensure_layers()
    topic = TOPIC_OF_TABLE[spec.bronze]
    columns = first_message_keys(source.batch(spark), topic)
    sink = f"{lake.root}/silver.db/{name}/{source.identity()}"
    progress = progress_folder(spark, "silver", name, _pair_id(source, sink))
    if columns:
        rows = spec.build(decoded_topic(spark, source, topic, columns))
        await_all([start_file_sink(rows, sink, progress, f"{name}_{source.identity()}")])
    written = read_parquet_if_present(spark, sink)
    if written is None:
        return spark.createDataFrame([], _spec_schema(spark, spec))
    # Point the catalog name at this stream's output so readers find it as
    # silver.<name>; the files themselves only ever grow by committed appends.
    with lake.refresh() as job:
        job.adopt("silver", name, sink)
    return lake.table("silver", name)


def _pair_id(source: LogSource, sink: str) -> str:
    """Progress belongs to one (log, output) pair: a new output starts over."""
    return hashlib.sha1(f"{source.identity()}|{sink}".encode()).hexdigest()[:16]


def _spec_schema(spark: SparkSession, spec: SilverSpec):
    empty = spark.createDataFrame([], ", ".join(f"`{r.source}` string" for r in spec.rules))
    return spec.build(empty).schema


def stream_listings_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously append silver listing rows from ``raw.listings``."""
    return _silver_stream(spark, folder_log(folder), STG_LISTINGS, "stream_stg_listings")


def stream_reviews_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously append silver review rows from ``raw.reviews``."""
    return _silver_stream(spark, folder_log(folder), STG_REVIEWS, "stream_stg_reviews")


def stream_calendar_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Continuously append silver calendar rows from ``raw.calendar``."""
    return _silver_stream(spark, folder_log(folder), STG_CALENDAR, "stream_stg_calendar")


def upsert_listings_stream(spark: SparkSession, source: LogSource, table_path: str, progress: str):
    """Keep ``table_path`` holding the latest record per listing from the topic.

    Each micro-batch is merged by listing id into the bucketed table; the merge
    is idempotent, so a batch replayed after a failure changes nothing twice.
    """
    topic = TOPIC_OF_TABLE["listings_raw"]
    columns = first_message_keys(source.batch(spark), topic)
    if not columns:
        return None
    table = KeyedTable(spark, table_path, "listing_id", RECENCY)
    rows = listing_scrape_rows(decoded_topic(spark, source, topic, columns))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch)

    query = (
        rows.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", progress)
        .trigger(availableNow=True)
        .queryName(f"upsert_listings_{source.identity()}")
        .start()
    )
    await_all([query])
    return table


def stream_listings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """A silver table with each listing's latest record, merged from the topic."""
    lake = Lakehouse(spark)
    source = folder_log(folder)
    path = f"{lake.root}/silver.db/listings_current/{source.identity()}"
    progress = progress_folder(spark, "silver", "listings_current", _pair_id(source, path))
    table = upsert_listings_stream(spark, source, path, progress)
    current = table.read() if table is not None else None
    if current is None:
        empty = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in RAW_COLUMNS["listings_raw"]))
        return listing_scrape_rows(empty).select(*LATEST_COLUMNS)
    return current.select(*LATEST_COLUMNS)
