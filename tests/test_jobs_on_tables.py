"""Registered jobs without a specification statement, checked on the given tables
by exact round trips or brute force."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import functions as F

from lodgeflow.jobs import silver, streams
from lodgeflow.jobs.silver import listing_scrape_rows as latest_listing_rows
from lodgeflow.jobs.streams import folder_log
from lodgeflow.sources.lakehouse import Lakehouse
from lodgeflow.sources.raw import RAW_TABLES, read_table
from lodgeflow.sources.topic_log import TOPIC_OF_TABLE, read_log
from lodgeflow.streaming.decode import decode_messages, first_message_keys


def test_topic_publish_round_trip(spark, odd_dir):
    messages = streams.topic_publish(spark, odd_dir)
    for table in RAW_TABLES:
        raw = read_table(spark, odd_dir, table)
        got = messages.where(F.col("topic") == TOPIC_OF_TABLE[table]).collect()
        assert len(got) == raw.count()
        first = json.loads(got[0]["value"])
        assert list(first) == raw.columns
        decoded = spark.createDataFrame([(r["value"],) for r in got], "value string").select(
            F.from_json("value", raw.schema).alias("m")
        ).select("m.*")
        assert decoded.exceptAll(raw).count() == 0 and raw.exceptAll(decoded).count() == 0


def test_publishing_twice_appends(spark, tiny_dir):
    from lodgeflow.operators.maintenance import read_parquet_if_present

    log = f"{Lakehouse(spark).root}/topics"
    existing = read_parquet_if_present(spark, log)
    before = 0 if existing is None else existing.count()
    streams.topic_publish(spark, tiny_dir).count()
    streams.topic_publish(spark, tiny_dir).count()
    after = read_log(spark, log).count()
    rows = sum(read_table(spark, tiny_dir, t).count() for t in RAW_TABLES)
    assert after - before == 2 * rows


def test_stream_upsert_equals_latest_over_decoded_messages(spark, odd_dir):
    got = {r["listing_id"]: r for r in streams.stream_listings_upsert(spark, odd_dir).collect()}
    log = folder_log(odd_dir).batch(spark)
    keys = first_message_keys(log, "raw.listings")
    rows = latest_listing_rows(decode_messages(log.where("topic = 'raw.listings'"), keys)).collect()
    best = {}
    for r in rows:
        rank = (r["last_scraped"] is not None, r["last_scraped"], r["scrape_id"] is not None, r["scrape_id"] or "")
        if r["listing_id"] not in best or rank > best[r["listing_id"]][0]:
            best[r["listing_id"]] = (rank, r)
    assert set(got) == set(best)
    for key, (rank, row) in best.items():
        assert got[key]["last_scraped"] == row["last_scraped"]


def test_cast_violations_on_given_tables(spark, odd_dir):
    report = silver.bronze_cast_violations(spark, odd_dir)
    assert report.columns == ["table_name", "column_name", "value", "rows"]
    for r in report.collect():
        assert r["rows"] > 0 and r["value"] is not None


def test_log_stored_as_a_folder_of_parts(spark, small_dir, scratch):
    # The same log written the way Spark writes tables: a folder of part files.
    folder = f"{scratch}/parts-{uuid.uuid4().hex[:6]}"
    read_table(spark, small_dir, "topic_messages").repartition(4).write.parquet(f"{folder}/topic_messages.parquet")
    expected = {r["topic"]: r["n"] for r in read_table(spark, small_dir, "topic_messages").groupBy("topic").agg(F.count("*").alias("n")).collect()}
    got = {r["topic"]: r["row_count"] for r in streams.stream_to_bronze(spark, folder).collect()}
    assert got == expected
    replay = streams.topic_replay_counts(spark, folder).agg(F.sum("messages")).first()[0]
    assert replay == sum(expected.values())
