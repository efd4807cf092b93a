"""Topic decoding, drains, restarts and silver streams on small logs built in the test.

Messages here are made up for the test; some are deliberately malformed.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

import pytest

from lodgeflow.plans.staging import STG_REVIEWS
from lodgeflow.sources.raw import RAW_COLUMNS
from lodgeflow.sources.topic_log import LOG_SCHEMA, publish, read_log
from lodgeflow.streaming.decode import decode_messages, first_message_keys
from lodgeflow.streaming.ingest import LogSource, drain_topics
from lodgeflow.jobs.silver import listing_scrape_rows as latest_listing_rows
from lodgeflow.jobs.streams import upsert_listings_stream

REVIEW_KEYS = ["listing_id", "id", "date", "reviewer_id", "reviewer_name", "comments"]


def review_message(i: int, **override) -> str:
    record = {"listing_id": str(i % 5), "id": str(1000 + i), "date": "2025-01-02", "reviewer_id": str(i),
              "reviewer_name": f"guest {i}", "comments": "fine"}
    record.update(override)
    return json.dumps(record)


def write_log(spark, path: str, messages: list[tuple[str, int, int, str]]) -> None:
    rows = [(t, p, o, datetime(2025, 9, 13, 2, 0, 0), v) for t, p, o, v in messages]
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(path)


def fresh(scratch: str, kind: str) -> str:
    return f"{scratch}/{kind}-{uuid.uuid4().hex[:8]}"


def test_decode_keys_nulls_and_text(spark):
    values = [
        review_message(1),
        json.dumps({"listing_id": "2", "id": "7", "extra": "dropped", "comments": "a\tb\r\nc\rd\ne"}),
        json.dumps({"listing_id": "3", "id": None, "date": "", "reviewer_id": 5}),
    ]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = decode_messages(df, REVIEW_KEYS).collect()
    assert rows[0]["reviewer_name"] == "guest 1"
    assert rows[1]["comments"] == "a b c d e" and rows[1]["date"] is None and "extra" not in rows[1].asDict()
    assert rows[2]["id"] is None and rows[2]["date"] is None and rows[2]["reviewer_id"] == "5"


@pytest.mark.parametrize("bad", ["[1, 2]", "not json", '"text"'])
def test_non_object_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "value string")
    with pytest.raises(Exception):
        decode_messages(df, REVIEW_KEYS).collect()


def test_first_message_keys_follow_its_order(spark):
    log = spark.createDataFrame(
        [("raw.reviews", 1, 0, datetime(2025, 1, 1), json.dumps({"b": "1", "a": "2"})),
         ("raw.reviews", 0, 5, datetime(2025, 1, 1), json.dumps({"z": "1", "y": "2"})),
         ("raw.other", 0, 0, datetime(2025, 1, 1), json.dumps({"q": "1"}))],
        LOG_SCHEMA,
    )
    assert first_message_keys(log, "raw.reviews") == ["z", "y"]
    assert first_message_keys(log, "raw.missing") == []


def test_restart_delivers_each_message_once(spark, scratch):
    log, out = fresh(scratch, "log"), fresh(scratch, "out")
    routes = {"raw.reviews": "reviews_raw"}
    sink = lambda t: f"{out}/data/{t}"
    progress = lambda t: f"{out}/progress/{t}"
    # Three files before the stop, two after; one file per micro-batch.
    for part in range(3):
        write_log(spark, log, [("raw.reviews", part % 2, part * 10 + k, review_message(part * 10 + k)) for k in range(10)])
    source = LogSource(log, max_files_per_trigger=1)
    drain_topics(spark, source, routes, sink, progress)
    assert spark.read.parquet(sink("reviews_raw")).count() == 30
    for part in range(3, 5):
        write_log(spark, log, [("raw.reviews", part % 2, part * 10 + k, review_message(part * 10 + k)) for k in range(10)])
    drain_topics(spark, source, routes, sink, progress)
    drain_topics(spark, source, routes, sink, progress)
    got = spark.read.parquet(sink("reviews_raw"))
    assert got.count() == 50 and got.select("id").distinct().count() == 50


def test_batching_does_not_change_the_result(spark, scratch):
    log = fresh(scratch, "log")
    for part in range(4):
        write_log(spark, log, [("raw.reviews", 0, part * 5 + k, review_message(part * 5 + k)) for k in range(5)])
    results = []
    for files in (1, 3, None):
        out = fresh(scratch, "out")
        drain_topics(spark, LogSource(log, max_files_per_trigger=files), {"raw.reviews": "r"},
                     lambda t: f"{out}/d", lambda t: f"{out}/p")
        results.append(sorted(tuple(r) for r in spark.read.parquet(f"{out}/d").collect()))
    assert results[0] == results[1] == results[2]


def test_empty_topic_drains_nothing(spark, scratch):
    log, out = fresh(scratch, "log"), fresh(scratch, "out")
    write_log(spark, log, [("raw.reviews", 0, 0, review_message(0))])
    sinks = drain_topics(spark, LogSource(log), {"raw.calendar": "calendar_raw"}, lambda t: f"{out}/{t}", lambda t: f"{out}/p/{t}")
    assert sinks == {}


def test_publish_round_trip(spark, scratch):
    log = fresh(scratch, "log")
    table = spark.createDataFrame(
        [("1", "a,b", None), ("2", "", 'say "hi"\tthere'), ("2", "", 'say "hi"\tthere')], "listing_id string, id string, comments string"
    )
    sent = publish(spark, log, {"raw.reviews": table, "raw.calendar": table.where("false")})
    assert sent.sent == {"raw.reviews": 3, "raw.calendar": 0}
    first = sent.messages
    assert first.count() == 3
    second = publish(spark, log, {"raw.reviews": table}).messages
    assert second.count() == 3
    everything = read_log(spark, log)
    assert everything.count() == 6
    assert everything.select("topic", "partition", "offset").distinct().count() == 6
    decoded = decode_messages(second, ["listing_id", "id", "comments"]).collect()
    assert sorted((r["listing_id"], r["id"], r["comments"]) for r in decoded) == [
        ("1", "a,b", None), ("2", None, 'say "hi" there'), ("2", None, 'say "hi" there')
    ]
    assert json.loads(first.where("value LIKE '%a,b%'").first()["value"]) == {"listing_id": "1", "id": "a,b", "comments": None}


def test_silver_stream_appends_only_new_messages(spark, scratch):
    from lodgeflow.streaming.ingest import decoded_topic, start_file_sink, await_all

    log, out = fresh(scratch, "log"), fresh(scratch, "out")
    write_log(spark, log, [("raw.reviews", 0, k, review_message(k)) for k in range(6)]
              + [("raw.reviews", 0, 6, review_message(6, date=""))])
    source = LogSource(log)

    def run():
        rows = STG_REVIEWS.build(decoded_topic(spark, source, "raw.reviews", REVIEW_KEYS))
        await_all([start_file_sink(rows, f"{out}/data", f"{out}/progress", f"silver_{uuid.uuid4().hex[:6]}")])
        return spark.read.parquet(f"{out}/data")

    assert run().count() == 6
    write_log(spark, log, [("raw.reviews", 1, k, review_message(k)) for k in range(6, 9)])
    got = run()
    assert got.count() == 9
    assert dict(got.dtypes)["review_id"] == "bigint"


def listing_message(listing: int, scraped: str | None, scrape_id: str, price: str) -> str:
    record = dict.fromkeys(RAW_COLUMNS["listings_raw"])
    record |= {"id": str(listing), "scrape_id": scrape_id, "last_scraped": scraped, "host_id": "1", "latitude": "1",
              "longitude": "1", "accommodates": "1", "minimum_nights": "1", "maximum_nights": "1",
              "number_of_reviews": "1", "price": price}
    return json.dumps(record)


def test_upsert_keeps_latest_whatever_the_arrival_order(spark, scratch):
    log, out = fresh(scratch, "log"), fresh(scratch, "out")
    keys = RAW_COLUMNS["listings_raw"]
    # Newest record for listing 1 arrives first; an older one arrives late.
    write_log(spark, log, [("raw.listings", 0, 0, listing_message(1, "2025-09-12", "2", "$200.00"))])
    write_log(spark, log, [("raw.listings", 0, 1, listing_message(1, "2025-06-14", "1", "$100.00")),
                           ("raw.listings", 0, 2, listing_message(2, None, "1", "$50.00"))])
    write_log(spark, log, [("raw.listings", 0, 3, listing_message(2, "2025-09-12", "1", "$60.00")),
                           ("raw.listings", 0, 4, listing_message(1, "2025-09-12", "3", "$300.00"))])
    table = upsert_listings_stream(spark, LogSource(log, max_files_per_trigger=1), f"{out}/t", f"{out}/p")
    got = {r["listing_id"]: str(r["price"]) for r in table.read().collect()}
    assert got == {1: "300.00", 2: "60.00"}
    # Merging the same rows again changes nothing.
    rows = latest_listing_rows(decode_messages(read_log(spark, log), keys))
    table.merge(rows)
    assert {r["listing_id"]: str(r["price"]) for r in table.read().collect()} == got


def test_drain_reads_a_published_log(spark, scratch):
    log, out = fresh(scratch, "log"), fresh(scratch, "out")
    reviews = spark.createDataFrame(
        [("1", "10", "2025-01-01", "5", "guest", "fine"), ("2", "11", "2025-01-02", "6", "other", None)],
        ", ".join(f"{c} string" for c in REVIEW_KEYS),
    )
    calendar = spark.createDataFrame([("1", "2025-10-01", "t")], "listing_id string, date string, available string")
    publish(spark, log, {"raw.reviews": reviews, "raw.calendar": calendar})
    publish(spark, log, {"raw.reviews": reviews})
    sinks = drain_topics(spark, LogSource(log), {"raw.reviews": "r", "raw.calendar": "c"},
                         lambda t: f"{out}/{t}", lambda t: f"{out}/p/{t}")
    assert spark.read.parquet(sinks["raw.reviews"]).count() == 4
    assert [tuple(r) for r in spark.read.parquet(sinks["raw.calendar"]).collect()] == [("1", "2025-10-01", "t")]


def _log(spark, path, rows, mode="append"):
    spark.createDataFrame(rows, "topic string, partition int, offset long, value string").selectExpr(
        "topic", "partition", "offset", "timestamp_ntz'2025-09-12 10:00:00' as ts", "value"
    ).coalesce(1).write.mode(mode).parquet(path)


@pytest.mark.parametrize("bad", ["", " ", '{"a": "1"} tail', '{"a": "1"}{"a": "2"}', '[{"a": "1"}]', '"text"', "null"])
def test_anything_but_one_object_fails(spark, bad):
    with pytest.raises(Exception):
        decode_messages(spark.createDataFrame([(bad,)], "value string"), ["a"]).collect()


def test_a_null_value_is_a_row_of_nulls(spark):
    rows = decode_messages(spark.createDataFrame([(None,), ('{"a": "1"}',)], "value string"), ["a"]).collect()
    assert [r.a for r in rows] == [None, "1"]


def test_first_message_with_a_value_gives_the_keys(spark, scratch):
    path = f"{scratch}/first-value"
    _log(spark, path, [("t", 0, 0, None), ("t", 0, 1, '{"b": "1", "a": "2"}'), ("u", 0, 0, "no object"), ("u", 0, 1, '{"a": "1"}')])
    log = spark.read.parquet(path)
    assert first_message_keys(log, "t") == ["b", "a"]
    with pytest.raises(ValueError):
        first_message_keys(log, "u")


def test_an_old_file_that_arrives_late_is_read(spark, scratch):
    import glob
    import os
    import time

    from lodgeflow.sources.topic_log import stream_log

    path, sink = f"{scratch}/late-log", f"{scratch}/late-sink"

    def drain():
        query = stream_log(spark, path).select("value").writeStream.format("parquet").option("checkpointLocation", f"{scratch}/late-progress")
        query.trigger(availableNow=True).start(sink).awaitTermination()
        return sorted(r.value for r in spark.read.parquet(sink).collect())

    _log(spark, path, [("t", 0, 0, "first")])
    assert drain() == ["first"]
    before = set(glob.glob(f"{path}/part-*"))
    _log(spark, path, [("t", 0, 1, "second")])
    for late in set(glob.glob(f"{path}/part-*")) - before:
        os.utime(late, (time.time() - 10 * 86400,) * 2)
    assert drain() == ["first", "second"]
