"""Jobs that commit in steps: what stands, and what stays as it was, when one of them can't go on."""

from __future__ import annotations

import json
import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from lodgeflow.jobs import refresh, schedule, silver, streams
from lodgeflow.operators.maintenance import KeyedTable
from lodgeflow.plans.pipeline import MARTS
from lodgeflow.sources.commit_log import CommitLog
from lodgeflow.sources.lakehouse import Lakehouse
from lodgeflow.sources.raw import RAW_COLUMNS, RAW_TABLES, read_bronze, read_table
from lodgeflow.sources.topic_log import TOPIC_OF_TABLE, read_log
from lodgeflow.streaming.ingest import LogSource

SILVER = ("stg_listings", "stg_reviews", "stg_calendar")


def fresh(scratch, kind):
    return f"{scratch}/{kind}-{uuid.uuid4().hex[:8]}"


def held(spark):
    """Rows of all nine tables."""
    names = [("bronze", t) for t in RAW_TABLES] + [("silver", t) for t in SILVER] + [("gold", t) for t in MARTS]
    return {name: spark.table(f"{layer}.{name}").count() for layer, name in names}


def append(spark, log, topic, value):
    row = spark.createDataFrame([(topic, 9, 10**15, value)], "topic string, partition int, offset long, value string")
    row.withColumn("ts", F.localtimestamp()).write.mode("append").partitionBy("topic").parquet(log)


def test_a_second_run_publishes_the_files_again(spark, tiny_dir, scratch):
    log = fresh(scratch, "topics")
    rows = {t: read_table(spark, tiny_dir, t).count() for t in RAW_TABLES}
    for run in (1, 2):
        report = {r.table_name: (r.layer, r.row_count) for r in schedule.scheduled_run(spark, tiny_dir, log).collect()}
        assert len(report) == 12
        assert all(report[TOPIC_OF_TABLE[t]] == ("topic", n) and report[t] == ("bronze", run * n) for t, n in rows.items())
        assert {name: n for name, (layer, n) in report.items() if layer != "topic"} == held(spark)


def test_a_failing_step_ends_the_run(spark, tiny_dir, scratch):
    log = fresh(scratch, "topics")
    schedule.scheduled_run(spark, tiny_dir, log)
    before, sent = held(spark), read_log(spark, log).count()
    # A made-up listing whose id silver can't convert: bronze takes it, silver stops.
    append(spark, log, "raw.listings", json.dumps(dict.fromkeys(RAW_COLUMNS["listings_raw"], "") | {"id": "x1"}))
    with pytest.raises(Exception, match="x1"):
        schedule.scheduled_run(spark, tiny_dir, log)
    after = held(spark)
    assert read_log(spark, log).count() == 2 * sent + 1
    assert after["listings_raw"] == 2 * before["listings_raw"] + 1
    assert {t: after[t] for t in (*SILVER, *MARTS)} == {t: before[t] for t in (*SILVER, *MARTS)}
    # An unreadable message: already the second step stops.
    append(spark, log, "raw.reviews", "no record")
    with pytest.raises(Exception):
        schedule.scheduled_run(spark, tiny_dir, log, first="consume")
    assert held(spark) == after
    # Once the cause is gone, the later steps can be run alone.
    Lakehouse(spark).replace("bronze", "listings_raw", spark.table("bronze.listings_raw").where("id <> 'x1'"))
    report = schedule.scheduled_run(spark, tiny_dir, log, first="silver").collect()
    assert [r.layer for r in report] == ["silver"] * 3 + ["gold"] * 3
    assert spark.table("silver.stg_reviews").count() == 2 * before["stg_reviews"]


def review(**changes):
    record = {"listing_id": "1", "id": "2", "date": "2025-01-01", "reviewer_id": "3", "reviewer_name": "A", "comments": "a\tb"} | changes
    return json.dumps({k: v for k, v in record.items() if v != "absent"})


# Made-up messages, each with the reason why it is set aside (None: it becomes a bronze row).
MESSAGES = [
    (review(), None),
    (review(comments=""), None),
    (review(comments=5), None),
    (f" {review()}\n", None),
    (None, "unreadable"),
    ("", "unreadable"),
    ("null", "unreadable"),
    ("[]", "unreadable"),
    (f"[{review()}]", "unreadable"),
    (review() + review(), "unreadable"),
    (f"{review()},{review()}", "unreadable"),
    (review() + "]", "unreadable"),
    (review() + "] x", "unreadable"),
    (review()[:-1], "unreadable"),
    (review().replace('"', "'"), "unreadable"),
    (review(null=["x"]), "too long"),
    (review(null=["x"], id="absent"), "too long"),
    (review(id="absent"), "too short"),
    (review(comments=None), "too short"),
    ("{}", "too short"),
]


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_each_message_ends_in_one_of_two_places(spark, scratch, files_per_batch):
    log = fresh(scratch, "log")
    rows = [("raw.reviews", i % 2, i, value) for i, (value, _) in enumerate(MESSAGES)] * 2
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, value string")
    table.withColumn("ts", F.localtimestamp()).repartition(3).write.parquet(log)
    Lakehouse(spark).replace("bronze", "calendar_raw", spark.createDataFrame([("kept",)], "listing_id string"))
    aside = streams.quarantine_refresh(spark, LogSource(log, max_files_per_trigger=files_per_batch)).collect()
    want = [("raw.reviews", i % 2, i, reason, value) for i, (value, reason) in enumerate(MESSAGES) if reason]
    assert sorted(map(tuple, aside), key=lambda r: r[2]) == sorted(want * 2, key=lambda r: r[2])
    bronze = spark.table("bronze.reviews_raw")
    assert bronze.columns == RAW_COLUMNS["reviews_raw"]
    assert sorted(str(r.comments) for r in bronze.collect()) == sorted(["a b", "None", "5", "a b"] * 2)
    assert spark.table("bronze.calendar_raw").first().listing_id == "kept"


def test_quarantine_keeps_every_message_of_the_log(spark, odd_dir):
    aside = streams.topic_quarantine(spark, odd_dir).groupBy("topic").count().collect()
    aside = {r.topic: r["count"] for r in aside}
    for r in streams.folder_log(odd_dir).batch(spark).groupBy("topic").count().collect():
        table = {v: k for k, v in TOPIC_OF_TABLE.items()}[r.topic]
        assert spark.table(f"bronze.{table}").count() + aside.get(r.topic, 0) == r["count"]


def test_blanks_stop_silver_but_not_bronze(spark, tiny_dir, odd_dir, scratch):
    refresh.batch_refresh(spark, odd_dir)
    before = held(spark)
    report = {r.table_name: r for r in refresh.keep_empty_refresh(spark, tiny_dir).collect()}
    assert len(report) == 9 and all(report[t].replaced and report[t].row_count == read_table(spark, tiny_dir, t).count() for t in RAW_TABLES)
    assert not any(report[t].replaced or report[t].row_count is not None for t in (*SILVER, *MARTS))
    blocking = {
        "stg_listings": ("id", ["id", "host_id", "latitude", "longitude", "accommodates", "minimum_nights", "maximum_nights", "number_of_reviews"]),
        "stg_reviews": ("date", ["listing_id", "id", "reviewer_id"]),
        "stg_calendar": ("date", ["listing_id"]),
    }
    complete = fresh(scratch, "complete")
    for table, (name, (needed, strict)) in zip(RAW_TABLES, blocking.items(), strict=True):
        kept = [r for r in read_table(spark, tiny_dir, table).collect() if r[needed]]
        assert report[name].blocking_blanks == sum(not r[c] for r in kept for c in strict)
        filled = " and ".join(f"{c} <> ''" for c in [needed, *strict])
        read_table(spark, tiny_dir, table).where(filled).write.parquet(f"{complete}/{table}.parquet")
    assert {t: n for t, n in held(spark).items() if t not in RAW_TABLES} == {t: n for t, n in before.items() if t not in RAW_TABLES}
    assert "" in {r.comments for r in spark.table("bronze.reviews_raw").collect()}
    # Without such rows all nine tables are replaced.
    report = refresh.keep_empty_refresh(spark, complete).collect()
    assert all(r.replaced and r.blocking_blanks == 0 for r in report)
    assert {r.table_name: r.row_count for r in report} == held(spark)
    assert spark.table("silver.stg_calendar").where("available is null").count() == 0


def rows_of(table):
    return sorted(map(tuple, table.read().collect()))


def test_a_merge_that_fails_changes_nothing(spark, scratch, monkeypatch):
    schema = "k long, day int, v string"
    table = KeyedTable(spark, fresh(scratch, "keyed"), "k", ["day"], buckets=4)
    assert table.read() is None
    table.merge(spark.createDataFrame([], schema))
    assert table.read() is None
    table.merge(spark.createDataFrame([(i, 1, "a") for i in range(20)], schema))
    first = rows_of(table)
    newer = spark.createDataFrame([(i, 2, "b") for i in range(10, 30)] + [(1, 0, "old"), (2, 1, "same day")], schema)
    broken = newer.withColumn("v", F.when(F.col("k") == 29, F.raise_error(F.lit("lost"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="lost"):
        table.merge(broken)
    assert rows_of(table) == first
    # All files written, but the run dies before its commit.
    monkeypatch.setattr(CommitLog, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("died")))
    with pytest.raises(RuntimeError, match="died"):
        table.merge(newer)
    monkeypatch.undo()
    assert rows_of(table) == first
    table.merge(newer)
    table.merge(newer)
    assert rows_of(table) == [(i, 1, "a") for i in range(10)] + [(i, 2, "b") for i in range(10, 30)]


def test_buckets_grow_with_the_table(spark, scratch):
    table = KeyedTable(spark, fresh(scratch, "keyed"), "k", ["day"], buckets=1, bucket_rows=10)
    for start in range(0, 100, 25):
        table.merge(spark.createDataFrame([(i, 1) for i in range(start, start + 25)], "k long, day int"))
    _, state = table.commits.latest()
    assert state["buckets"] == 8 and sum(state["rows"].values()) == 100
    assert rows_of(table) == [(i, 1) for i in range(100)]


def test_a_publication_cut_off_halfway_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    lake = Lakehouse(spark, fresh(scratch, "lake"))
    for name in ("cut_a", "cut_b"):
        lake.replace("bronze", name, spark.range(1))

    class Died(BaseException):
        """Stands for a driver that is gone: nothing after it runs."""

    def die(self, table, path):
        self.spark.sql(f"DROP TABLE {table.qualified}")
        raise Died

    monkeypatch.setattr(Lakehouse, "_point", die)
    with pytest.raises(Died):
        with lake.refresh() as job:
            job.stage("bronze", "cut_a", spark.range(2))
            job.stage("bronze", "cut_b", spark.range(2))
    monkeypatch.undo()
    assert not lake.exists("bronze", "cut_a")
    lake.replace("bronze", "cut_c", spark.range(1))
    assert [lake.table("bronze", name).count() for name in ("cut_a", "cut_b", "cut_c")] == [2, 2, 1]


def test_runs_that_publish_at_the_same_time_take_turns(spark, scratch, monkeypatch):
    root = fresh(scratch, "lake")
    point, halfway = Lakehouse._point, threading.Event()

    def slowly(self, table, path):
        point(self, table, path)
        if table.name == "turn_a":
            halfway.set()
            time.sleep(2)

    monkeypatch.setattr(Lakehouse, "_point", slowly)
    with ThreadPoolExecutor(1) as pool:
        slow = pool.submit(lambda: Lakehouse(spark, root).replace("bronze", "turn_a", spark.range(1)).count())
        assert halfway.wait(60)
        assert Lakehouse(spark, root).replace("bronze", "turn_b", spark.range(2)).count() == 2
        assert slow.result() == 1
    with ThreadPoolExecutor(4) as pool:
        sizes = list(pool.map(lambda n: Lakehouse(spark, root).replace("bronze", f"turn_{n}", spark.range(n)).count(), range(1, 9)))
    assert sizes == list(range(1, 9))
    assert Lakehouse(spark, root).publications.latest()[1] == {"pending": []}


def test_silver_listings_are_replaced_while_another_run_publishes(spark, tiny_dir, monkeypatch):
    point, halfway = Lakehouse._point, threading.Event()

    def slowly(self, table, path):
        point(self, table, path)
        if table.name == "turn_slow":
            halfway.set()
            time.sleep(5)

    monkeypatch.setattr(Lakehouse, "_point", slowly)
    with ThreadPoolExecutor(1) as pool:
        slow = pool.submit(lambda: Lakehouse(spark).replace("gold", "turn_slow", spark.range(1)).count())
        assert halfway.wait(60)
        expected = read_table(spark, tiny_dir, "listings_raw").where("id is not null and id <> ''").count()
        assert silver.stg_listings_job(spark, tiny_dir).count() == expected
        assert slow.result() == 1
