"""The daily schedule: publish the raw files, drain the log, rebuild silver, rebuild the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.jobs import refresh, streams
from lodgeflow.plans.pipeline import REPORT_SCHEMA
from lodgeflow.sources.lakehouse import Lakehouse
from lodgeflow.sources.raw import RAW_TABLES
from lodgeflow.streaming.ingest import LogSource

STEPS = ("publish", "consume", "silver", "gold")


def scheduled_run(spark: SparkSession, folder: str, log_path: str, first: str = "publish") -> DataFrame:
    """Run the day's four steps, each reading what the one before stored.

    ``publish`` appends every raw row to the log; ``consume`` reads the whole log,
    earlier messages included, and replaces bronze; ``silver`` and ``gold`` are
    rebuilt from the stored tables below them. Each step commits on its own. An
    error ends the run: finished steps stand, while the tables of the failed step and
    of later ones keep their contents. After mending the cause, start again from the
    failed step with ``first``, so that nothing is published twice.

    Returns ``layer, table_name, row_count`` for the steps run: messages sent for a
    topic, rows held for a table.
    """
    report = []
    for step in STEPS[STEPS.index(first) :]:
        if step == "publish":
            report += [("topic", topic, n) for topic, n in streams.publish_raw(spark, folder, log_path).sent.items()]
        elif step == "consume":
            report += consume(spark, log_path)
        elif step == "silver":
            report += refresh.rebuild_silver(spark).counts()
        else:
            report += refresh.rebuild_gold(spark).counts()
    return spark.createDataFrame(report, REPORT_SCHEMA)


def consume(spark: SparkSession, log_path: str) -> list[tuple[str, str, int]]:
    """Replace bronze from the whole log; rows that each bronze table then holds.

    A topic without messages leaves its table as it is."""
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        streams.drain_into_bronze(spark, job, LogSource(log_path), list(RAW_TABLES))
    drained = {name: n for _, name, n in job.counts()}
    return [("bronze", t, drained[t] if t in drained else lake.table("bronze", t).count()) for t in RAW_TABLES]
