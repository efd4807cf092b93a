"""Scheduled refresh jobs over the lakehouse: full batch refresh, silver-only and
gold-only rebuilds, and the plain-SQL route that keeps blanks as ``''``.

Every job but :func:`keep_empty_refresh`, which commits layer by layer, stages all
of its tables and publishes them together, so a failure in any step (including a
value silver cannot convert) leaves every table as it was before the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import pipeline
from lodgeflow.plans.staging import SILVER_SPECS, conversion_violations, strict_blanks
from lodgeflow.sources.lakehouse import Lakehouse, Refresh
from lodgeflow.sources.raw import EMPTY_AS_NULL, EMPTY_KEPT, RAW_TABLES, read_bronze

REPORTED_VIOLATIONS = 5
GATE_SCHEMA = "layer string, table_name string, blocking_blanks bigint, replaced boolean, row_count bigint"


def batch_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tables to bronze (blanks as NULL), silver and gold; nine tables replaced."""
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        bronze = pipeline.stage_bronze(job, {t: read_bronze(spark, folder, t, EMPTY_AS_NULL) for t in RAW_TABLES})
        silver = pipeline.stage_silver(job, bronze)
        pipeline.stage_gold(job, silver)
    return pipeline.report(spark, job)


def keep_empty_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tables to bronze with blanks stored as ``''``, then silver and marts unless a blank blocks them.

    A strictly converted column (ids, coordinates, capacity, nights, review counter)
    has no value for a blank. Bronze is replaced in any case; one such blank on a row
    that silver keeps leaves all silver and gold tables as they were. Returns one row
    for each of the nine tables: blocking blanks, whether it was replaced and its rows.
    """
    lake = Lakehouse(spark)
    with lake.refresh() as loaded:
        bronze = pipeline.stage_bronze(loaded, {t: read_bronze(spark, folder, t, EMPTY_KEPT) for t in RAW_TABLES})
    blanks = {spec.name: strict_blanks(spec, bronze[spec.bronze]) for spec in SILVER_SPECS}
    done = loaded.counts()
    if not any(blanks.values()):
        with lake.refresh() as conformed:
            silver = pipeline.stage_silver(conformed, bronze)
        with lake.refresh() as built:
            pipeline.stage_gold(built, silver)
        done += conformed.counts() + built.counts()
    rows = {name: n for _, name, n in done}
    tables = [("bronze", t) for t in RAW_TABLES] + [("silver", s.name) for s in SILVER_SPECS] + [("gold", m) for m in pipeline.MARTS]
    report = [(layer, name, blanks.get(name, 0), name in rows, rows.get(name)) for layer, name in tables]
    return spark.createDataFrame(report, GATE_SCHEMA)


def rebuild_silver(spark: SparkSession) -> Refresh:
    """Rebuild the three silver tables from the stored bronze tables, whichever way those were loaded.

    Values that silver can't convert are looked for first; if there are any,
    the error lists some of them and no table is replaced.
    """
    lake = Lakehouse(spark)
    bronze = {t: lake.table("bronze", t) for t in RAW_TABLES}
    violations = [r for spec in SILVER_SPECS for r in conversion_violations(spec, bronze[spec.bronze]).limit(REPORTED_VIOLATIONS).collect()]
    if violations:
        raise ValueError("bronze values that silver cannot convert: " + "; ".join(str(r.asDict()) for r in violations))
    with lake.refresh() as job:
        pipeline.stage_silver(job, bronze)
    return job


def rebuild_gold(spark: SparkSession) -> Refresh:
    """Rebuild the three marts from the stored silver tables."""
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        pipeline.stage_gold(job, {t: lake.table("silver", t) for t in ("stg_listings", "stg_reviews", "stg_calendar")})
    return job


def silver_refresh(spark: SparkSession) -> DataFrame:
    """Rebuild silver from stored bronze; rows per table."""
    return pipeline.report(spark, rebuild_silver(spark), with_layer=False)


def gold_refresh(spark: SparkSession) -> DataFrame:
    """Rebuild the marts from stored silver; rows per table."""
    return pipeline.report(spark, rebuild_gold(spark), with_layer=False)
