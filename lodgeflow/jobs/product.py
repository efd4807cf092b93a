"""The published pricing data product: CSV export and a release gate that
exports only when the declared quality metrics and schema rules all pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.jobs import inputs
from lodgeflow.operators import quality
from lodgeflow.plans import marts
from lodgeflow.sources.csv_files import read_lines, write_single_csv
from lodgeflow.sources.lakehouse import Lakehouse


def export_path(lake: Lakehouse) -> str:
    """Folder of the pricing product's CSV export (one part file)."""
    return f"{lake.root}/exports/neighbourhood_pricing"


def export_pricing(spark: SparkSession, pricing: DataFrame, path: str) -> DataFrame:
    """Write the pricing mart as one sorted CSV file and return its lines."""
    write_single_csv(spark, pricing.select(*marts.PRICING_COLUMNS), marts.pricing_order(), path)
    return read_lines(spark, path)


def pricing_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the pricing CSV export; returns ``line_no, line``."""
    lake = Lakehouse(spark)
    pricing = marts.neighbourhood_pricing(inputs.silver_listings(spark, folder))
    return export_pricing(spark, pricing, export_path(lake))


def release_checks(spark: SparkSession, pricing: DataFrame) -> DataFrame:
    """The ten release checks (three metrics, seven schema rules) as ``check, passed``."""
    metrics = quality.pricing_quality(pricing).select(F.col("metric").alias("check"), "passed")
    rules = quality.pricing_conformance(spark, pricing).select(F.col("rule").alias("check"), "passed")
    return metrics.unionByName(rules)


def release_pricing(spark: SparkSession, pricing: DataFrame, path: str) -> DataFrame:
    """Run the ten release checks on a (materialised) pricing mart and export it
    to ``path`` only when all pass; otherwise ``path`` is left as it was.
    Returns ``row_count, failed_checks, published``."""
    failed = int(release_checks(spark, pricing).agg(F.count_if(~F.col("passed")).alias("failed")).first()["failed"])
    rows = pricing.count()
    if failed == 0:
        export_pricing(spark, pricing, path)
    return spark.createDataFrame([(rows, failed, failed == 0)], "row_count bigint, failed_checks int, published boolean")


def pricing_product_release(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the mart once, then release it through the checks."""
    lake = Lakehouse(spark)
    with lake.refresh() as job:
        pricing = job.stage("gold", "neighbourhood_pricing", marts.neighbourhood_pricing(inputs.silver_listings(spark, folder)))
    return release_pricing(spark, pricing, export_path(lake))
