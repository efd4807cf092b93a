"""lodgeflow: a Spark-native bronze/silver/gold pipeline for short-term-rental data.

Raw listing, review and calendar exports (CSV files or JSON messages on a topic log)
are loaded as all-text bronze tables, conformed into typed silver tables and
aggregated into gold marts: neighbourhood pricing, host performance and monthly
availability. Quality checks, a published pricing data product, incremental
maintenance (upsert, append, month overwrite) and Structured Streaming ingestion
sit around that core. Every step is a DataFrame transformation that Spark plans,
partitions and runs on the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
