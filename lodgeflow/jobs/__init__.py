"""Runnable jobs. Each takes a SparkSession and the folder holding the raw
Parquet tables (``listings_raw``, ``reviews_raw``, ``calendar_raw``,
``topic_messages``) and returns a DataFrame: the table a job wrote, read back,
or its report."""
