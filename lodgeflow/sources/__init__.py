"""Readers and writers: raw tables, CSV files, the lakehouse catalog and the topic log."""
