"""Structured Streaming ingestion from the topic log into bronze and silver."""
