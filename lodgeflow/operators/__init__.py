"""General DataFrame operators: deduplication, quality checks and table maintenance."""
