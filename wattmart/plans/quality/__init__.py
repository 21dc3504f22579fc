"""Data quality checks on the history tables: nulls, duplicates, gaps and cross-feed consistency."""
