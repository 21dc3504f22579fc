"""Cross-border flow ingestion: requests, XML responses and hourly rollups."""
