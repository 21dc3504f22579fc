"""Storage for job results: Parquet tables, CSV directories and the shared working directory."""
