"""Batch jobs, organized by subject area.

Each module defines DataFrame transformations, followed by the jobs that run them. A job takes
a SparkSession and the directory of the input tables and returns its result. Jobs that write
output also take ``output_dir``; if it is omitted, they write to a new directory under
``spark.checkpoint.dir``.

A ``.sql`` file next to a module is an independent reference implementation of a job in DuckDB
SQL. The tests compare the two results.
"""
