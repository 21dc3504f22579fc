"""Structured Streaming jobs that update tables incrementally as feed data arrives.

Each module has a function that builds writers from a streaming DataFrame, ready to be started
with any trigger, and a job that runs those writers on the input tables.

State that is bounded by the number of borders is kept in Spark's state store. Where a row may
belong to any day, the state is a log table partitioned by day instead, and each micro-batch
recomputes only the affected groups.
"""
