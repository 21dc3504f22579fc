"""Readers for the input tables, each a file or directory at ``<input_dir>/<name>.parquet``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wattmart.sources.schemas import INPUT_SCHEMAS
from wattmart.storage.files import join_path

# The smallest representable difference between two timestamps.
TIMESTAMP_RESOLUTION = timedelta(microseconds=1)


def table_path(input_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_tables(spark: SparkSession, input_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, input_dir, name) for name in names]


def read_feed_stream(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from a landing directory using the named input table's schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    return reader.parquet(landing_dir)
