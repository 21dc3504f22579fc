"""Read and write CSV directories, the interchange format for hourly flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattmart.storage import files

# Timestamps have an explicit UTC offset: '2021-03-05 13:00:00+00:00'. Nulls are empty fields.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss'+00:00'"
OFFSET_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"

_CSV_OPTIONS = {"header": True, "timestampNTZFormat": TIME_FORMAT}


def write_csv(df: DataFrame, directory: str) -> None:
    """Overwrite a directory with one CSV file per task, each with a header."""
    df.write.options(**_CSV_OPTIONS, **files.WRITE_SUCCESS_MARKER).csv(
        directory, mode="overwrite"
    )


def read_csv(
    spark: SparkSession, directory: str, schema: StructType | str
) -> DataFrame:
    """Read a directory of CSV files with an explicit schema.

    A missing directory raises ``FileNotFoundError`` immediately. A header that doesn't match the
    schema, or a malformed record, fails the job that reads it instead of producing nulls.
    """
    if not files.exists(spark, directory):
        raise FileNotFoundError(f"No CSV folder at {directory}")
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(directory)
