"""Read directories of delivered files into the delivery table schemas.

Each file becomes one row, so every export keeps its own header and every XML document stays
intact. Metadata missing from a file comes from its partition directories, and its modification
time is used as the arrival time. Empty files are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, xxhash64

from wattmart.functions.clock import to_utc_ntz


def _read_whole_files(
    spark: SparkSession, folder: str, pattern: str, partition_schema: str
) -> DataFrame:
    files_df = spark.read.schema(f"value string, {partition_schema}").text(
        folder, wholetext=True, pathGlobFilter=pattern
    )
    return files_df.select(
        "*",
        col("_metadata.file_name").alias("file_name"),
        to_utc_ntz("_metadata.file_modification_time").alias("modified_at"),
    )


def read_export_folder(
    spark: SparkSession, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read ``<folder>/zone_id=<id>/*.csv`` as rows of ``generation_files`` or ``price_files``.

    ``file_id`` is a hash of the zone and file name, so it is stable across runs.
    """
    return _read_whole_files(spark, folder, "*.csv", "zone_id bigint").select(
        xxhash64("zone_id", "file_name").alias("file_id"),
        "zone_id",
        "file_name",
        lit(time_zone).alias("time_zone"),
        col("modified_at").alias("received_at"),
        col("value").alias("csv_text"),
    )


def read_document_folder(
    spark: SparkSession, folder: str, run_id: int = 0
) -> DataFrame:
    """Read saved flow documents as the successful ``flow_responses`` of one run.

    Documents are read from ``<folder>/zone_id=<id>/neighbor_id=<id>/direction=<direction>/``. A
    date in the file name, such as ``2021-03-05.xml``, is used as ``request_day``.
    """
    request_key = ("zone_id", "neighbor_id", "direction")
    partition_schema = "zone_id bigint, neighbor_id bigint, direction string"
    file_name_date = regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0)
    return _read_whole_files(spark, folder, "*.xml", partition_schema).select(
        xxhash64(*request_key, "file_name").alias("response_id"),
        lit(run_id).cast("bigint").alias("run_id"),
        *request_key,
        file_name_date.try_cast("date").alias("request_day"),
        lit(1).alias("attempt"),
        lit(200).alias("http_status"),
        col("modified_at").alias("fetched_at"),
        col("value").alias("body"),
    )
