"""Track which files of an input table a job has ingested.

No column works as a watermark, because late-arriving rows can have any timestamp.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattmart.sources.schemas import INPUT_SCHEMAS
from wattmart.sources.tables import table_path
from wattmart.storage.files import literal_pattern
from wattmart.storage.parquet import create_literal_df

INPUT_FILE_SCHEMA = "path string, size bigint, modified bigint"


class InputFile(NamedTuple):
    """One version of a file. A file overwritten in place is treated as a new file."""

    path: str
    size: int
    modified: int


def list_input_files(spark: SparkSession, input_dir: str, name: str) -> set[InputFile]:
    """List an input table's current files without opening them."""
    files_df = spark.read.format("binaryFile").load(table_path(input_dir, name))
    return collect_files(with_input_file(files_df.select()))


def collect_files(df: DataFrame) -> set[InputFile]:
    """Collect the files referenced by ``df``. The set is no larger than a scan's file listing."""
    return {InputFile(*row) for row in df.select(*InputFile._fields).collect()}


def with_input_file(df: DataFrame) -> DataFrame:
    """Add the ``InputFile`` metadata columns. ``df`` must come directly from a file scan."""
    return df.select(
        "*",
        expr("url_decode(replace(_metadata.file_path, '+', '%2B')) AS path"),
        expr("_metadata.file_size AS size"),
        expr("unix_millis(_metadata.file_modification_time) AS modified"),
    )


def read_input_files(
    spark: SparkSession, input_dir: str, name: str, some: Collection[InputFile]
) -> DataFrame:
    """Read the given subset of an input table's files."""
    if not some:
        return create_literal_df(spark, [], INPUT_SCHEMAS[name])
    paths = sorted(file.path for file in some)
    reader = spark.read.schema(INPUT_SCHEMAS[name])
    if f"/{name}.parquet/" in paths[0]:
        reader = reader.option("basePath", table_path(input_dir, name))
    return reader.parquet(*map(literal_pattern, paths))
