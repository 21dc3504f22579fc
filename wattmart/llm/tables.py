"""Read corpus tables from ``<input_dir>/<name>.parquet`` and store intermediate tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession

from wattmart.operators.placement import broadcast_if_small, repartition_across_cores
from wattmart.sources.tables import table_path
from wattmart.storage.files import ManagedDirectory, join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import get_checkpoint_dir

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(table_path(input_dir, name))


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use every core."""
    return repartition_across_cores(read_corpus_table(spark, input_dir, "documents"))


class WorkingTables:
    """Stores intermediate tables in a new subdirectory of the shared checkpoint directory.

    The tables survive executor loss. Unlike checkpoints, they are compressed, support column
    pruning and have a known size. When used as a context manager, the subdirectory is removed on exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ManagedDirectory(spark, get_checkpoint_dir(spark))
        self._numbers = count()

    def __enter__(self) -> WorkingTables:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialise a DataFrame as a new table so it is computed only once."""
        return store(df, join_path(self._folder.path, str(next(self._numbers))))

    def lookup(self, df: DataFrame) -> DataFrame:
        """Store a DataFrame and broadcast it if it has few rows. Row width must be bounded."""
        df = self.store(df)
        return broadcast_if_small(df, df.count())


def materialise(df: DataFrame) -> DataFrame:
    """Call ``WorkingTables.store`` without cleanup, for a table an operator's result depends on."""
    return WorkingTables(df.sparkSession).store(df)


def materialise_lookup(df: DataFrame) -> DataFrame:
    """Call ``WorkingTables.lookup`` without cleanup, for a table an operator's result depends on."""
    return WorkingTables(df.sparkSession).lookup(df)
