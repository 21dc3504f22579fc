"""Parquet tables that let jobs retry an interrupted write without losing or duplicating rows.

Concurrent writes to the same table are not supported.
"""

from __future__ import annotations

import json
import posixpath
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmart.session import settings
from wattmart.storage import files
from wattmart.storage.files import join_path

# A partition's values as strings, in partition column order: ("2021", "3").
Partition = tuple[str, ...]

_APPLIED_MARKER = "_APPLIED"
_SCHEMA_FILE = "_schema.json"

# Consecutive ids clustered into the same files in an ordered table: ~40 MB per month of hourly data.
_IDS_PER_BLOCK = 256

# File creation dominates the cost of writing small files, so even a small write to many
# partitions is worth parallelising.
_PARTITIONED_WRITE_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}

# Table partitions are hashed to buckets, which AQE coalesces or splits into evenly sized tasks.
# With too few buckets, several partitions would hash to the same one.
_MIN_WRITE_BUCKETS = 512

# Each write task sorts its rows, which take about ten times their on-disk size in memory.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16MB"}

# By default, Spark launches one file listing task per partition.
_PARTITION_DISCOVERY_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": 16
}


class SchemaMismatchError(ValueError):
    """Raised when a table's files don't match its declared schema."""


def schema_differences(actual: StructType, expected: StructType) -> list[str]:
    """List every missing column, extra column and type mismatch between two schemas."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    expected_types = {field.name: field.dataType.simpleString() for field in expected}
    return [
        f"{name}: expected {expected_types.get(name, 'no such column')}, found {actual_types.get(name, 'none')}"
        for name in expected_types | actual_types
        if actual_types.get(name) != expected_types.get(name)
    ]


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


@dataclass
class Table:
    """A directory of Parquet files with a declared schema and layout.

    ``partition_by`` names calendar columns, so the partition list only grows with time and is
    safe to hold in driver memory. Rows are sorted by ``sort_by`` within each file. In an
    ``ordered`` table the first sort column is an id, and each id's rows within a partition are
    clustered into one file unless they don't fit.

    A ``prearranged`` table is written from a scan of another table with the same layout. Its rows
    are already clustered, so the write skips the shuffle.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    ordered: bool = False
    prearranged: bool = False

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self._struct.names

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return files.is_committed(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table, raising ``FileNotFoundError`` if it is missing or partially written."""
        if not self.exists():
            raise FileNotFoundError(f"No completely written table at {self.path}")
        return self._scan([self.path])

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return create_literal_df(self.spark, [], self._struct)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no write has committed yet."""
        return self._scan([self.path] if self.exists() else [])

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing files in any others.

        A partition that specifies only the leading columns matches all of its subpartitions, and
        a value may be a glob pattern such as ``2021-03-*``.
        """
        return self._scan(sorted(self._matching(partitions)))

    def partitions(self) -> set[Partition]:
        """Return the table's existing partitions."""
        return set(
            map(self._partition_at, self._matching([("*",) * len(self.partition_by)]))
        )

    def scattered(
        self, partitions: Collection[Partition], max_writes: int
    ) -> set[Partition]:
        """Return the given partitions that are fragmented across more than ``max_writes`` writes."""
        # Data files are named part-<task>-<write UUID>.
        data_files = map(posixpath.split, self._files_in(partitions))
        writes = {
            (directory, name.split("-", 2)[2][:36]) for directory, name in data_files
        }
        write_counts = Counter(directory for directory, _ in writes)
        return {
            self._partition_at(directory)
            for directory in write_counts
            if write_counts[directory] > max_writes
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partition values in ``rows``."""
        values_df = rows.select(*self.partition_by).distinct()
        string_values_df = values_df.selectExpr(
            *(f"string({name})" for name in self.partition_by)
        )
        return {tuple(row) for row in string_values_df.collect()}

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(self._arrange(rows), "overwrite", partitionOverwriteMode="static")
        if self._is_described:
            files.write_text(
                self.spark, join_path(self.path, _SCHEMA_FILE), self._struct.json()
            )

    def stored_schema(self) -> StructType:
        """Read the schema file of a table written with column descriptions in its metadata.

        The data files also hold the descriptions, but they omit the partition columns, and an
        empty table may have no data files.
        """
        schema_json = files.read_text(self.spark, join_path(self.path, _SCHEMA_FILE))
        return StructType.fromJson(json.loads(schema_json))

    def append(self, rows: DataFrame) -> None:
        """Append rows. This is not idempotent, so readers must tolerate duplicates from retries."""
        self._write(self._arrange(rows), "append")

    def replace_partitions(
        self, rows: DataFrame, covering: Collection[Partition] = ()
    ) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        Partitions listed in ``covering`` are truncated if they receive no rows. The rows must
        come from other tables, so that an interrupted call is safe to retry.
        """
        self._swap_in(self._arrange(rows), covering)

    def rewrite_partitions(
        self, rows: DataFrame, covering: Collection[Partition] = ()
    ) -> None:
        """Overwrite partitions like ``replace_partitions``, with rows derived from this table.

        Spark deletes a partition just before moving the new files in, and a failure in between
        would lose the only copy of its rows. The new rows are therefore first written in full
        to a staging directory, from which ``recover`` can apply them.
        """
        staging_dir = files.ManagedDirectory(self.spark, self._staging)
        staged_table = replace(self, path=staging_dir.path)
        for partition in covering:
            files.make_dirs(self.spark, staged_table._folder(partition))
        staged_table.append(rows)
        self._apply(staged_table)
        staging_dir.remove()

    def recover(self) -> None:
        """Complete an interrupted ``rewrite_partitions``. Call before reading for the next rewrite."""
        for staging_dir in files.glob_paths(self.spark, join_path(self._staging, "*")):
            staged_table = replace(self, path=staging_dir)
            marker_path = join_path(staged_table.path, _APPLIED_MARKER)
            if staged_table.exists() and not files.exists(self.spark, marker_path):
                self._apply(staged_table)
                files.touch(self.spark, marker_path)

    def check_schema(self) -> None:
        """Raise ``SchemaMismatchError`` unless the files have the declared column names and types."""
        differences = schema_differences(
            self.spark.read.parquet(self.path).schema, self._struct
        )
        if differences:
            raise SchemaMismatchError(f"{self.path}: {'; '.join(differences)}")

    @property
    def _is_described(self) -> bool:
        return any(field.metadata for field in self._struct)

    @property
    def _staging(self) -> str:
        return f"{self.path}.staged"

    def _levels(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, partition)
        )

    def _folder(self, partition: Partition) -> str:
        return join_path(self.path, self._levels(partition))

    def _partition_at(self, directory: str) -> Partition:
        segments = directory.split("/")[-len(self.partition_by) :]
        return tuple(segment.partition("=")[2] for segment in segments)

    def _matching(self, partitions: Collection[Partition], *segments: str) -> set[str]:
        if not partitions:
            return set()
        partition_glob = "{" + ",".join(map(self._levels, partitions)) + "}"
        return files.glob_paths(
            self.spark, join_path(self.path, partition_glob, *segments)
        )

    def _files_in(self, partitions: Collection[Partition]) -> set[str]:
        return self._matching(partitions, "part-*")

    def _scan(self, directories: Sequence[str]) -> DataFrame:
        if not directories:
            return self.no_rows()
        reader = self.spark.read.schema(self._struct).option("basePath", self.path)
        with settings(self.spark, _PARTITION_DISCOVERY_CONF):
            return reader.parquet(*directories).selectExpr(*self.columns)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing, avoiding both small and oversized files."""
        rows = rows.selectExpr(*self.columns)
        if self._is_described:
            rows = rows.to(self._struct)
        shuffle_keys = [*self.partition_by]
        sort_keys = [*self.partition_by, *self.sort_by]
        if self.prearranged:
            shuffle_keys = []
        elif self.ordered:
            rows = rows.selectExpr(
                "*", f"{self.sort_by[0]} DIV {_IDS_PER_BLOCK} AS id_block"
            )
            shuffle_keys.append("id_block")
        if shuffle_keys:
            shuffle_partitions = int(
                rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_buckets = max(shuffle_partitions, _MIN_WRITE_BUCKETS)
            rows = rows.hint("rebalance", num_buckets, *shuffle_keys).drop("id_block")
        return rows.sortWithinPartitions(*sort_keys) if sort_keys else rows

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        writer = rows.write.options(**files.WRITE_SUCCESS_MARKER, **options)
        write_conf = _PARTITIONED_WRITE_CONF if self.partition_by else {}
        with settings(
            rows.sparkSession, _SMALL_SPLITS_CONF if self.prearranged else write_conf
        ):
            writer.partitionBy(*self.partition_by).parquet(self.path, mode=mode)

    def _swap_in(self, rows: DataFrame, covering: Collection[Partition]) -> None:
        old_files = self._files_in(covering)
        self._write(rows, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite skips partitions that receive no rows and writes no success marker.
        for directory in set(
            map(posixpath.dirname, old_files & self._files_in(covering))
        ):
            self.no_rows().drop(*self.partition_by).write.parquet(
                directory, mode="overwrite"
            )
        files.touch(self.spark, join_path(self.path, files.SUCCESS_MARKER))

    def _apply(self, staged_table: Table) -> None:
        rows = staged_table.read().sortWithinPartitions(
            *self.partition_by, *self.sort_by
        )
        self._swap_in(rows, staged_table.partitions())


def store(rows: DataFrame, path: str, **layout) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. ``layout`` is passed to ``Table``."""
    table = Table(rows.sparkSession, path, rows.schema, **layout)
    table.overwrite(rows)
    return table.read()


def materialize_sparse(rows: DataFrame, path: str) -> DataFrame:
    """Rebalance and ``store`` a heavily filtered DataFrame, avoiding a small file per task."""
    return store(rows.hint("rebalance"), path)
