"""Versioned tables that write each new snapshot to a separate directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmart.storage import files
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import get_checkpoint_dir


class SnapshotStore:
    """Snapshot directories numbered from 1. The latest one containing ``marker`` is current.

    The marker is written last, so an interrupted write leaves the previous snapshot current and
    intact. An incomplete snapshot is overwritten by the next attempt.
    """

    def __init__(
        self, spark: SparkSession, path: str, marker: str = files.SUCCESS_MARKER
    ) -> None:
        self._spark = spark
        self._path = path
        self._marker = marker

    def current(self) -> int:
        """Return the current snapshot version, or 0 if there is none."""
        marker_paths = files.glob_paths(
            self._spark, join_path(self._path, "*", self._marker)
        )
        return max((int(path.split("/")[-2]) for path in marker_paths), default=0)

    def folder(self, version: int) -> str:
        """Return the directory of a snapshot version."""
        return join_path(self._path, f"{version:06}")

    def publish(self, version: int) -> None:
        """Commit a snapshot by creating its marker, for writers that don't create one."""
        files.touch(self._spark, join_path(self.folder(version), self._marker))


class IterationStateStore:
    """Stores the latest state of an iterative algorithm in the shared checkpoint directory.

    A Spark checkpoint would propagate the plan's size estimate, which every self-join squares.
    """

    def __init__(self) -> None:
        self._folder: files.ManagedDirectory | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the stored state and read it back. ``df`` may derive from the previous state."""
        previous_dir = self._folder
        self._folder = files.ManagedDirectory(
            df.sparkSession, get_checkpoint_dir(df.sparkSession)
        )
        stored_df = store(df, self._folder.path)
        if previous_dir:
            previous_dir.remove()
        return stored_df
