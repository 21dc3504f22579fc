"""Track the batches (files or runs) loaded into a history table and the days each load changed."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from wattmart.operators.placement import broadcast_if_small
from wattmart.storage.editions import SnapshotStore
from wattmart.storage.files import join_path
from wattmart.storage.parquet import (
    Partition,
    Table,
    create_literal_df,
    materialize_sparse,
)
from wattmart.storage.workspace import checkpoint_df


class LoadJournal:
    """Commit log with one entry per completed load, listing its batches and changed days.

    ``columns`` is the DDL schema of the batch metadata, starting with the batch ID. The entry is
    written last, so an interrupted load's batches stay pending and the retry reuses its number.
    """

    def __init__(
        self, spark: SparkSession, warehouse_dir: str, name: str, columns: str
    ) -> None:
        self._spark = spark
        self._schema = f"{columns}, day date"
        self._entries = SnapshotStore(spark, join_path(warehouse_dir, "journal", name))
        self._quarantine = join_path(warehouse_dir, "quarantine", name)
        self.loads = self._entries.current()

    def applied(self) -> DataFrame:
        """Return the batches applied by all committed loads."""
        return self._read(after=0).filter("day IS NULL").drop("day")

    def days_changed(self, after: int) -> set[date]:
        """Return the days changed by loads with a number greater than ``after``."""
        return {
            day
            for day, in self._read(after).select("day").dropna().distinct().collect()
        }

    def pending(self, batches: DataFrame) -> DataFrame:
        """Return the batches that have not been applied yet, regardless of their timestamps."""
        return checkpoint_df(batches.subtract(self.applied().select(batches.columns)))

    def quarantine(self, rejected: DataFrame) -> None:
        """Write the current load's rejected rows to its own quarantine partition."""
        materialize_sparse(
            rejected, join_path(self._quarantine, f"load_no={self.loads + 1}")
        )

    def record(self, batches: DataFrame, partitions: Collection[Partition]) -> None:
        """Commit the current load by recording its batches and changed day partitions."""
        day_rows = [{"day": date.fromisoformat(day)} for day, in partitions]
        changed_days = create_literal_df(self._spark, day_rows, self._schema)
        entry = Table(self._spark, self._entries.folder(self.loads + 1), self._schema)
        entry.overwrite(
            changed_days.unionByName(batches, allowMissingColumns=True).hint(
                "rebalance"
            )
        )
        self.loads += 1

    def _read(self, after: int) -> DataFrame:
        paths = [
            self._entries.folder(load_no)
            for load_no in range(after + 1, self.loads + 1)
        ]
        if not paths:
            return create_literal_df(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows of ``df`` whose ID appears in ``ids_df``.

    The ID range filter is pushed down to the scan, which skips the bodies of earlier batches.
    """
    min_id, max_id, id_count = ids_df.agg(
        F.min(id_column), F.max(id_column), count("*")
    ).first()
    in_range_df = df.filter(col(id_column).between(min_id, max_id))
    return in_range_df.join(
        broadcast_if_small(ids_df.select(id_column), id_count), id_column, "left_semi"
    )
