"""Streaming sinks that remain correct when Spark replays a batch after a restart."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wattmart.storage.files import join_path
from wattmart.storage.parquet import Partition, Table

# A log's day partition is compacted once this many batches have appended files to it.
MAX_LOG_WRITES = 16


def get_day_partitioned_table(
    spark: SparkSession, job_dir: str, name: str, columns: str
) -> Table:
    """Return a job's table with the given ``columns`` plus a ``day`` partition column."""
    path = join_path(job_dir, name)
    return Table(
        spark, path, f"{columns}, day date", partition_by=("day",), sort_by=("zone_id",)
    )


def append_to_log(
    log_table: Table, df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> set[Partition]:
    """Append rows to a log table and return the affected partitions.

    The log may contain duplicates, so readers must deduplicate it. Partitions that reach
    ``MAX_LOG_WRITES`` appends are compacted by applying ``deduplicate`` and rewriting them.
    """
    log_table.recover()
    log_table.append(df)
    partitions = log_table.partitions_of(df)
    if fragmented_partitions := log_table.scattered(partitions, MAX_LOG_WRITES):
        log_table.rewrite_partitions(
            deduplicate(log_table.read_partitions(fragmented_partitions))
        )
    return partitions


def replace_groups(
    table: Table,
    days: Collection[Partition],
    affected_keys_df: DataFrame,
    updates_df: DataFrame,
) -> None:
    """Replace rows matching ``affected_keys_df`` with ``updates_df`` in the given day partitions."""
    table.recover()
    unchanged_df = table.read_partitions(days).join(
        affected_keys_df, affected_keys_df.columns, "left_anti"
    )
    table.rewrite_partitions(
        unchanged_df.unionByName(updates_df.select(table.columns)), covering=days
    )


def create_foreach_batch_writer(
    df: DataFrame, job_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Create a checkpointed ``foreachBatch`` writer. ``process_batch`` must be idempotent."""
    checkpoint_dir = join_path(job_dir, "checkpoints", "main")
    return df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def create_append_writer(df: DataFrame, job_dir: str, name: str) -> DataStreamWriter:
    """Create a file sink writer that appends rows to a job's Parquet table exactly once."""
    return df.writeStream.format("parquet").options(
        path=join_path(job_dir, name),
        checkpointLocation=join_path(job_dir, "checkpoints", name),
    )


def set_aside(df: DataFrame, job_dir: str, name: str, batch_id: int) -> None:
    """Write rows to a side table's ``batch_id`` partition, overwriting it on replay."""
    path = join_path(job_dir, name, f"batch_id={batch_id}")
    Table(df.sparkSession, path, df.schema).overwrite(df.hint("rebalance"))
