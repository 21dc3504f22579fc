"""Helpers for controlling partitioning, broadcasting and expression evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, inline_outer, struct

from wattmart.storage.workspace import checkpoint_df

# Assumes rows with a few numeric columns: at most tens of megabytes per executor.
MAX_BROADCAST_ROWS = 500_000


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a small scan that is expensive to parse evenly across all cores.

    Compressed text expands twentyfold, so a single row group can take minutes to parse. A scan
    with at least two partitions per core is unchanged, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() < 2 * num_cores else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated exactly once per row.

    The optimizer inlines an ordinary column's expression into the filters and lambdas that use
    it, and a lambda re-evaluates it for every element. Generator outputs are never inlined.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(fields)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; otherwise allow a shuffle join."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare narrow per-group aggregates to be joined back to their source rows.

    Spark can't estimate the size of an aggregate in advance and would shuffle the large side by
    group. Checkpointing and counting the aggregate first lets a small result be broadcast instead.
    """
    df = checkpoint_df(df)
    return broadcast_if_small(df, df.count())
