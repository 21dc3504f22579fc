"""Exact ranks and running totals for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit, spark_partition_id

from wattmart.storage.workspace import checkpoint_df


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Column, amount: Column
) -> DataFrame:
    """Add the ``running_total`` of an amount within each group, and its ``group_total``.

    ``order`` must be unique within a group. Rows are range-partitioned evenly, so a large group
    spans many tasks and only its per-partition totals are combined in a single task.
    """
    # Range boundaries are sampled, so checkpoint to give both uses below the same partitioning.
    partitioned = checkpoint_df(
        df.repartitionByRange(*keys, order).withColumn("range_no", spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    range_totals = partitioned.groupBy(*keys, "range_no").agg(
        F.sum(amount).alias("total")
    )
    offsets = range_totals.select(
        *keys,
        "range_no",
        (F.sum("total").over(group_window.orderBy("range_no")) - col("total")).alias(
            "offset"
        ),
        F.sum("total").over(group_window).alias("group_total"),
    )

    range_window = Window.partitionBy(*keys, "range_no").orderBy(order)
    return (
        partitioned.join(offsets, [*keys, "range_no"])
        .withColumn("running_total", col("offset") + F.sum(amount).over(range_window))
        .drop("range_no", "offset")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number`` but letting a group span many tasks."""
    numbered = with_running_total(df, keys, asc(order_col), lit(1))
    return numbered.withColumnRenamed("running_total", output_col).drop("group_total")


def compute_descending_rank_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the rank range of each distinct value within its group, in descending order.

    The result has the keys, the value, ``first_place`` and ``last_place`` (1-based) and the
    group's ``row_count``. Duplicate values are counted before the shuffle.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return with_running_total(counts, keys, desc(value_col), col("copies")).selectExpr(
        *keys,
        value_col,
        "running_total - copies + 1 AS first_place",
        "running_total AS last_place",
        "group_total AS row_count",
    )
