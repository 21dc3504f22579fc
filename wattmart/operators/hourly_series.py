"""Consecutive runs, gap detection and lookback windows for hourly time series.

A window over a whole series would send a zone's entire history to one task. These operations
split time into blocks, process the blocks in parallel and handle the block boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lead, row_number

from wattmart.functions import alias_expressions
from wattmart.functions.clock import to_epoch_hour, from_epoch_hour

BLOCK_HOURS = 2048


def _block_sql(hour_expr: str) -> str:
    return f"floor(({hour_expr}) / {BLOCK_HOURS})"


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a time-ordered window per series and block, for rows from ``split_into_blocks``."""
    return Window.partitionBy(*keys, "block").orderBy("hour_no")


def split_into_blocks(
    df: DataFrame, time_col: str, hours_back: int, hours_ahead: int = 0
) -> DataFrame:
    """Add ``hour_no`` and ``block``, replicating boundary rows so that blocks overlap.

    A ``block_window`` frame can then extend up to ``hours_back`` and ``hours_ahead``. Replicated
    rows are flagged with ``is_lent`` and must be dropped after the window has been applied.
    """
    first_block = _block_sql(f"hour_no - {hours_ahead}")
    last_block = _block_sql(f"hour_no + {hours_back}")
    return (
        df.withColumn("hour_no", to_epoch_hour(time_col))
        .selectExpr("*", f"explode(sequence({first_block}, {last_block})) AS block")
        .selectExpr("*", f"block != {_block_sql('hour_no')} AS is_lent")
    )


def forward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, max_hours: int
) -> DataFrame:
    """Fill up to ``max_hours`` missing hours after each row with that row's values.

    ``df`` must have one row per key and hour. ``age_hours`` is the time since the source row. An
    equi-join with the result is equivalent to an as-of join with a tolerance.
    """
    block_start = f"block * {BLOCK_HOURS}"
    block_end = f"(block + 1) * {BLOCK_HOURS}"
    return (
        split_into_blocks(df, time_col, max_hours)
        .withColumn("next_no", lead("hour_no").over(block_window(keys)))
        .selectExpr(
            "*",
            f"greatest(hour_no, {block_start}) AS first_no",
            f"least(hour_no + {max_hours}, next_no - 1, {block_end} - 1) AS last_no",
        )
        .filter("first_no <= last_no")
        .selectExpr("*", "explode(sequence(first_no, last_no)) AS filled_no")
        .withColumn(time_col, from_epoch_hour("filled_no"))
        .selectExpr(*df.columns, "filled_no - hour_no AS age_hours")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], time_col: str, measures: Mapping[str, str]
) -> DataFrame:
    """Return one row per maximal run of consecutive hours, with its start, end and ``hour_count``.

    ``df`` must have one row per key and hour. ``measures`` maps columns to aggregate functions
    that can be reapplied to their own partial results: 'sum', 'min' or 'max'.
    """
    agg_exprs = {name: f"{agg_func}({name})" for name, agg_func in measures.items()}
    partial_runs = (
        df.withColumn("hour_no", to_epoch_hour(time_col))
        .withColumn("block", expr(_block_sql("hour_no")))
        .withColumn("piece", col("hour_no") - row_number().over(block_window(keys)))
        .groupBy(*keys, "block", "piece")
        .agg(
            *alias_expressions(
                first_no="min(hour_no)", hour_count="count(*)", **agg_exprs
            )
        )
    )

    # Only partial runs at a block boundary can continue into another block, so only those share
    # a window partition across blocks: at most two per block.
    end_hour = "(first_no + hour_count)"
    is_interior = f"first_no % {BLOCK_HOURS} != 0 AND {end_hour} % {BLOCK_HOURS} != 0"
    cumulative_window = Window.partitionBy(*keys, "inside_block").orderBy("first_no")
    return (
        partial_runs.selectExpr("*", f"if({is_interior}, block, NULL) AS inside_block")
        .withColumn("run", expr(end_hour) - F.sum("hour_count").over(cumulative_window))
        .groupBy(*keys, "inside_block", "run")
        .agg(
            *alias_expressions(
                first_no="min(first_no)", hour_count="sum(hour_count)", **agg_exprs
            )
        )
        .withColumns(
            {
                "start_utc": from_epoch_hour("first_no"),
                "end_utc": from_epoch_hour(end_hour),
            }
        )
        .select(*keys, "start_utc", "end_utc", "hour_count", *measures)
    )


def find_gaps(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return one row per range of missing hours between two observed hours of a series.

    Duplicate rows are allowed. Rows are aggregated into one 64-bit bitmap per key and 64 hours
    before the shuffle, which reduces a series to 137 rows per year.
    """
    covered_hours_sql = "filter(sequence(word * 64, word * 64 + 63), (hour, bit) -> getbit(bits, bit) = 1)"
    intervals_sql = """zip_with(
        covered,
        array_append(slice(covered, 2, 64), next_covered),
        (hour, next_hour) -> struct(hour + 1 AS start_no, next_hour AS end_no)
    )"""
    word_window = Window.partitionBy(*keys).orderBy("word")
    return (
        df.filter(isnotnull(time_col))
        .withColumn("hour_no", to_epoch_hour(time_col))
        .groupBy(*keys, expr("shiftright(hour_no, 6) AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(hour_no & 63))) AS bits"))
        .withColumn("covered", expr(covered_hours_sql))
        .withColumn("next_covered", expr("lead(covered[0])").over(word_window))
        .selectExpr(
            *keys,
            f"inline(filter({intervals_sql}, step -> step.start_no < step.end_no))",
        )
        .withColumns(
            {
                "gap_start_utc": from_epoch_hour("start_no"),
                "gap_end_utc": from_epoch_hour("end_no"),
            }
        )
        .selectExpr(
            *keys, "gap_start_utc", "gap_end_utc", "end_no - start_no AS missing_hours"
        )
    )
