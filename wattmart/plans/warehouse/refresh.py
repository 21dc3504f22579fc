"""Incremental refresh of the fact table, rebuilding only the month partitions that changed.

The checkpoint stores statistics for each history file: a row count and a checksum per month. A
refresh scans only the files not covered by the previous checkpoint, then rebuilds the months
whose totals changed. Late-arriving rows are picked up regardless of their timestamps, and
compacting the history files does not trigger a rebuild.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from wattmart.functions import alias_expressions
from wattmart.functions.exact import exact_mean, exact_sum
from wattmart.functions.labels import UNKNOWN
from wattmart.plans.warehouse.fact import fact_table, market_fact
from wattmart.sources import intake
from wattmart.sources.intake import INPUT_FILE_SCHEMA, InputFile
from wattmart.sources.tables import TIMESTAMP_RESOLUTION
from wattmart.storage.editions import SnapshotStore
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table, create_literal_df
from wattmart.storage.workspace import checkpoint_df, resolve_output_dir

log = logging.getLogger(__name__)

FIRST_LOAD_CUTOFF = datetime(2021, 1, 2)

_HOUR_COLUMNS = {
    "generation_hours": "interval_start_utc",
    "price_hours": "interval_start_utc",
    "flow_hours": "hour_utc",
}

# ``month`` is null for rows with a null hour and for rows excluded by a cutoff (``held_back``).
_FILE_STATS_SCHEMA = f"""
    table_name string, {INPUT_FILE_SCHEMA}, month int, row_count bigint, checksum bigint,
    held_back boolean, first_loaded timestamp_ntz, last_loaded timestamp_ntz
"""
_COUNTS_SCHEMA = "zone_id bigint, year int, month int, rows_before bigint"


def _month_key(year: Column, month: Column) -> Column:
    return year * 100 + month


def _month_of(time_column: str) -> Column:
    return _month_key(F.year(time_column), F.month(time_column))


class ArrivalRange(NamedTuple):
    """A range of arrival times, from ``since`` (inclusive) to ``before`` (exclusive)."""

    since: datetime
    before: datetime


class Progress:
    """Input file statistics as of the last completed refresh of the fact table."""

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self._spark = spark
        self._editions = SnapshotStore(
            spark, join_path(warehouse_dir, "journal", "fact_loads")
        )
        self.loads = self._editions.current()
        self.census = self._table(self.loads).read_or_empty()

    def record(self, file_stats: DataFrame) -> None:
        """Write the file statistics as the next checkpoint version."""
        self._table(self.loads + 1).overwrite(file_stats.hint("rebalance"))

    def _table(self, version: int) -> Table:
        return Table(self._spark, self._editions.folder(version), _FILE_STATS_SCHEMA)


def get_loaded_months(
    spark: SparkSession, warehouse_dir: str
) -> dict[int, ArrivalRange]:
    """Return the range of arrival times loaded so far, keyed by month (e.g. 202103)."""
    by_month = (
        Progress(spark, warehouse_dir)
        .census.filter("month IS NOT NULL")
        .groupBy("month")
    )
    ranges = by_month.agg(F.min("first_loaded"), F.max("last_loaded"))
    return {
        month: ArrivalRange(first, last + TIMESTAMP_RESOLUTION)
        for month, first, last in ranges.collect()
    }


def _compute_file_stats(
    spark: SparkSession,
    input_dir: str,
    name: str,
    previous_stats: DataFrame,
    before: datetime | None,
) -> DataFrame:
    """Compute one table's file statistics, reusing previous ones for fully processed files."""
    file_key = list(InputFile._fields)
    previous_stats = previous_stats.filter(col("table_name") == name)
    current_files = intake.list_input_files(spark, input_dir, name)
    processed_df = (
        previous_stats.groupBy(file_key)
        .agg(expr("NOT any(held_back) AS is_whole"))
        .filter("is_whole")
    )
    known_files = current_files & intake.collect_files(processed_df)
    known_files_df = create_literal_df(
        spark, [file._asdict() for file in known_files], INPUT_FILE_SCHEMA
    )
    reused_stats = previous_stats.join(known_files_df, file_key, "left_semi")
    if known_files == current_files:
        return reused_stats

    df = intake.read_input_files(spark, input_dir, name, current_files - known_files)
    is_deferred = expr(f"loaded_at >= TIMESTAMP_NTZ '{before}'" if before else "false")
    month = when(~is_deferred, _month_of(_HOUR_COLUMNS[name]))
    # hash() skips nulls, so include null flags to detect a value moving to another column.
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
    return reused_stats.unionByName(
        intake.with_input_file(df)
        .groupBy(lit(name).alias("table_name"), *file_key, month.alias("month"))
        .agg(
            *alias_expressions(
                row_count="count(*)", checksum=f"sum(hash({hash_inputs}))"
            ),
            *alias_expressions(
                first_loaded="min(loaded_at)", last_loaded="max(loaded_at)"
            ),
            bool_or(is_deferred).alias("held_back"),
        )
    )


def _collect_month_totals(file_stats: DataFrame) -> set[tuple]:
    by_month = file_stats.filter("month IS NOT NULL").groupBy("month", "table_name")
    return set(by_month.sum("row_count", "checksum").collect())


def refresh_fact(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    before: datetime | None = None,
) -> list[int]:
    """Rebuild the months that changed since the last refresh and return their keys.

    Rows loaded at or after ``before`` are deferred. The rebuild reads only the history files that
    contain rows for the changed months. The checkpoint is written last, so an interrupted refresh
    is safe to rerun.
    """
    checkpoint = Progress(spark, warehouse_dir)
    previous_stats = checkpoint.census
    table_stats = (
        _compute_file_stats(spark, input_dir, name, previous_stats, before)
        for name in _HOUR_COLUMNS
    )
    file_stats = checkpoint_df(reduce(DataFrame.unionByName, table_stats))
    changed_totals = _collect_month_totals(file_stats) ^ _collect_month_totals(
        previous_stats
    )
    changed_months = sorted({totals.month for totals in changed_totals})

    def read_changed_months(name: str) -> DataFrame:
        matching_stats = file_stats.filter(
            (col("table_name") == name) & col("month").isin(changed_months)
        )
        files = intake.collect_files(
            matching_stats.select(*InputFile._fields).distinct()
        )
        df = intake.read_input_files(spark, input_dir, name, files)
        df = df.filter(f"loaded_at < TIMESTAMP_NTZ '{before}'") if before else df
        return df.filter(_month_of(_HOUR_COLUMNS[name]).isin(changed_months))

    table = fact_table(spark, warehouse_dir)
    if not checkpoint.loads:
        table.overwrite(market_fact(*map(read_changed_months, _HOUR_COLUMNS)))
    elif changed_months:
        partitions = [tuple(map(str, divmod(month, 100))) for month in changed_months]
        table.replace_partitions(
            market_fact(*map(read_changed_months, _HOUR_COLUMNS)), partitions
        )
    checkpoint.record(file_stats)
    log.info("Rebuilt the fact months %s", changed_months)
    return changed_months


def _snapshot_previous_row_counts(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return row counts per zone and month at the last completed refresh, saved for retries."""
    version = Progress(spark, warehouse_dir).loads
    path = join_path(warehouse_dir, "journal", "fact_counts", f"{version:06}")
    counts_table = Table(spark, path, _COUNTS_SCHEMA)
    if not counts_table.exists():
        by_zone_month = (
            fact_table(spark, warehouse_dir).read().groupBy("zone_id", "year", "month")
        )
        counts_table.overwrite(by_zone_month.agg(count("*").alias("rows_before")))
    return counts_table.read()


def fact_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_cutoff: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Incrementally refresh the fact table and report the changes per zone and month.

    If the table doesn't exist yet, it is initialised from the rows loaded before ``first_cutoff``.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    if not Progress(spark, warehouse_dir).loads:
        refresh_fact(spark, input_dir, warehouse_dir, before=first_cutoff)

    previous_counts = _snapshot_previous_row_counts(spark, warehouse_dir)
    keys = ["zone_id", "year", "month"]
    rebuilt_months = refresh_fact(spark, input_dir, warehouse_dir)
    metrics = {
        "rows_after": count("*"),
        "avg_price_eur_mwh": exact_mean("price_eur_mwh"),
        "net_flow_mwh": exact_sum("net_flow_mwh"),
        "unknown_rows": count_if(col("trade_position") == UNKNOWN),
    }
    return (
        fact_table(spark, warehouse_dir)
        .read()
        .groupBy(*keys)
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(previous_counts, keys, "left")
        .select(
            *keys,
            _month_key(col("year"), col("month")).isin(rebuilt_months).alias("touched"),
            coalesce("rows_before", lit(0)).alias("rows_before"),
            *metrics,
        )
    )


JOBS = (fact_incremental_refresh,)
