"""Detect outages: gaps of more than an hour in a border's live feed.

The gaps table is also the job's only state. Besides the outages, it holds two open-ended gaps per
series: one before the first reading and one after the last. New readings can only shorten, split
or close gaps, so updates are idempotent and order-independent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
)
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions import alias_expressions
from wattmart.functions.clock import to_calendar_date, to_epoch_hour, minutes_between
from wattmart.functions.exact import nan_as_null
from wattmart.sources.schemas import BORDER
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.flow_rollup import is_late
from wattmart.streaming.sinks import (
    get_day_partitioned_table,
    create_foreach_batch_writer,
)

SERIES_KEY = (*BORDER, "direction")

_GAP_COLUMNS = """
    zone_id bigint, neighbor_id bigint, direction string,
    last_seen_utc timestamp_ntz, resumed_utc timestamp_ntz
"""


def get_gaps_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the gaps table, partitioned by end date. Ongoing gaps use 9999-12-31."""
    return get_day_partitioned_table(spark, job_dir, "silences", _GAP_COLUMNS)


def update_gaps(gaps_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Return the gaps that remain after applying new readings.

    ``gaps_df`` must include every gap that ends after the earliest reading. Both inputs are
    converted to intervals in which the series was active. Readings are pre-aggregated to one
    interval per hour before the shuffle.
    """
    gap_window = Window.partitionBy(*SERIES_KEY).orderBy(asc_nulls_last("resumed_utc"))
    existing_intervals_df = (
        gaps_df.withColumn("since", lag("resumed_utc").over(gap_window))
        .filter("last_seen_utc IS NOT NULL")
        .selectExpr(*SERIES_KEY, "since", "last_seen_utc AS until")
    )
    new_intervals_df = (
        readings_df.groupBy(*SERIES_KEY, to_epoch_hour("timestamp_utc"))
        .agg(*alias_expressions(since="min(timestamp_utc)", until="max(timestamp_utc)"))
        .select(*SERIES_KEY, "since", "until")
    )

    # An interval with a null start began before the new readings and sorts first.
    interval_window = Window.partitionBy(*SERIES_KEY).orderBy("since")
    intervals_df = existing_intervals_df.unionByName(new_intervals_df).withColumns(
        {
            "heard": F.max("until").over(
                interval_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "is_last": isnull(lead("until").over(interval_window)),
        }
    )
    preceding_gap_expr = """if(
        coalesce(since > heard + INTERVAL 1 HOUR, since IS NOT NULL),
        struct(heard AS last_seen_utc, since AS resumed_utc),
        NULL
    )"""
    trailing_gap_expr = """if(
        is_last, struct(greatest(heard, until) AS last_seen_utc, NULL AS resumed_utc), NULL
    )"""
    updated_gaps_df = intervals_df.selectExpr(
        *SERIES_KEY,
        f"inline(array_compact(array({preceding_gap_expr}, {trailing_gap_expr})))",
    )
    return updated_gaps_df.withColumn(
        "day", coalesce(to_calendar_date("resumed_utc"), lit(date.max))
    )


def watch_feed(feed: DataFrame, job_dir: str) -> list[DataStreamWriter]:
    """Build a writer that updates the gaps table, ignoring late readings and missing amounts."""
    table = get_gaps_table(feed.sparkSession, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        batch_days = table.partitions_of(batch_df)
        if batch_days:
            affected_days = {
                day for day in table.partitions() if day >= min(batch_days)
            }
            updated_gaps_df = update_gaps(
                table.read_partitions(affected_days), batch_df
            )
            table.rewrite_partitions(updated_gaps_df, covering=affected_days)

    has_amount = isnotnull(nan_as_null("flow_mwh"))
    valid_df = feed.filter(~is_late() & isnotnull("neighbor_id") & has_amount)
    readings_df = valid_df.select(
        *SERIES_KEY, "timestamp_utc", to_calendar_date("timestamp_utc").alias("day")
    )
    return [create_foreach_batch_writer(readings_df, job_dir, process_batch)]


def get_outages(gaps_df: DataFrame) -> DataFrame:
    """Return the gaps bounded by two readings, with their duration in minutes."""
    closed_gaps_df = gaps_df.dropna(subset=["last_seen_utc", "resumed_utc"]).drop("day")
    return closed_gaps_df.withColumn(
        "silent_minutes", minutes_between("last_seen_utc", "resumed_utc")
    )


def stream_flow_feed_outages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Detect gaps of more than an hour in each border's live readings."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "flow_outages")
    run_stream(
        spark,
        input_dir,
        ["flow_readings"],
        watch_feed,
        job_dir,
        batches,
        follow_seconds,
    )
    return get_outages(get_gaps_table(spark, job_dir).read_or_empty())


JOBS = (stream_flow_feed_outages,)
