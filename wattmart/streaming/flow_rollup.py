"""Streaming hourly aggregation of flow readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions.clock import to_calendar_date, floor_to_hour
from wattmart.operators.placement import prepare_lookup
from wattmart.plans.flows.rollups import get_latest_readings, hourly_totals
from wattmart.sources.schemas import BORDER_HOUR, HOURLY_FLOW_COLUMNS, INPUT_SCHEMAS
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.sinks import (
    append_to_log,
    create_append_writer,
    get_day_partitioned_table,
    create_foreach_batch_writer,
    replace_groups,
)

MAX_DELAY_HOURS = 48


def is_late() -> Column:
    """Return a predicate for readings received over ``MAX_DELAY_HOURS`` after their event time."""
    return expr(f"received_at > timestamp_utc + INTERVAL {MAX_DELAY_HOURS} HOURS")


def get_hourly_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the hourly totals table, partitioned by day."""
    return get_day_partitioned_table(
        spark, job_dir, "hours", f"{HOURLY_FLOW_COLUMNS}, reading_count bigint"
    )


def roll_up_feed(feed: DataFrame, job_dir: str) -> list[DataStreamWriter]:
    """Create writers that maintain hourly totals and append late readings to a side table.

    Totals use only the latest version of each reading. A running sum can't retract a superseded
    version, so readings are appended to a day-partitioned log and the border-hours affected by
    each batch are recomputed from it. The log is deduplicated on read, so replays are idempotent.
    """
    spark = feed.sparkSession
    log_table = get_day_partitioned_table(
        spark, job_dir, "readings", INPUT_SCHEMAS["flow_readings"]
    )
    hourly_table = get_hourly_table(spark, job_dir)
    day_col = to_calendar_date("timestamp_utc")
    hour_col = floor_to_hour("timestamp_utc")

    def upsert_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        days = append_to_log(
            log_table,
            batch_df,
            lambda df: get_latest_readings(df).withColumn("day", day_col),
        )
        affected_keys_df = prepare_lookup(
            batch_df.withColumn("hour_utc", hour_col).select(*BORDER_HOUR).distinct()
        )
        log_df = log_table.read_partitions(days).withColumn("hour_utc", hour_col)
        totals_df = hourly_totals(
            get_latest_readings(
                log_df.join(affected_keys_df, affected_keys_df.columns, "left_semi")
            )
        )
        replace_groups(
            hourly_table,
            days,
            affected_keys_df,
            totals_df.withColumn("day", to_calendar_date("hour_utc")),
        )

    valid_df = feed.filter(~is_late() & isnotnull("neighbor_id"))
    return [
        create_foreach_batch_writer(
            valid_df.withColumn("day", day_col), job_dir, upsert_hourly_totals
        ),
        create_append_writer(feed.filter(is_late()), job_dir, "late_readings"),
    ]


def stream_flow_hourly_rollup(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Aggregate the flow stream into hourly totals, routing late readings to a side table."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "flow_rollup")
    run_stream(
        spark,
        input_dir,
        ["flow_readings"],
        roll_up_feed,
        job_dir,
        batches,
        follow_seconds,
    )
    return get_hourly_table(spark, job_dir).read_or_empty().drop("day")


JOBS = (stream_flow_hourly_rollup,)
