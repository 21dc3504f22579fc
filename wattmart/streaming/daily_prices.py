"""Streaming daily price statistics that handle revised and late-arriving prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions.clock import to_calendar_date
from wattmart.functions.labels import negative_price_hours
from wattmart.operators.placement import prepare_lookup
from wattmart.plans.history.prices import current_prices
from wattmart.plans.warehouse.marts import mean_min_max_aggregates
from wattmart.sources.schemas import INPUT_SCHEMAS
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.sinks import (
    append_to_log,
    get_day_partitioned_table,
    create_foreach_batch_writer,
    replace_groups,
)

SUMMARY_SCHEMA = """
    zone_id bigint, date date, hour_count bigint, negative_price_hours bigint,
    avg_price_eur_mwh double, min_price_eur_mwh double, max_price_eur_mwh double
"""


def get_summary_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the daily summary table, partitioned by date."""
    return Table(
        spark, join_path(job_dir, "summary"), SUMMARY_SCHEMA, partition_by=("date",)
    )


def summarise_prices(prices_df: DataFrame) -> DataFrame:
    """Compute hour counts and the mean, min and max of the latest prices per zone and day."""
    return (
        current_prices(prices_df)
        .groupBy("zone_id", to_calendar_date("interval_start_utc").alias("date"))
        .agg(
            count("*").alias("hour_count"),
            negative_price_hours().alias("negative_price_hours"),
            *mean_min_max_aggregates("price_eur_mwh"),
        )
    )


def follow_prices(feed: DataFrame, job_dir: str) -> list[DataStreamWriter]:
    """Build a writer that recomputes the statistics for each zone and day in a micro-batch.

    Rows can arrive arbitrarily late, so a watermark can't bound the state. Prices are appended to
    a log partitioned by day instead. The log is deduplicated on read, so batch retries are safe.
    """
    spark = feed.sparkSession
    log_table = get_day_partitioned_table(
        spark, job_dir, "prices", INPUT_SCHEMAS["price_hours"]
    )
    summary_table = get_summary_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_days = append_to_log(log_table, batch_df, lambda df: df.distinct())
        batch_keys_df = prepare_lookup(
            batch_df.selectExpr("zone_id", "day AS date").distinct()
        )
        log_df = log_table.read_partitions(affected_days).withColumnRenamed(
            "day", "date"
        )
        updates_df = summarise_prices(
            log_df.join(batch_keys_df, batch_keys_df.columns, "left_semi")
        )
        replace_groups(summary_table, affected_days, batch_keys_df, updates_df)

    prices_df = feed.withColumn("day", to_calendar_date("interval_start_utc")).filter(
        isnotnull("day")
    )
    return [create_foreach_batch_writer(prices_df, job_dir, process_batch)]


def stream_daily_price_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain daily price statistics, updating them when a price is revised or arrives late."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "daily_prices")
    run_stream(
        spark,
        input_dir,
        ["price_hours"],
        follow_prices,
        job_dir,
        batches,
        follow_seconds,
    )
    return get_summary_table(spark, job_dir).read_or_empty()


JOBS = (stream_daily_price_summary,)
