"""Streaming join of the generation and price feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, isnotnull, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions.clock import to_calendar_date
from wattmart.functions.labels import COARSE_PRICE_BANDS, is_valid_price
from wattmart.plans.warehouse.generation import TOTALS, with_totals
from wattmart.sources.schemas import ZONE_HOUR, double_columns_ddl
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.sinks import create_append_writer, create_foreach_batch_writer

MAX_DELAY_HOURS = 168

_VALUE_COLUMNS = f"zone_id bigint, interval_start_utc timestamp_ntz, {double_columns_ddl(*TOTALS, 'price_eur_mwh')}"
_LOG_SCHEMA = (
    f"{_VALUE_COLUMNS}, feed string, loaded_at timestamp_ntz, day date, batch_id bigint"
)
PAIRS_SCHEMA = (
    f"{_VALUE_COLUMNS}, price_band string, complete_at timestamp_ntz, batch_id bigint"
)

_REJECTION_REASON_SQL = f"""CASE
    WHEN interval_start_utc IS NULL THEN 'no_time'
    WHEN loaded_at > interval_start_utc + INTERVAL {MAX_DELAY_HOURS} HOURS THEN 'late'
END"""


def get_pairs_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table of joined pairs, partitioned by the batch that completed them."""
    return Table(
        spark, join_path(job_dir, "pairs"), PAIRS_SCHEMA, partition_by=("batch_id",)
    )


def completed_pairs(log_df: DataFrame, batch_id: int) -> DataFrame:
    """Return the generation-price pairs whose later row arrived in the given batch."""
    generation = log_df.filter("feed = 'generation'").drop("feed", "price_eur_mwh")
    prices = log_df.filter("feed = 'price'").selectExpr(
        *ZONE_HOUR, "price_eur_mwh", "loaded_at AS priced_at", "batch_id"
    )

    def join_batches(generation_op: str, price_op: str) -> DataFrame:
        left_df = generation.filter(f"batch_id {generation_op} {batch_id}").drop(
            "batch_id"
        )
        right_df = prices.filter(f"batch_id {price_op} {batch_id}").drop("batch_id")
        return left_df.join(right_df, ["interval_start_utc", "zone_id"])

    return (
        join_batches("=", "<=")
        .unionByName(join_batches("<", "="))
        .withColumn("price_band", COARSE_PRICE_BANDS.label("price_eur_mwh"))
        .withColumn("complete_at", greatest("loaded_at", "priced_at"))
        .withColumn("batch_id", lit(batch_id))
    )


def pair_feeds(
    generation: DataFrame, prices: DataFrame, job_dir: str
) -> list[DataStreamWriter]:
    """Create writers that join generation to valid prices on zone-hour, emitting each pair once.

    Rows with a null event time or more than a week late go to a side table. The rest may arrive
    out of order and arbitrarily early, so a watermark can't safely evict them. Instead, they are
    written to a log partitioned by day and batch, and each batch is joined with the matching day
    partitions. This keeps executors stateless and lets Spark split the partition of a skewed hour.
    A replayed batch overwrites its own partitions.
    """
    spark = generation.sparkSession
    log_table = Table(
        spark, join_path(job_dir, "rows"), _LOG_SCHEMA, partition_by=("day", "batch_id")
    )
    pairs_table = get_pairs_table(spark, job_dir)

    def write_pairs(batch_df: DataFrame, batch_id: int) -> None:
        new_rows_df = batch_df.withColumns(
            {"day": to_calendar_date("interval_start_utc"), "batch_id": lit(batch_id)}
        )
        log_table.replace_partitions(new_rows_df)
        days = {(day,) for day, _ in log_table.partitions_of(new_rows_df)}
        pairs_table.replace_partitions(
            completed_pairs(log_table.read_partitions(days), batch_id)
        )

    combined_df = (
        generation.withColumn("feed", lit("generation"))
        .unionByName(prices.withColumn("feed", lit("price")), allowMissingColumns=True)
        .withColumn("reason", expr(_REJECTION_REASON_SQL))
    )
    valid_df = combined_df.filter(
        isnull("reason") & ((col("feed") == "generation") | is_valid_price())
    )
    return [
        create_foreach_batch_writer(with_totals(valid_df), job_dir, write_pairs),
        create_append_writer(
            combined_df.filter(isnotnull("reason")), job_dir, "set_aside"
        ),
    ]


def stream_generation_price_join(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Join the generation and price feeds, emitting each hour once both sides have arrived."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "market_hours")
    feed_names = ["generation_hours", "price_hours"]
    run_stream(
        spark, input_dir, feed_names, pair_feeds, job_dir, batches, follow_seconds
    )
    return get_pairs_table(spark, job_dir).read_or_empty().drop("batch_id")


JOBS = (stream_generation_price_join,)
