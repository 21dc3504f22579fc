"""Streaming upsert of the latest price per zone-hour from price export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions.clock import to_calendar_date
from wattmart.functions.labels import is_valid_price
from wattmart.operators.placement import prepare_lookup, repartition_across_cores
from wattmart.operators.versions import newest
from wattmart.plans.exports import lines
from wattmart.plans.exports.cleaning import (
    DELIVERY_ORDER,
    clean_prices,
    filter_home_prices,
)
from wattmart.sources.schemas import ZONE_HOUR
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import cached, resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.sinks import (
    append_to_log,
    create_append_writer,
    get_day_partitioned_table,
    create_foreach_batch_writer,
    replace_groups,
)

_PRICE_COLUMNS = (
    "zone_id bigint, interval_start_utc timestamp_ntz, price_eur_mwh double"
)
_DELIVERY_COLUMNS = "received_at timestamp_ntz, file_id bigint, line_no int"


def get_prices_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the prices table, with each zone-hour's source file ID and distinct file count."""
    columns = f"{_PRICE_COLUMNS}, source_file_id bigint, file_count bigint"
    return get_day_partitioned_table(spark, job_dir, "prices", columns)


def merge_exports(feed: DataFrame, job_dir: str) -> list[DataStreamWriter]:
    """Create writers that upsert each zone-hour's latest valid price and quarantine rejected lines.

    All valid prices are appended to a day-partitioned log, and the zone-hours affected by each
    batch are recomputed from it, keeping the most recently received price. Files are counted by
    distinct ID, so a replayed batch isn't double-counted.
    """
    spark = feed.sparkSession
    log_table = get_day_partitioned_table(
        spark, job_dir, "offers", f"{_PRICE_COLUMNS}, {_DELIVERY_COLUMNS}"
    )
    prices_table = get_prices_table(spark, job_dir)

    def upsert_prices(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_prices(
            lines.split_exports(repartition_across_cores(batch_df))
        )
        valid_df = filter_home_prices(cleaned_df).filter(is_valid_price())
        with cached(
            valid_df.withColumn("day", to_calendar_date("interval_start_utc"))
        ) as new_prices_df:
            days = append_to_log(log_table, new_prices_df, lambda df: df.distinct())
            affected_keys_df = prepare_lookup(
                new_prices_df.select(*ZONE_HOUR).distinct()
            )
        latest_df = newest(
            log_table.read_partitions(days).join(
                affected_keys_df, affected_keys_df.columns, "left_semi"
            ),
            [*ZONE_HOUR, "day"],
            DELIVERY_ORDER,
            carry=["price_eur_mwh"],
            file_count=count_distinct("file_id"),
        )
        replace_groups(
            prices_table,
            days,
            affected_keys_df,
            latest_df.withColumnRenamed("file_id", "source_file_id"),
        )

    files_df = feed.withColumn("feed", lit(lines.PRICE_FEED))
    return [
        create_foreach_batch_writer(files_df, job_dir, upsert_prices),
        create_append_writer(
            lines.rejected_lines(lines.split_exports(files_df)),
            job_dir,
            "rejected_lines",
        ),
    ]


def stream_price_export_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Stream new price exports and upsert the most recently received price for each zone-hour."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "price_exports")
    run_stream(
        spark,
        input_dir,
        ["price_files"],
        merge_exports,
        job_dir,
        batches,
        follow_seconds,
    )
    return get_prices_table(spark, job_dir).read_or_empty().drop("day")


JOBS = (stream_price_export_upsert,)
