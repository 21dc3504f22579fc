"""Streaming ingestion of XML responses into hourly flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions.clock import to_calendar_date
from wattmart.functions.exact import exact_sum
from wattmart.operators.placement import prepare_lookup
from wattmart.operators.versions import get_latest_groups
from wattmart.plans.flows.documents import points, parse_responses, skipped_responses
from wattmart.plans.flows.requests import REQUEST_KEY
from wattmart.plans.flows.rollups import hourly_totals
from wattmart.sources.schemas import (
    BORDER,
    BORDER_HOUR,
    FLOW_AMOUNTS,
    HOURLY_FLOW_COLUMNS,
)
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import cached, resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.sinks import (
    append_to_log,
    get_day_partitioned_table,
    create_foreach_batch_writer,
    replace_groups,
    set_aside,
)

FETCH_ORDER = ("fetched_at", "response_id")

_RESPONSE_HOURS_SCHEMA = f"""
    {HOURLY_FLOW_COLUMNS}, reading_count bigint, direction string,
    fetched_at timestamp_ntz, response_id bigint, request_day date, day date
"""


def get_hourly_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the hourly flows table, partitioned by day."""
    return get_day_partitioned_table(
        spark, job_dir, "hours", f"{HOURLY_FLOW_COLUMNS}, point_count bigint"
    )


def _aggregate_latest_responses(response_hours_df: DataFrame) -> DataFrame:
    """Aggregate hourly flows from each request's latest non-empty response, ignoring duplicates."""
    return (
        get_latest_groups(response_hours_df, REQUEST_KEY, FETCH_ORDER)
        .dropDuplicates([*REQUEST_KEY, "hour_utc"])
        .groupBy(*BORDER_HOUR, "day")
        .agg(
            *(exact_sum(name).alias(name) for name in FLOW_AMOUNTS),
            F.sum("reading_count").alias("point_count"),
        )
    )


def ingest_documents(feed: DataFrame, job_dir: str) -> list[DataStreamWriter]:
    """Build a writer for hourly flows in which a refetched document fully replaces the earlier one.

    Each document is parsed once, and its hourly totals are appended to a log partitioned by
    request day and event day. The two differ for readings outside the requested day, so the log's
    partitions show which days a refetch can affect and which requests contribute to them. For
    those days, only the borders in the micro-batch are recomputed.
    """
    spark = feed.sparkSession
    log_path = join_path(job_dir, "response_hours")
    log_table = Table(
        spark, log_path, _RESPONSE_HOURS_SCHEMA, partition_by=("request_day", "day")
    )
    hourly_table = get_hourly_table(spark, job_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_responses(batch_df)) as documents_df:
            set_aside(
                skipped_responses(documents_df), job_dir, "skipped_responses", batch_id
            )
            totals_df = hourly_totals(
                points(documents_df), [*REQUEST_KEY, *FETCH_ORDER]
            )
            append_to_log(
                log_table,
                totals_df.withColumn("day", to_calendar_date("hour_utc")),
                lambda df: df.distinct(),
            )

        batch_request_days = hourly_table.partitions_of(
            batch_df.select(col("request_day").alias("day"))
        )
        log_partitions = log_table.partitions()
        affected_days = {
            day
            for request_day, day in log_partitions
            if (request_day,) in batch_request_days
        }
        source_request_days = {
            request_day for request_day, day in log_partitions if day in affected_days
        }
        log_df = log_table.read_partitions(
            [
                partition
                for partition in log_partitions
                if partition[0] in source_request_days
            ]
        )
        batch_keys_df = prepare_lookup(batch_df.select(*BORDER).distinct())
        recomputed_df = _aggregate_latest_responses(
            log_df.join(batch_keys_df, batch_keys_df.columns, "left_semi")
        )
        updates_df = recomputed_df.filter(
            col("day").cast("string").isin(*affected_days)
        )
        replace_groups(
            hourly_table, [(day,) for day in affected_days], batch_keys_df, updates_df
        )

    return [create_foreach_batch_writer(feed, job_dir, process_batch)]


def stream_flow_xml_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Ingest XML flow responses as they arrive, replacing earlier documents when refetched."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "flow_documents")
    run_stream(
        spark,
        input_dir,
        ["flow_responses"],
        ingest_documents,
        job_dir,
        batches,
        follow_seconds,
    )
    return get_hourly_table(spark, job_dir).read_or_empty().drop("day")


JOBS = (stream_flow_xml_ingest,)
