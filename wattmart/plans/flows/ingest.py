"""Ingest XML responses into the hourly flow CSV consumed by the fact build and other teams."""

from __future__ import annotations

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
)

from wattmart.functions import strings_sql
from wattmart.functions.clock import to_utc_ntz
from wattmart.operators.placement import with_columns_evaluated_once
from wattmart.plans.flows.documents import (
    points,
    quarantine_responses,
    parse_responses,
    read_responses,
)
from wattmart.plans.flows.requests import resolve_day_range
from wattmart.plans.flows.rollups import hourly_totals
from wattmart.sources.schemas import BORDER, FLOW_AMOUNTS, double_columns_ddl
from wattmart.sources.tables import read_table
from wattmart.storage.csv import OFFSET_TIME_FORMAT, read_csv, write_csv
from wattmart.storage.files import join_path
from wattmart.storage.workspace import cached, resolve_output_dir

log = logging.getLogger(__name__)

FLOW_CSV_SCHEMA = f"hour_utc string, zone_id bigint, neighbor_id bigint, {double_columns_ddl(*FLOW_AMOUNTS)}"


def write_flow_csv(flows: DataFrame, csv_dir: str) -> None:
    """Overwrite ``csv_dir`` with hourly flows in the CSV interchange format."""
    write_csv(flows.select("hour_utc", *BORDER, *FLOW_AMOUNTS), csv_dir)


def read_flow_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read flow CSV files, keeping both the raw (``hour_text``) and the parsed timestamp.

    A malformed or empty timestamp fails the job, regardless of which columns are used downstream.
    """
    raw_df = read_csv(spark, csv_dir, FLOW_CSV_SCHEMA).withColumnRenamed(
        "hour_utc", "hour_text"
    )
    # to_timestamp depends on ANSI mode, and try_to_timestamp has no timestamp_ntz variant.
    timestamp_sql = f"try_to_timestamp(hour_text, {strings_sql(OFFSET_TIME_FORMAT)})"
    error_message = format_string(
        "Malformed time '%s' in %s", "hour_text", lit(csv_dir)
    )
    return (
        with_columns_evaluated_once(raw_df, hour_utc=to_utc_ntz(timestamp_sql))
        .filter(isnull(assert_true(isnotnull("hour_utc"), error_message)))
        .select(*BORDER, "hour_text", "hour_utc", *FLOW_AMOUNTS)
    )


def aggregate_hourly_flows_by_run(documents: DataFrame) -> DataFrame:
    """Sum exports and imports per border and hour, separately for each run."""
    return hourly_totals(points(documents), ["run_id", *BORDER]).drop("reading_count")


def ingest_responses(responses: DataFrame, output_dir: str) -> DataFrame:
    """Aggregate responses into hourly flows, write them to ``run_flows_csv`` and return them.

    Unusable responses are quarantined. If there are no readings, existing CSV files are left
    unchanged and an empty DataFrame is returned.
    """
    csv_dir = join_path(output_dir, "run_flows_csv")
    with cached(parse_responses(responses)) as documents:
        quarantine_responses(documents, output_dir)
        hourly_flows = aggregate_hourly_flows_by_run(documents)
        if points(documents).isEmpty():
            log.warning("No flows were collected; %s is left as it was", csv_dir)
            return hourly_flows.limit(0)
        write_csv(
            hourly_flows.sortWithinPartitions("run_id", "hour_utc", *BORDER), csv_dir
        )
    return read_csv(responses.sparkSession, csv_dir, hourly_flows.schema)


def flow_ingest_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    xml_folder: bool = False,
) -> DataFrame:
    """Ingest the XML responses of all runs and days into hourly flows, written as CSV."""
    responses = read_responses(spark, input_dir, xml_folder)
    return ingest_responses(responses, resolve_output_dir(spark, output_dir))


def flow_ingest_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    start: date | None = None,
    end: date | None = None,
    day: date | None = None,
    xml_folder: bool = False,
) -> DataFrame:
    """Ingest the XML responses for a date range into hourly flows, written as CSV.

    The range is ``[start, end)``. If either bound is missing, only ``day`` is ingested, which
    defaults to yesterday in UTC.
    """
    date_args = (start, end, day, datetime.now(UTC).date())
    from_day, to_day = resolve_day_range(
        *(lit(value).cast("date") for value in date_args)
    )
    is_in_range = (col("request_day") >= from_day) & (col("request_day") < to_day)
    responses = read_responses(spark, input_dir, xml_folder).filter(is_in_range)
    return ingest_responses(responses, resolve_output_dir(spark, output_dir))


def flow_csv_handover(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the flow history to CSV and read it back, preserving all values and timestamps."""
    csv_dir = join_path(resolve_output_dir(spark, output_dir), "flows_csv")
    write_flow_csv(read_table(spark, input_dir, "flow_hours"), csv_dir)
    return read_flow_csv(spark, csv_dir)


JOBS = (flow_ingest_runs, flow_ingest_days, flow_csv_handover)
