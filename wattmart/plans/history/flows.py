"""Load ingestion runs into the flow history and compact it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, month, year

from wattmart.functions.clock import to_calendar_date
from wattmart.operators.expectations import Expectations
from wattmart.operators.placement import broadcast_if_small
from wattmart.operators.versions import newest, upsert_groups
from wattmart.plans.flows.documents import parse_responses, skipped_responses
from wattmart.plans.flows.ingest import aggregate_hourly_flows_by_run
from wattmart.plans.history.journal import LoadJournal, filter_by_ids
from wattmart.sources.schemas import (
    BORDER,
    BORDER_HOUR,
    FLOW_AMOUNTS,
    HOURLY_FLOW_COLUMNS,
)
from wattmart.sources.tables import read_table, read_tables
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table, store
from wattmart.storage.workspace import cached, checkpoint_df, resolve_output_dir

log = logging.getLogger(__name__)

# The current row for a border-hour is the one that sorts highest by these columns.
REVISION_ORDER = ("loaded_at", *FLOW_AMOUNTS)

FLOW_HISTORY_SCHEMA = f"""
    {HOURLY_FLOW_COLUMNS}, source_run_id bigint, source_started_at timestamp_ntz, day date
"""


def current_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per border-hour, counting input rows in ``source_rows``."""
    return newest(flows, BORDER_HOUR, REVISION_ORDER, source_rows=count("*"))


def read_current_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the flow history and deduplicate it with ``current_flows``."""
    return current_flows(read_table(spark, input_dir, "flow_hours"))


def flow_history_table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the flow history table, partitioned by day."""
    path = join_path(warehouse_dir, "flow_history")
    return Table(
        spark, path, FLOW_HISTORY_SCHEMA, partition_by=("day",), sort_by=("zone_id",)
    )


def run_journal(spark: SparkSession, warehouse_dir: str) -> LoadJournal:
    """Return the journal of loaded runs and their response counts at load time."""
    columns = "run_id bigint, started_at timestamp_ntz, responses bigint"
    return LoadJournal(spark, warehouse_dir, "flow_loads", columns)


def seed_history(flows: DataFrame, warehouse_dir: str) -> None:
    """Seed the history table from hourly flows if it does not exist yet."""
    history = flow_history_table(flows.sparkSession, warehouse_dir)
    if not history.exists():
        metadata_columns = {
            "source_run_id": lit(None).cast("bigint"),
            "source_started_at": lit(None).cast("timestamp_ntz"),
            "day": to_calendar_date("hour_utc"),
        }
        history.overwrite(flows.withColumns(metadata_columns))


def apply_runs(runs: DataFrame, responses: DataFrame, warehouse_dir: str) -> None:
    """Upsert new runs, and runs with new responses, into the history table.

    A run replaces each border-day it has rows for, unless a run that started later already
    replaced it. Only the affected day partitions are rewritten. Rows record their source run, so
    all runs merge in one pass, and the merge is order-independent and idempotent on restart.
    """
    spark = runs.sparkSession
    history = flow_history_table(spark, warehouse_dir)
    journal = run_journal(spark, warehouse_dir)
    history.recover()

    response_counts = responses.groupBy("run_id").agg(count("*").alias("responses"))
    pending = journal.pending(
        response_counts.join(runs.select("run_id", "started_at"), "run_id")
    )
    pending_count = pending.count()
    if not pending_count:
        log.info("No runs are waiting for %s", history.path)
        return

    start_times = broadcast_if_small(
        pending.select("run_id", "started_at"), pending_count
    )
    with cached(
        parse_responses(filter_by_ids(responses, pending, "run_id"))
    ) as documents:
        journal.quarantine(skipped_responses(documents))
        updates = checkpoint_df(
            aggregate_hourly_flows_by_run(documents)
            .join(start_times, "run_id")
            .withColumnsRenamed(
                {"run_id": "source_run_id", "started_at": "source_started_at"}
            )
            .withColumn("day", to_calendar_date("hour_utc"))
        )
    partitions = history.partitions_of(updates)
    version_columns = ["source_started_at", "source_run_id"]
    history.rewrite_partitions(
        upsert_groups(
            history.read_partitions(partitions),
            updates,
            [*BORDER, "day"],
            version_columns,
        )
    )
    journal.record(pending, partitions)
    log.info(
        "Applied %d runs to %d days of %s", pending_count, len(partitions), history.path
    )


def flow_ingest_daily_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert daily and backfill runs into the flow history, replacing the days they reload."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    seed_history(read_table(spark, input_dir, "flow_hours"), warehouse_dir)
    apply_runs(
        *read_tables(spark, input_dir, "load_runs", "flow_responses"), warehouse_dir
    )
    return (
        flow_history_table(spark, warehouse_dir).read().drop("source_started_at", "day")
    )


def flow_history_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the flow history into monthly partitions with one current row per border-hour."""
    partition_columns = {"year": year("hour_utc"), "month": month("hour_utc")}
    path = join_path(resolve_output_dir(spark, output_dir), "compact_flows")
    deduplicated = read_current_flows(spark, input_dir).withColumns(partition_columns)
    stored = store(
        deduplicated, path, partition_by=tuple(partition_columns), sort_by=("zone_id",)
    )

    uniqueness = Expectations(unique=["hour_utc"], unique_within=BORDER)
    duplicate_count = uniqueness.check(stored).first().failures
    if duplicate_count:
        raise RuntimeError(
            f"{duplicate_count} border-hours occur more than once in {path}"
        )
    return stored.select(*BORDER_HOUR, *FLOW_AMOUNTS, "loaded_at", "source_rows")


JOBS = (flow_ingest_daily_upsert, flow_history_compaction)
