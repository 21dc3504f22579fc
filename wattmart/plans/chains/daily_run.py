"""Scheduled morning pipeline: ingest flows, rebuild the fact table, rebuild the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, desc, when

from wattmart.functions import alias_expressions
from wattmart.functions.exact import exact_sum
from wattmart.functions.labels import EXPORTER, IMPORTER, UNKNOWN
from wattmart.plans.history.flows import flow_history_table, flow_ingest_daily_upsert
from wattmart.plans.warehouse.build import build_warehouse
from wattmart.plans.warehouse.fact import market_fact, store_fact
from wattmart.plans.warehouse.marts import mart_table
from wattmart.sources.tables import read_tables
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table, create_literal_df
from wattmart.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# A stage takes (spark, input_dir, warehouse_dir) and returns the number of rows it stored.
Stage = Callable[[SparkSession, str, str], int]

STAGE_JOURNAL_SCHEMA = """
    run_no int, stage string, outcome string, row_count bigint, error string, ended_at timestamp
"""


def _ingest_flows(spark: SparkSession, input_dir: str, warehouse_dir: str) -> int:
    return flow_ingest_daily_upsert(spark, input_dir, warehouse_dir).count()


def _build_fact(spark: SparkSession, input_dir: str, warehouse_dir: str) -> int:
    generation, prices = read_tables(
        spark, input_dir, "generation_hours", "price_hours"
    )
    flows = flow_history_table(spark, warehouse_dir).read()
    return store_fact(market_fact(generation, prices, flows), warehouse_dir).total_rows


def _build_models(spark: SparkSession, input_dir: str, warehouse_dir: str) -> int:
    return build_warehouse(spark, warehouse_dir)["hourly_mart"].count()


STAGES: Mapping[str, Stage] = {
    "flow_ingestion": _ingest_flows,
    "fact_build": _build_fact,
    "warehouse_build": _build_models,
}


def stage_journal(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the journal table, with one 'succeeded' or 'failed' row per stage attempt."""
    return Table(
        spark, join_path(warehouse_dir, "journal", "stages"), STAGE_JOURNAL_SCHEMA
    )


def run_stages(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str,
    stages: Mapping[str, Stage] = STAGES,
) -> None:
    """Run the stages in order, stopping at the first failure.

    If the previous run is incomplete, resume it from its first incomplete stage.
    """
    journal = stage_journal(spark, warehouse_dir)
    run_no, completed_stages = 1, set()
    if journal.exists():
        succeeded_stages = collect_set(
            when(col("outcome") == "succeeded", col("stage"))
        )
        runs = journal.read().groupBy("run_no").agg(succeeded_stages)
        run_no, completed_stages = runs.orderBy(desc("run_no")).first()
        if stages.keys() <= set(completed_stages):
            run_no, completed_stages = run_no + 1, set()

    def record_attempt(stage: str, outcome: str, **details) -> None:
        now = datetime.now(UTC)
        entry = {
            "run_no": run_no,
            "stage": stage,
            "outcome": outcome,
            "ended_at": now,
            **details,
        }
        journal.append(create_literal_df(spark, [entry], journal.schema))
        log.info("Run %d: %s %s %s", run_no, stage, outcome, details)

    for name, stage in stages.items():
        if name in completed_stages:
            continue
        try:
            row_count = stage(spark, input_dir, warehouse_dir)
        except Exception as error:
            record_attempt(name, "failed", error=f"{type(error).__name__}: {error}")
            raise
        record_attempt(name, "succeeded", row_count=row_count)


def build_daily_overview(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Join daily renewable share and price with hourly trade aggregated by zone and date."""
    keys = ["zone_id", "date"]
    positions = {
        "exporter_hours": EXPORTER,
        "importer_hours": IMPORTER,
        "unknown_hours": UNKNOWN,
    }
    counts = {
        name: f"count_if(trade_position = '{label}')"
        for name, label in positions.items()
    }
    net_flow = exact_sum("net_flow_mwh").alias("net_flow_mwh")
    daily_trade = hourly.groupBy(keys).agg(*alias_expressions(**counts), net_flow)
    averages = daily.select(
        *keys, "hour_count", "avg_renewable_share_pct", "avg_price_eur_mwh"
    )
    return averages.join(daily_trade, keys)


def daily_run_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run flow ingestion, fact build and warehouse build in order, resuming an interrupted run."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    run_stages(spark, input_dir, warehouse_dir)
    hourly = mart_table(spark, warehouse_dir, "hourly_mart").read()
    return build_daily_overview(
        hourly, mart_table(spark, warehouse_dir, "daily_mart").read()
    )


JOBS = (daily_run_end_to_end,)
