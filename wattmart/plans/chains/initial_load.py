"""Bootstrap a warehouse from raw deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmart.functions.clock import to_calendar_date
from wattmart.operators.versions import newest, get_latest_groups
from wattmart.plans.exports import cleaning, lines
from wattmart.plans.flows.documents import quarantine_responses, parse_responses
from wattmart.plans.flows.ingest import (
    aggregate_hourly_flows_by_run,
    read_flow_csv,
    write_flow_csv,
)
from wattmart.plans.warehouse.build import build_warehouse
from wattmart.plans.warehouse.data_tests import check_models
from wattmart.plans.warehouse.fact import market_fact, store_fact
from wattmart.plans.warehouse.generation import TOTALS
from wattmart.session import run_concurrently
from wattmart.sources.schemas import BORDER, SOURCES, ZONE_HOUR
from wattmart.sources.tables import read_tables
from wattmart.storage.files import join_path
from wattmart.storage.parquet import materialize_sparse
from wattmart.storage.workspace import cached, resolve_output_dir


def _load_generation(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    files = lines.read_exports(spark, input_dir, lines.GENERATION_FEED)
    generation = cleaning.store_clean_generation(files, warehouse_dir)
    return newest(
        generation, ZONE_HOUR, cleaning.DELIVERY_ORDER, carry=[*SOURCES, *TOTALS]
    )


def _load_prices(spark: SparkSession, input_dir: str, warehouse_dir: str) -> DataFrame:
    files = lines.read_exports(spark, input_dir, lines.PRICE_FEED)
    home_prices = cleaning.filter_home_prices(
        cleaning.store_clean_prices(files, warehouse_dir)
    )
    return newest(
        home_prices, ZONE_HOUR, cleaning.DELIVERY_ORDER, carry=["price_eur_mwh"]
    )


def _load_flows(spark: SparkSession, input_dir: str, warehouse_dir: str) -> DataFrame:
    runs, responses = read_tables(spark, input_dir, "load_runs", "flow_responses")
    csv_dir = join_path(warehouse_dir, "flows_csv")
    with cached(parse_responses(responses)) as documents:
        quarantine_responses(documents, warehouse_dir)
        flows_by_run = (
            aggregate_hourly_flows_by_run(documents)
            .join(runs.select("run_id", "started_at"), "run_id")
            .withColumn("day", to_calendar_date("hour_utc"))
        )
        write_flow_csv(
            get_latest_groups(flows_by_run, [*BORDER, "day"], ["started_at", "run_id"]),
            csv_dir,
        )
    return read_flow_csv(spark, csv_dir)


def initial_load_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean both exports, ingest the flows, build fact table and marts, and run the data tests.

    Overlapping deliveries are deduplicated by keeping the latest: per zone and hour for exports,
    and per border and day for flows. All outputs are overwritten, so an interrupted load is safe
    to rerun. The result is a subset of the stored hourly mart's columns.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    inputs = run_concurrently(
        spark,
        lambda: _load_generation(spark, input_dir, warehouse_dir),
        lambda: _load_prices(spark, input_dir, warehouse_dir),
        lambda: _load_flows(spark, input_dir, warehouse_dir),
    )
    store_fact(market_fact(*inputs), warehouse_dir)
    models = build_warehouse(spark, warehouse_dir)
    materialize_sparse(
        check_models(models), join_path(warehouse_dir, "reports", "data_tests")
    )
    return models["hourly_mart"].select(
        *ZONE_HOUR,
        *TOTALS,
        "price_eur_mwh",
        "net_flow_mwh",
        "trade_position",
        "is_peak_hour",
        "price_band",
        "renewable_share_bucket",
        "market_value_keur",
    )


JOBS = (initial_load_end_to_end,)
