"""The hourly market fact table, which joins generation, prices and cross-border trade."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import dayofweek, hour, month, year

from wattmart.functions import labels, alias_expressions
from wattmart.functions.clock import to_calendar_date, to_epoch_hour
from wattmart.functions.exact import percentage
from wattmart.operators.versions import newest
from wattmart.plans.exports.cleaning import DELIVERY_ORDER
from wattmart.plans.exports.lines import HOME_PRICE_COLUMN
from wattmart.plans.flows.ingest import read_flow_csv
from wattmart.plans.flows.rollups import aggregate_zone_trade
from wattmart.plans.warehouse.descriptions import annotate_schema
from wattmart.plans.warehouse.generation import TOTALS, with_decimal_totals, with_totals
from wattmart.sources.schemas import (
    FLOW_AMOUNTS,
    RENEWABLE_SOURCES,
    SOURCES,
    ZONE_HOUR,
    double_columns_ddl,
)
from wattmart.sources.tables import read_table, read_tables
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)

HISTORY_TABLES = ("generation_hours", "price_hours", "flow_hours")

FACT_SCHEMA = f"""
    zone_id bigint, interval_start_utc timestamp_ntz,
    {double_columns_ddl(*RENEWABLE_SOURCES, *TOTALS, "price_eur_mwh", *FLOW_AMOUNTS, "net_flow_mwh")},
    date date, hour int, year int, month int, day_of_week int, is_weekend boolean,
    season string, price_band string, trade_position string
"""


def fact_table(spark: SparkSession, warehouse_dir: str) -> Table:
    """Return the fact table, partitioned by year and month and sorted like the hourly mart."""
    path = join_path(warehouse_dir, "market_fact")
    schema = annotate_schema("market_fact", FACT_SCHEMA)
    return Table(
        spark,
        path,
        schema,
        partition_by=("year", "month"),
        sort_by=ZONE_HOUR,
        ordered=True,
    )


def _with_trade(prices: DataFrame, flows: DataFrame) -> DataFrame:
    """Left join each zone-hour's trade aggregates to its prices, preserving the row count.

    Using the epoch hour as the join key forces separate shuffles for this join. That costs a
    second pass over these narrow rows, but lets AQE split a skewed zone-hour both here and in the
    generation join: skew handling only applies to joins that read directly from two shuffles.
    """
    trade = (
        aggregate_zone_trade(flows)
        .withColumn("hour_no", to_epoch_hour("hour_utc"))
        .drop("hour_utc")
    )
    return (
        prices.withColumn("hour_no", to_epoch_hour("interval_start_utc"))
        .join(trade, ["hour_no", "zone_id"], "left")
        .withColumn("trade_position", labels.trade_position("net_flow_mwh"))
        .drop("hour_no")
    )


def market_fact(
    generation: DataFrame, prices: DataFrame, flows: DataFrame | None = None
) -> DataFrame:
    """Inner join generation to valid prices on zone-hour and add calendar and label columns.

    Inputs are not deduplicated, so duplicate keys fan out. Without ``flows`` the trade columns are
    omitted, so jobs that don't need them avoid scanning the largest table. Generation totals are
    reused if already present.
    """
    valid_prices = prices.filter(labels.is_valid_price()).select(
        *ZONE_HOUR, "price_eur_mwh"
    )
    if flows is not None:
        valid_prices = _with_trade(valid_prices, flows)
    if not set(TOTALS) <= set(generation.columns):
        generation = with_totals(generation)
    generation_mix = generation.select(*ZONE_HOUR, *RENEWABLE_SOURCES, *TOTALS)
    time_column = "interval_start_utc"
    return generation_mix.join(valid_prices, [time_column, "zone_id"]).withColumns(
        {
            "date": to_calendar_date(time_column),
            "hour": hour(time_column),
            "year": year(time_column),
            "month": month(time_column),
            "day_of_week": dayofweek(time_column),
            "is_weekend": labels.is_weekend(time_column),
            "season": labels.season(f"month({time_column})"),
            "price_band": labels.COARSE_PRICE_BANDS.label("price_eur_mwh"),
        }
    )


def read_market_fact(
    spark: SparkSession, input_dir: str, trade: bool = False
) -> DataFrame:
    """Derive fact rows from the history tables, including trade columns if ``trade`` is set."""
    table_names = HISTORY_TABLES if trade else HISTORY_TABLES[:2]
    return market_fact(*read_tables(spark, input_dir, *table_names))


def unknown_trade_aggregates() -> list[Column]:
    """Return aggregates for the fact row count and the count and percentage missing flow data."""
    total_sql = "count(*)"
    unknown_sql = f"count_if(trade_position = '{labels.UNKNOWN}')"
    unknown_pct = percentage(unknown_sql, total_sql, decimals=1, half_even=True)
    return [
        *alias_expressions(total_rows=total_sql, unknown_rows=unknown_sql),
        unknown_pct.alias("unknown_pct"),
    ]


def store_fact(fact: DataFrame, warehouse_dir: str) -> Row:
    """Overwrite the fact table, then log and return its ``unknown_trade_aggregates``."""
    table = fact_table(fact.sparkSession, warehouse_dir)
    table.overwrite(fact)
    metrics = table.read().agg(*unknown_trade_aggregates()).first()
    log.info(
        "Stored %d fact rows at %s; %d (%.1f%%) have an unknown trade position",
        metrics.total_rows,
        table.path,
        metrics.unknown_rows,
        metrics.unknown_pct or 0,
    )
    return metrics


def _read_latest_deliveries(
    spark: SparkSession, path: str, measures: Sequence[str]
) -> DataFrame:
    """Read the latest delivery per zone-hour, plus all rows without a ``file_id``."""
    schema = f"""
        zone_id bigint, interval_start_utc timestamp_ntz, {double_columns_ddl(*measures)},
        received_at timestamp_ntz, file_id bigint, line_no int, column_name string
    """
    home_zone_filter = f"column_name IS NULL OR column_name = '{HOME_PRICE_COLUMN}'"
    df = spark.read.schema(schema).parquet(path).filter(home_zone_filter)
    latest_df = newest(
        df.filter("file_id IS NOT NULL"), ZONE_HOUR, DELIVERY_ORDER, measures
    )
    columns = [*ZONE_HOUR, *measures]
    return df.filter("file_id IS NULL").select(columns).union(latest_df.select(columns))


def market_fact_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    generation_table: str | None = None,
    price_table: str | None = None,
    flows_csv: str | None = None,
) -> DataFrame:
    """Join generation, prices and flows into the fact table, partitioned by year and month.

    Each source defaults to its history table in ``input_dir``. To override one, pass the path of a
    cleaned or merged Parquet table of generation or prices, or a directory of flow CSV files.
    """
    read_history = partial(read_table, spark, input_dir)
    if generation_table:
        generation = with_decimal_totals(
            _read_latest_deliveries(spark, generation_table, SOURCES)
        )
    else:
        generation = read_history("generation_hours")
    if price_table:
        prices = _read_latest_deliveries(spark, price_table, ["price_eur_mwh"])
    else:
        prices = read_history("price_hours")
    flows = read_flow_csv(spark, flows_csv) if flows_csv else read_history("flow_hours")

    warehouse_dir = resolve_output_dir(spark, output_dir)
    store_fact(market_fact(generation, prices, flows), warehouse_dir)
    return fact_table(spark, warehouse_dir).read()


JOBS = (market_fact_build,)
