"""Hourly rollups of flow readings by border and by zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, isnotnull, zeroifnull

from wattmart.functions.clock import floor_to_hour
from wattmart.functions.exact import exact_mean, exact_sum, nan_as_null
from wattmart.functions.labels import EXPORT_PREFIX, trade_position
from wattmart.operators.versions import newest
from wattmart.sources.schemas import BORDER, FLOW_AMOUNTS
from wattmart.sources.tables import read_table

# Split flow_mwh into export and import amounts by direction. NaN is treated as null.
_EXPORTS_SQL = (
    f"if(startswith(direction, '{EXPORT_PREFIX}'), nanvl(flow_mwh, NULL), NULL)"
)
_IMPORTS_SQL = (
    f"if(startswith(direction, '{EXPORT_PREFIX}'), NULL, nanvl(flow_mwh, NULL))"
)


def totals_by_direction() -> list[Column]:
    """Return aggregates that sum ``flow_mwh`` into exports and imports, defaulting to 0."""
    amount_exprs = zip((_EXPORTS_SQL, _IMPORTS_SQL), FLOW_AMOUNTS)
    return [zeroifnull(exact_sum(expr)).alias(name) for expr, name in amount_exprs]


def net_flow() -> Column:
    """Return exports minus imports, or null if either is null."""
    return F.expr("total_exports_mwh - total_imports_mwh")


def hourly_totals(readings: DataFrame, keys: Sequence[str] = BORDER) -> DataFrame:
    """Sum readings of any resolution per key and hour, dropping rows with null ``neighbor_id``."""
    return (
        readings.filter(isnotnull("neighbor_id"))
        .groupBy(*keys, floor_to_hour("timestamp_utc").alias("hour_utc"))
        .agg(*totals_by_direction(), count("*").alias("reading_count"))
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the last received version of each reading. A later null overrides earlier amounts."""
    valid_readings = readings.filter("neighbor_id IS NOT NULL")
    cleaned = valid_readings.withColumn("flow_mwh", nan_as_null("flow_mwh"))
    return newest(
        cleaned, [*BORDER, "direction", "timestamp_utc"], ["received_at", "flow_mwh"]
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Average the latest readings per border and hour, for quantities that measure power."""
    return (
        get_latest_readings(readings)
        .groupBy(*BORDER, floor_to_hour("timestamp_utc").alias("hour_utc"))
        .agg(
            count(F.expr(_EXPORTS_SQL)).alias("export_readings"),
            count(F.expr(_IMPORTS_SQL)).alias("import_readings"),
            exact_mean(_EXPORTS_SQL).alias("mean_export"),
            exact_mean(_IMPORTS_SQL).alias("mean_import"),
        )
    )


def aggregate_zone_trade(flows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate all hourly flow rows into exports, imports and net flow per zone and hour."""
    return (
        flows.groupBy("zone_id", "hour_utc")
        .agg(*extra_aggs, *(exact_sum(name).alias(name) for name in FLOW_AMOUNTS))
        .withColumn("net_flow_mwh", net_flow())
    )


def flow_hourly_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Roll mixed-resolution flow readings up to hourly exports and imports per neighbour."""
    return hourly_totals(read_table(spark, input_dir, "flow_readings"))


def flow_hourly_mean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Average the latest version of each flow reading per border and hour."""
    return compute_hourly_means(read_table(spark, input_dir, "flow_readings"))


def zone_hourly_trade(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum flows over all neighbours into each zone's hourly trade and trade position."""
    neighbor_count = count_distinct("neighbor_id").alias("neighbor_count")
    trade = aggregate_zone_trade(
        read_table(spark, input_dir, "flow_hours"), neighbor_count
    )
    return trade.withColumn("trade_position", trade_position("net_flow_mwh"))


JOBS = (flow_hourly_rollup, flow_hourly_mean, zone_hourly_trade)
