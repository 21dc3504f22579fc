"""Compute daily base and peak prices in each zone's local time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from wattmart.functions.clock import (
    to_calendar_date,
    valid_time_zone_or_null,
    to_local_sql,
)
from wattmart.functions.exact import exact_mean
from wattmart.functions.labels import is_peak_hour
from wattmart.plans.history.prices import read_current_prices
from wattmart.sources.tables import read_table


def compute_base_and_peak_prices(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Average the current prices over all, peak and off-peak hours per zone and local date.

    Zones without a valid time zone fall back to UTC. DST transition days have 23 or 25 hours.
    """
    time_zones = zones.select(
        "zone_id", valid_time_zone_or_null("time_zone").alias("clock")
    )
    local_time = to_local_sql("interval_start_utc", "coalesce(clock, 'UTC')")
    return (
        prices.join(time_zones, "zone_id", "left")
        .withColumn("local_time", expr(local_time))
        .withColumn("is_peak", is_peak_hour("local_time"))
        .groupBy("zone_id", to_calendar_date("local_time").alias("local_date"))
        .agg(
            count("*").alias("hour_count"),
            count_if("is_peak").alias("peak_hours"),
            exact_mean("price_eur_mwh").alias("base_eur_mwh"),
            exact_mean("if(is_peak, price_eur_mwh, NULL)").alias("peak_eur_mwh"),
            exact_mean("if(is_peak, NULL, price_eur_mwh)").alias("off_peak_eur_mwh"),
        )
    )


def local_base_peak_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute daily base, peak and off-peak prices in each zone's local time rather than UTC."""
    zones = read_table(spark, input_dir, "market_zones")
    return compute_base_and_peak_prices(read_current_prices(spark, input_dir), zones)


JOBS = (local_base_peak_prices,)
