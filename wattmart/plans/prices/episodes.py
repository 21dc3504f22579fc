"""Find runs of consecutive hours with negative prices or low renewable generation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from wattmart.functions.exact import exact_mean
from wattmart.functions.labels import SHARE_BUCKETS
from wattmart.operators.hourly_series import find_consecutive_runs
from wattmart.plans.history.prices import read_current_prices
from wattmart.plans.statistics.regressions import (
    PRICE_COLUMN,
    SHARE_COLUMN,
    read_points,
)
from wattmart.sources.schemas import ZONE_HOUR

_EPISODE_COLUMNS = ("zone_id", "start_utc", "end_utc", "hour_count")


def find_negative_episodes(prices: DataFrame) -> DataFrame:
    """Find each maximal run of negative current prices, with its mean and its earliest minimum."""
    negative_prices = prices.filter(f"{PRICE_COLUMN} < 0").selectExpr(
        "*", f"struct({PRICE_COLUMN}, interval_start_utc) AS trough"
    )
    measures = {PRICE_COLUMN: "sum", "trough": "min"}
    return find_consecutive_runs(
        negative_prices, ["zone_id"], "interval_start_utc", measures
    ).selectExpr(
        *_EPISODE_COLUMNS,
        f"{PRICE_COLUMN} / hour_count AS avg_price_eur_mwh",
        f"trough.{PRICE_COLUMN} AS min_price_eur_mwh",
        "trough.interval_start_utc AS trough_utc",
    )


def find_low_renewable_episodes(points: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` hours in the lowest renewable share bucket.

    Duplicate rows for an hour are averaged. The hour qualifies only if all are in that bucket.
    """
    low_share_hours = (
        points.groupBy(*ZONE_HOUR)
        .agg(
            F.max(SHARE_COLUMN).alias("highest_share"),
            exact_mean(SHARE_COLUMN).alias("share"),
            exact_mean(PRICE_COLUMN).alias("price"),
            exact_mean(PRICE_COLUMN).alias("max_price_eur_mwh"),
            F.max("net_flow_mwh").alias("net_flow_mwh"),
        )
        .filter(col("highest_share") < SHARE_BUCKETS.limits[0])
        .withColumn("importer_hours", when(col("net_flow_mwh") < 0, 1).otherwise(0))
    )
    output_measures = {
        "max_price_eur_mwh": "max",
        "net_flow_mwh": "sum",
        "importer_hours": "sum",
    }
    measures = {"share": "sum", "price": "sum", **output_measures}
    runs = find_consecutive_runs(
        low_share_hours, ["zone_id"], "interval_start_utc", measures
    )
    return runs.filter(f"hour_count >= {min_hours}").selectExpr(
        *_EPISODE_COLUMNS,
        "share / hour_count AS avg_renewable_share_pct",
        "price / hour_count AS avg_price_eur_mwh",
        *output_measures,
    )


def negative_price_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every run of consecutive negative prices, with its duration and minimum price."""
    return find_negative_episodes(read_current_prices(spark, input_dir))


def low_renewable_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find sustained periods in the lowest renewable share bucket, with price and trade metrics."""
    return find_low_renewable_episodes(read_points(spark, input_dir, trade=True))


JOBS = (negative_price_episodes, low_renewable_spells)
