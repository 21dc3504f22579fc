"""Five standard analyst reports on the hourly and daily marts.

By default, each job derives its mart from the history tables. If ``warehouse`` is true, the
input is an existing warehouse and the stored mart is read instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, row_number

from wattmart.functions.exact import round_half_up, rounded_mean, rounded_stddev
from wattmart.functions.labels import season_order
from wattmart.plans.warehouse import marts
from wattmart.plans.warehouse.build import resolve_published_dir


def compare_buckets(hourly_df: DataFrame) -> DataFrame:
    """Aggregate prices and negative-price hours by zone and renewable share bucket."""
    keys = ["zone_id", "renewable_share_bucket"]
    metrics_df = hourly_df.groupBy(keys).agg(
        count("*").alias("hour_count"),
        rounded_mean("renewable_share_pct", 1).alias("avg_renewable_pct"),
        *marts.mean_min_max_aggregates("price_eur_mwh"),
        *marts.negative_price_aggregates(decimals=1),
    )
    return metrics_df.orderBy(keys)


def compare_seasons(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily metrics by zone and season, weighting each day equally."""
    metrics_df = daily_df.groupBy("zone_id", "season").agg(
        season_order("season").alias("season_order"),
        rounded_mean("avg_renewable_share_pct", 1).alias("avg_renewable_share_pct"),
        rounded_mean("avg_price_eur_mwh").alias("avg_price_eur_mwh"),
        rounded_mean("daily_wind_mwh", 0).alias("avg_daily_wind_mwh"),
        rounded_mean("daily_solar_mwh", 0).alias("avg_daily_solar_mwh"),
        F.sum("negative_price_hours").alias("total_negative_price_hours"),
    )
    return metrics_df.orderBy("zone_id", "season_order")


def compare_peak_hours(hourly_df: DataFrame) -> DataFrame:
    """Compute mean share, mean price and price standard deviation by zone, season and peak flag."""
    keys = ["zone_id", "season", "is_peak_hour"]
    metrics_df = hourly_df.groupBy(keys).agg(
        count("*").alias("hour_count"),
        rounded_mean("renewable_share_pct", 1).alias("avg_renewable_pct"),
        rounded_mean("price_eur_mwh").alias("avg_price_eur_mwh"),
        rounded_stddev("price_eur_mwh").alias("price_stddev"),
    )
    return metrics_df.orderBy(keys)


def rank_cheapest_hours(hourly_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cheapest hours for each zone.

    Spark applies the per-zone limit within each task before the shuffle.
    """
    sort_cols = (
        "price_eur_mwh",
        "interval_start_utc",
        "renewable_share_pct",
        "total_wind_mwh",
        "photovoltaics_mwh",
    )
    rank_window = Window.partitionBy("zone_id").orderBy(*map(asc_nulls_last, sort_cols))
    return (
        hourly_df.withColumn("price_rank", row_number().over(rank_window))
        .filter(col("price_rank") <= top_n)
        .select(
            "zone_id",
            "price_rank",
            "interval_start_utc",
            "season",
            "hour",
            "is_weekend",
            round_half_up("renewable_share_pct", 1).alias("renewable_share_pct"),
            round_half_up("total_wind_mwh", 0).alias("wind_mwh"),
            round_half_up("photovoltaics_mwh", 0).alias("solar_mwh"),
            round_half_up("price_eur_mwh").alias("price_eur_mwh"),
        )
    )


def compare_months(daily_df: DataFrame) -> DataFrame:
    """Aggregate daily metrics by zone and month, weighting each day equally."""
    keys = ["zone_id", "year", "month"]
    metrics_df = daily_df.groupBy(keys).agg(
        count("*").alias("days"),
        rounded_mean("avg_renewable_share_pct", 1).alias("avg_renewable_share_pct"),
        rounded_mean("avg_price_eur_mwh").alias("avg_price_eur_mwh"),
        F.sum("negative_price_hours").alias("negative_price_hours"),
    )
    return metrics_df.orderBy(keys)


def _load_hourly_mart(
    spark: SparkSession, input_dir: str, warehouse: bool
) -> DataFrame:
    if warehouse:
        return marts.mart_table(
            spark, resolve_published_dir(spark, input_dir), "hourly_mart"
        ).read()
    return marts.read_hourly(spark, input_dir)


def _load_daily_mart(spark: SparkSession, input_dir: str, warehouse: bool) -> DataFrame:
    if warehouse:
        return marts.mart_table(
            spark, resolve_published_dir(spark, input_dir), "daily_mart"
        ).read()
    return marts.summarise_days(marts.read_hourly(spark, input_dir))


def merit_order_by_bucket(
    spark: SparkSession, input_dir: str, warehouse: bool = False
) -> DataFrame:
    """Compare prices and negative-price hours across the four renewable share buckets."""
    return compare_buckets(_load_hourly_mart(spark, input_dir, warehouse))


def seasonal_patterns(
    spark: SparkSession, input_dir: str, warehouse: bool = False
) -> DataFrame:
    """Compare seasons by renewable share, price, wind, solar and negative-price hours."""
    return compare_seasons(_load_daily_mart(spark, input_dir, warehouse))


def peak_vs_off_peak(
    spark: SparkSession, input_dir: str, warehouse: bool = False
) -> DataFrame:
    """Compare peak and off-peak hours in each season by share, mean price and price volatility."""
    return compare_peak_hours(_load_hourly_mart(spark, input_dir, warehouse))


def cheapest_hours(
    spark: SparkSession, input_dir: str, warehouse: bool = False
) -> DataFrame:
    """List each zone's ten cheapest hours with their wind and solar generation."""
    return rank_cheapest_hours(_load_hourly_mart(spark, input_dir, warehouse))


def monthly_trend(
    spark: SparkSession, input_dir: str, warehouse: bool = False
) -> DataFrame:
    """Report renewable share, price and negative-price hours by month."""
    return compare_months(_load_daily_mart(spark, input_dir, warehouse))


JOBS = (
    merit_order_by_bucket,
    seasonal_patterns,
    peak_vs_off_peak,
    cheapest_hours,
    monthly_trend,
)
