"""Price reports by season, hour of day, renewable share bucket and trade position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    try_divide,
)

from wattmart.functions import alias_expressions
from wattmart.functions.exact import exact_mean, exact_sum
from wattmart.functions.labels import negative_price_hours
from wattmart.plans.warehouse.fact import read_market_fact
from wattmart.plans.warehouse.marts import read_hourly
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import resolve_output_dir

DASHBOARD_DIMENSIONS = ("year", "season", "renewable_share_bucket", "trade_position")
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Maximum rank error of an approximate quantile, as a fraction of the row count.
QUANTILE_ERROR = 0.0002


def compute_seasonal_premium(fact_df: DataFrame) -> DataFrame:
    """Compute each zone's mean winter and summer prices and the winter premium in percent."""
    winter_price = "if(season = 'Winter', price_eur_mwh, NULL)"
    summer_price = "if(season = 'Summer', price_eur_mwh, NULL)"
    means_df = fact_df.groupBy("zone_id").agg(
        *alias_expressions(
            winter_hours=f"count({winter_price})", summer_hours=f"count({summer_price})"
        ),
        exact_mean(winter_price).alias("winter_avg_eur_mwh"),
        exact_mean(summer_price).alias("summer_avg_eur_mwh"),
    )
    ratio = try_divide("winter_avg_eur_mwh", "summer_avg_eur_mwh")
    return means_df.withColumn("premium_pct", 100 * (ratio - 1))


def compare_trade_positions(hourly_df: DataFrame) -> DataFrame:
    """Aggregate prices by zone, share bucket and trade position, adding the bucket-level mean."""
    bucket_window = Window.partitionBy("zone_id", "renewable_share_bucket")
    bucket_hours = F.sum("hour_count").over(bucket_window)
    return (
        hourly_df.groupBy("zone_id", "renewable_share_bucket", "trade_position")
        .agg(
            count("*").alias("hour_count"),
            negative_price_hours().alias("negative_price_hours"),
            exact_mean("renewable_share_pct").alias("avg_renewable_share_pct"),
            exact_mean("net_flow_mwh").alias("avg_net_flow_mwh"),
            exact_mean("price_eur_mwh").alias("avg_price_eur_mwh"),
            exact_sum("price_eur_mwh").alias("price_sum"),
        )
        .withColumns(
            {
                "bucket_avg_price_eur_mwh": F.sum("price_sum").over(bucket_window)
                / bucket_hours,
                "bucket_hours_pct": 100 * col("hour_count") / bucket_hours,
            }
        )
        .drop("price_sum")
    )


def compute_daily_profile(fact_df: DataFrame) -> DataFrame:
    """Compute exact price quartiles and mean output by zone, season, weekend flag and hour of day.

    ``percentile`` buffers a count per distinct price and merges the counts across tasks. The
    buffer stays small: a group gains one hour per day of its season, and duplicates only
    increment a count.
    """
    quartiles = F.percentile("price_eur_mwh", [0.25, 0.5, 0.75])
    return fact_df.groupBy("zone_id", "season", "is_weekend", "hour").agg(
        count("*").alias("hour_count"),
        quartiles[0].alias("p25_eur_mwh"),
        quartiles[1].alias("median_eur_mwh"),
        quartiles[2].alias("p75_eur_mwh"),
        exact_mean("price_eur_mwh").alias("avg_price_eur_mwh"),
        exact_mean("renewable_share_pct").alias("avg_renewable_share_pct"),
        exact_mean("photovoltaics_mwh").alias("avg_solar_mwh"),
        negative_price_hours().alias("negative_price_hours"),
    )


def compute_subtotals(hourly_df: DataFrame) -> DataFrame:
    """Compute market-wide metrics for every subset of the dashboard dimensions.

    Rolled-up dimensions are labelled 'ALL'. The cube expands each input row into sixteen, so
    the hourly rows are pre-aggregated per zone first.
    """
    measures = {
        "generation_mwh": "total_generation_mwh",
        "renewable_mwh": "total_renewable_mwh",
        "market_value_keur": "market_value_keur",
    }
    zone_totals_df = hourly_df.groupBy("zone_id", *DASHBOARD_DIMENSIONS).agg(
        count("*").alias("hour_count"),
        negative_price_hours().alias("negative_price_hours"),
        exact_sum("price_eur_mwh").alias("price_sum"),
        *(exact_sum(source_col).alias(name) for name, source_col in measures.items()),
    )
    cube_df = zone_totals_df.cube(*DASHBOARD_DIMENSIONS).agg(
        F.sum("hour_count").alias("hour_count"),
        count_distinct("zone_id").alias("zone_count"),
        F.sum("negative_price_hours").alias("negative_price_hours"),
        (exact_sum("price_sum") / F.sum("hour_count")).alias("avg_price_eur_mwh"),
        *(exact_sum(name).alias(name) for name in measures),
    )
    return cube_df.withColumn("year", col("year").cast("string")).fillna(
        "ALL", DASHBOARD_DIMENSIONS
    )


def estimate_price_quantiles(hourly_df: DataFrame) -> DataFrame:
    """Estimate price percentiles by season and share bucket using bounded-size sketches."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    estimates = percentile_approx("price_eur_mwh", fractions, round(1 / QUANTILE_ERROR))
    keys = ["season", "renewable_share_bucket"]
    price_by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        hourly_df.groupBy(keys)
        .agg(count("*").alias("hour_count"), estimates.alias("estimates"))
        .select("*", explode(price_by_percentile).alias("percentile", "price_eur_mwh"))
        .select(*keys, "percentile", "hour_count", "price_eur_mwh")
    )


def winter_price_premium(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute how much higher prices are in winter than in summer in each zone."""
    return compute_seasonal_premium(read_market_fact(spark, input_dir))


def merit_order_by_trade_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show how exporting or importing changes the price at a given renewable share."""
    return compare_trade_positions(read_hourly(spark, input_dir, trade=True))


def hourly_price_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report price quartiles and renewable output by hour of day, season and weekend flag."""
    return compute_daily_profile(read_market_fact(spark, input_dir))


def dashboard_subtotals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dashboard metrics by year, season, share bucket and trade position, with subtotals."""
    subtotals_df = compute_subtotals(read_hourly(spark, input_dir, trade=True))
    return store(
        subtotals_df,
        join_path(resolve_output_dir(spark, output_dir), "marts", "dashboard"),
    )


def approx_price_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate market-wide price quantiles for each season and renewable share bucket."""
    return estimate_price_quantiles(read_hourly(spark, input_dir))


JOBS = (
    winter_price_premium,
    merit_order_by_trade_position,
    hourly_price_profile,
    dashboard_subtotals,
    approx_price_quantiles,
)
