"""Robustness of the merit-order regression to price spikes and autocorrelated hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmart.functions.line_fit import moments, with_linear_fit
from wattmart.operators.bootstrap import bootstrap_slopes
from wattmart.operators.huber import fit_huber_lines
from wattmart.plans.statistics.regressions import (
    PRICE_COLUMN,
    SHARE_COLUMN,
    compute_price_share_moments,
    read_points,
)
from wattmart.storage.workspace import cached, checkpoint_df


def fit_robust_regression(
    points_df: DataFrame, threshold: float = 20.0, min_hours: int = 30
) -> DataFrame:
    """Fit a Huber regression per zone; the loss is linear beyond ``threshold`` EUR/MWh."""
    with cached(
        points_df.selectExpr("zone_id", f"{SHARE_COLUMN} AS x", f"{PRICE_COLUMN} AS y")
    ) as xy_df:
        ols_fits_df = with_linear_fit(
            xy_df.groupBy("zone_id").agg(moments("x", "y").alias("moments"))
        )
        initial_fits_df = checkpoint_df(
            ols_fits_df.filter(f"n >= {min_hours} AND xx > 0").selectExpr(
                "zone_id",
                "n AS hour_count",
                "mean_x AS centre",
                "mean_y AS level",
                "slope",
            )
        )
        huber_fits_df = fit_huber_lines(xy_df, initial_fits_df, "zone_id", threshold)
    return initial_fits_df.select("zone_id", "hour_count").join(
        huber_fits_df, "zone_id"
    )


def compute_slope_intervals(
    points_df: DataFrame, num_resamples: int = 500, min_days: int = 10, seed: int = 0
) -> DataFrame:
    """Compute each zone's slope with a block bootstrap confidence interval.

    Whole days are resampled because hours within a day are correlated.
    """
    daily_moments_df = compute_price_share_moments(points_df, "zone_id", "date")
    return bootstrap_slopes(daily_moments_df, "zone_id", num_resamples, seed).filter(
        f"day_count >= {min_days}"
    )


def robust_merit_order_fit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a merit-order regression per zone that is robust to price spikes and bad records."""
    return fit_robust_regression(read_points(spark, input_dir))


def slope_bootstrap_interval(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate a confidence interval for each zone's price sensitivity by resampling whole days."""
    return compute_slope_intervals(read_points(spark, input_dir))


JOBS = (robust_merit_order_fit, slope_bootstrap_interval)
