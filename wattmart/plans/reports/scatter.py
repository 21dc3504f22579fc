"""Data for the merit-order chart, which plots each hour's price against its renewable share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmart.functions.labels import SHARE_BUCKETS
from wattmart.functions.line_fit import with_linear_fit
from wattmart.operators.placement import prepare_lookup
from wattmart.operators.sampling import sample_per_stratum
from wattmart.plans.statistics.regressions import (
    PRICE_COLUMN,
    SHARE_COLUMN,
    compute_price_share_moments,
    read_points,
)
from wattmart.sources.schemas import ZONE_HOUR


def with_trend(points_df: DataFrame) -> DataFrame:
    """Add each point's fitted price from its zone's least-squares regression on share."""
    fits_df = with_linear_fit(compute_price_share_moments(points_df, "zone_id"))
    joined_df = points_df.join(
        prepare_lookup(fits_df.select("zone_id", "intercept", "slope")), "zone_id"
    )
    return joined_df.selectExpr(
        *points_df.columns, f"intercept + slope * {SHARE_COLUMN} AS trend_eur_mwh"
    )


def sample_by_bucket(
    points_df: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` points per zone and share bucket.

    Each point's weight is the number of input rows it represents.
    """
    bucket_col = "renewable_share_bucket"
    labelled_df = points_df.select(
        *ZONE_HOUR,
        SHARE_COLUMN,
        PRICE_COLUMN,
        SHARE_BUCKETS.label(SHARE_COLUMN).alias(bucket_col),
    )
    return sample_per_stratum(
        labelled_df, ["zone_id", bucket_col], sample_size, seed
    ).selectExpr(
        "zone_id",
        bucket_col,
        "sample_no",
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {sample_size}) AS weight",
        "interval_start_utc",
        SHARE_COLUMN,
        PRICE_COLUMN,
    )


def merit_order_scatter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Produce the merit-order chart's data: every hour's share and price, with the trend line."""
    return with_trend(
        read_points(spark, input_dir).select(
            *ZONE_HOUR, "season", SHARE_COLUMN, PRICE_COLUMN
        )
    )


def scatter_stratified_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Draw a reproducible, weighted sample of hours, stratified to cover rare share buckets."""
    return sample_by_bucket(read_points(spark, input_dir))


JOBS = (merit_order_scatter, scatter_stratified_sample)
