"""Least-squares fits of price on renewable share. Slopes are EUR/MWh per percentage point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_list, greatest, lit, unix_date, when

from wattmart.functions.line_fit import moments, merge_moments, with_linear_fit
from wattmart.functions.student import slope_p_value
from wattmart.operators.least_squares import fit_per_group
from wattmart.plans.warehouse.fact import read_market_fact

SHARE_COLUMN = "renewable_share_pct"
PRICE_COLUMN = "price_eur_mwh"

SIGNIFICANCE_LEVEL = 0.0001
MIN_REPORTED_P_VALUE = 1e-9


def read_points(spark: SparkSession, input_dir: str, trade: bool = False) -> DataFrame:
    """Read the fact rows with a non-null renewable share and price."""
    # A filter on the share alone would be pushed down to the scan, computing the share twice.
    return read_market_fact(spark, input_dir, trade).dropna(
        subset=[SHARE_COLUMN, PRICE_COLUMN]
    )


def compute_price_share_moments(points_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate share and price ``moments`` by key, as input for ``with_linear_fit``."""
    return points_df.groupBy(*keys).agg(
        moments(SHARE_COLUMN, PRICE_COLUMN).alias("moments")
    )


def fit_zones(points_df: DataFrame) -> DataFrame:
    """Fit a linear regression per zone, with correlation, standard error and significance."""
    fits_df = with_linear_fit(compute_price_share_moments(points_df, "zone_id"))
    is_significant = f"(p_value < {SIGNIFICANCE_LEVEL}D) IS TRUE"
    return fits_df.withColumn(
        "p_value", slope_p_value("r_squared", "n - 2")
    ).selectExpr(
        "zone_id",
        "n AS hour_count",
        "slope",
        "intercept",
        "correlation",
        "r_squared",
        "slope_std_error",
        f"if(slope_std_error IS NULL, NULL, {is_significant}) AS significant",
    )


def fit_hours_of_day(points_df: DataFrame) -> DataFrame:
    """Compute the slope and p-value by zone, season and hour of day, where both are defined."""
    keys = ["zone_id", "season", "hour"]
    p_value = greatest(slope_p_value("r_squared", "n - 2"), lit(MIN_REPORTED_P_VALUE))
    return (
        with_linear_fit(compute_price_share_moments(points_df, *keys))
        .filter("n >= 3 AND xx > 0 AND yy > 0")
        .select(*keys, col("n").alias("hour_count"), "slope", p_value.alias("p_value"))
        .withColumn("significant", col("p_value") < SIGNIFICANCE_LEVEL)
    )


def fit_trailing_days(
    points_df: DataFrame, window_days: int = 30, min_hours: int = 24
) -> DataFrame:
    """Fit a rolling regression per zone over the ``window_days`` calendar days ending on each date.

    The window runs over pre-aggregated daily moments rather than hourly rows.
    """
    trailing_window = (
        Window.partitionBy("zone_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_moments_df = (
        compute_price_share_moments(points_df, "zone_id", "date")
        .withColumn("daily", collect_list("moments").over(trailing_window))
        .withColumn("moments", merge_moments("daily"))
    )
    return with_linear_fit(rolling_moments_df).selectExpr(
        "zone_id",
        "date",
        "n AS hour_count",
        "bigint(size(daily)) AS day_count",
        f"mean_x AS avg_{SHARE_COLUMN}",
        f"mean_y AS avg_{PRICE_COLUMN}",
        f"if(n >= {min_hours}, slope, NULL) AS slope",
        f"if(n >= {min_hours}, r_squared, NULL) AS r_squared",
    )


def fit_with_flows(points_df: DataFrame, min_hours: int = 30) -> DataFrame:
    """Regress price on share, net flow in GWh and their interaction term for each zone.

    Coefficients and R-squared values are null for zones without a unique solution.
    """
    share = col(SHARE_COLUMN)
    flow = col("net_flow_mwh") / 1000
    features = {"share": share, "flow": flow, "interaction": share * flow}
    fits_df = fit_per_group(
        points_df.filter(flow.isNotNull()).withColumns(features),
        ["zone_id"],
        list(features),
        PRICE_COLUMN,
    )
    output_cols = {
        "intercept": "intercept",
        **{f"{name}_coef": f"{name}_coef" for name in features},
        "r_squared": "interaction_r_squared",
        "share_only_r_squared": "share_r_squared",
    }
    return fits_df.filter(col("row_count") >= min_hours).select(
        "zone_id",
        col("row_count").alias("hour_count"),
        *(
            when(fits_df.is_determined, fits_df[source]).alias(name)
            for name, source in output_cols.items()
        ),
    )


def price_share_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each zone's price sensitivity to renewable share, with fit and significance."""
    return fit_zones(read_points(spark, input_dir))


def slope_significance_by_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test whether renewable share significantly affects price, by season and hour of day."""
    return fit_hours_of_day(read_points(spark, input_dir))


def rolling_merit_order_slope(spark: SparkSession, input_dir: str) -> DataFrame:
    """Track each zone's price sensitivity to renewable share over a rolling 30-day window."""
    return fit_trailing_days(read_points(spark, input_dir))


def price_share_flow_regression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how cross-border flows affect a zone's price and its sensitivity to share."""
    return fit_with_flows(read_points(spark, input_dir, trade=True))


JOBS = (
    price_share_regression,
    slope_significance_by_hour,
    rolling_merit_order_slope,
    price_share_flow_regression,
)
