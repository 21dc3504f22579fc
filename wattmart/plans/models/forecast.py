"""Forecast next-day hourly prices from the prices of previous days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, max_by, unix_date

from wattmart.functions.clock import to_calendar_date
from wattmart.functions.exact import exact_mean, round_half_up
from wattmart.functions.labels import is_weekend
from wattmart.operators.placement import prepare_lookup
from wattmart.plans.history.prices import read_current_prices
from wattmart.plans.models.price_models import (
    HOLDOUT_START,
    is_training_hour,
    price_rmse,
)
from wattmart.plans.models.weights import (
    fit_weights,
    assemble_labelled_vectors,
    weighted_sum_sql,
)
from wattmart.plans.statistics.regressions import PRICE_COLUMN
from wattmart.sources.schemas import ZONE_HOUR
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import checkpoint_df, resolve_output_dir


def with_lag_features(prices: DataFrame) -> DataFrame:
    """Add previous-day and previous-week features, dropping rows with no price 24 hours earlier.

    Windows are partitioned by zone and date, or by zone and hour of day. The latter partitions
    grow by one row per day.
    """
    day = to_calendar_date("interval_start_utc")
    hour = F.hour("interval_start_utc")
    day_window = Window.partitionBy("zone_id", day)
    same_hour_window = Window.partitionBy("zone_id", hour).orderBy(unix_date(day))

    def trailing_mean(days: int, column: str) -> Column:
        return avg(column).over(same_hour_window.rangeBetween(-days, -1))

    with_daily_stats = prices.withColumns(
        {
            "day_mean": avg(PRICE_COLUMN).over(day_window),
            "day_close": max_by(PRICE_COLUMN, "interval_start_utc").over(day_window),
        }
    )
    return with_daily_stats.select(
        *ZONE_HOUR,
        PRICE_COLUMN,
        trailing_mean(1, PRICE_COLUMN).alias("naive_eur_mwh"),
        trailing_mean(1, "day_mean").alias("last_mean"),
        trailing_mean(1, "day_close").alias("last_close"),
        trailing_mean(7, PRICE_COLUMN).alias("week_price"),
        trailing_mean(7, "day_mean").alias("week_mean"),
    ).filter(isnotnull("naive_eur_mwh"))


def _build_features() -> dict[str, Column]:
    """Build the features that predict the change from the previous day's price."""
    time_col = "interval_start_utc"
    weekend = is_weekend(time_col)
    prev_day_weekend = is_weekend(f"date({time_col}) - 1")
    return {
        "to_week": expr("week_price - naive_eur_mwh"),
        "to_day_mean": expr("last_mean - naive_eur_mwh"),
        "to_usual": expr("coalesce(usual_price - naive_eur_mwh, 0D)"),
        "level_gap": expr("week_mean - last_mean"),
        "late_drift": expr("last_close - last_mean"),
        # The previous day's closing price is most predictive just after midnight.
        "to_close": expr(f"(last_close - naive_eur_mwh) * exp(-hour({time_col}) / 6)"),
        "weekend_change": weekend.cast("double") - prev_day_weekend.cast("double"),
    }


def forecast_prices(
    prices: DataFrame, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Forecast holdout prices as the previous day's plus a correction fitted on earlier hours."""
    examples = checkpoint_df(with_lag_features(prices))
    is_training = is_training_hour(holdout_start)
    base_columns = (*ZONE_HOUR, PRICE_COLUMN, "naive_eur_mwh")
    if examples.filter(is_training).isEmpty():
        return examples.selectExpr(*base_columns, "naive_eur_mwh AS forecast_eur_mwh")

    with_hour = examples.withColumn("hour", F.hour("interval_start_utc"))
    join_keys = ["zone_id", "hour"]
    mean_prices = (
        with_hour.filter(is_training)
        .groupBy(join_keys)
        .agg(exact_mean(PRICE_COLUMN).alias("usual_price"))
    )
    features = _build_features()
    features_df = with_hour.join(
        prepare_lookup(mean_prices), join_keys, "left"
    ).withColumns(features)

    price_change = col(PRICE_COLUMN) - col("naive_eur_mwh")
    vectors = assemble_labelled_vectors(
        features_df.filter(is_training), list(features), price_change
    )
    weights = fit_weights(
        LinearRegression(solver="normal", regParam=1.0), vectors, list(features)
    )
    forecast = round_half_up(f"naive_eur_mwh + {weighted_sum_sql(weights)}")
    return features_df.filter(~is_training).select(
        *base_columns, forecast.alias("forecast_eur_mwh")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE per zone for the model and for the naive previous-day baseline."""
    return forecasts.groupBy("zone_id").agg(
        count("*").alias("hour_count"),
        price_rmse("forecast_eur_mwh").alias("forecast_rmse"),
        price_rmse("naive_eur_mwh").alias("naive_rmse"),
    )


def next_day_price_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Forecast hourly prices from previous days, and backtest against the naive baseline."""
    forecasts = forecast_prices(read_current_prices(spark, input_dir), holdout_start)
    report_path = join_path(
        resolve_output_dir(spark, output_dir), "reports", "forecast_errors"
    )
    store(forecast_errors(forecasts), report_path)
    return forecasts


JOBS = (next_day_price_forecast,)
