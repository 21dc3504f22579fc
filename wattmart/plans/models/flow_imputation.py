"""Impute the net flow for fact table hours that have no flow data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exp,
    expr,
    last,
    lit,
    ln,
    tanh,
    zeroifnull,
)

from wattmart.functions.labels import trade_position
from wattmart.operators.hourly_series import split_into_blocks, block_window
from wattmart.operators.least_squares import fit_per_group
from wattmart.operators.placement import prepare_lookup
from wattmart.plans.warehouse.fact import read_market_fact
from wattmart.sources.schemas import ZONE_HOUR
from wattmart.storage.workspace import checkpoint_df

FEATURES = ("share", "price", "size")

# Hours of flow data at which the zone model and the market-wide model are weighted equally.
EQUAL_WEIGHT_HOURS = 48

# Lag-1 autocorrelation: the fraction of a residual that carries over to the next hour.
PERSISTENCE = 0.9


def _build_hourly_features(fact: DataFrame) -> DataFrame:
    """Aggregate to one row per zone-hour. Generation is log-transformed to dampen 10x errors."""
    return fact.groupBy(*ZONE_HOUR).agg(
        F.max("net_flow_mwh").alias("net"),
        avg("renewable_share_pct").alias("share"),
        avg("price_eur_mwh").alias("price"),
        ln(avg("total_generation_mwh")).alias("size"),
    )


def _market_estimate(training_df: DataFrame) -> Column:
    """Estimate net flow from a market-wide fit of its ratio to generation; null without flows."""
    ratios = training_df.withColumn("part", tanh(col("net") / exp("size")))
    model = fit_per_group(ratios, [], ["share", "price"], "part").first()
    if not model.row_count:
        return lit(None).cast("double")
    flow_ratio = (
        model.intercept
        + model.share_coef * col("share")
        + model.price_coef * col("price")
    )
    return coalesce(flow_ratio * exp("size"), lit(0.0))


def _with_expected_flow(hourly_df: DataFrame, equal_weight_hours: float) -> DataFrame:
    """Add the flow ``expected`` from generation and price, and the zone model's ``own_weight``."""
    training_df = hourly_df.dropna(subset=["net", *FEATURES])
    zone_models = fit_per_group(training_df, ["zone_id"], FEATURES, "net")
    terms = (f"{name}_coef * coalesce({name}, {name}_mean)" for name in FEATURES)
    zone_estimate = expr(" + ".join(["intercept", *terms]))
    market_estimate = _market_estimate(training_df)
    # Squaring suppresses zone models fitted on very few points, which can be unstable.
    zone_weight = expr(f"nvl(1 / (1 + pow({equal_weight_hours} / row_count, 2)), 0)")
    return hourly_df.join(prepare_lookup(zone_models), "zone_id", "left").select(
        *ZONE_HOUR,
        "net",
        (
            market_estimate
            + zeroifnull(zone_weight * (zone_estimate - market_estimate))
        ).alias("expected"),
        zone_weight.alias("own_weight"),
    )


def impute_flows(
    fact: DataFrame,
    equal_weight_hours: float = EQUAL_WEIGHT_HOURS,
    persistence: float = PERSISTENCE,
) -> DataFrame:
    """Impute net flow and trade position for each zone-hour whose position is 'Unknown'.

    The expected flow blends a market-wide and a per-zone regression on generation and price. The
    zone model gains weight as the zone has more hours of data. The estimate is then adjusted by
    the residuals at the nearest known hours before and after, using weights that are optimal if
    residuals decay geometrically. ``method`` gives the strongest evidence: 'nearby_flows' if at
    least 1% of a residual remains, otherwise 'zone_model', 'market_model' or 'none'.
    """
    # Beyond this many hours, a residual has decayed below double precision.
    max_lag = math.ceil(math.log(math.ulp(1.0), persistence))
    residual_sql = (
        "if(net - expected IS NULL, NULL, struct(hour_no, net - expected AS error))"
    )
    last_residual = last(expr(residual_sql), ignorenulls=True)
    reverse_window = Window.partitionBy("zone_id", "block").orderBy(desc("hour_no"))

    def distance_sql(side: str) -> str:
        lag_hours = f"abs({side}.hour_no - hour_no)"
        return f"if({lag_hours} <= {max_lag}, {lag_hours}, NULL)"

    def correction_sql(*sides: str) -> str:
        decay, other_decay = (
            f"coalesce(pow({persistence}D, {distance_sql(side)}), 0D)" for side in sides
        )
        weight = f"{decay} * (1 - pow({other_decay}, 2)) / (1 - pow({decay} * {other_decay}, 2))"
        return f"{weight} * coalesce({sides[0]}.error, 0D)"

    min_distance = f"least({distance_sql('earlier')}, {distance_sql('later')})"
    method_sql = f"""CASE
        WHEN pow({persistence}D, {min_distance}) >= 0.01 THEN 'nearby_flows'
        WHEN own_weight >= 0.5 THEN 'zone_model'
        WHEN expected IS NOT NULL THEN 'market_model'
        ELSE 'none'
    END"""
    expected_flows = _with_expected_flow(
        checkpoint_df(_build_hourly_features(fact)), equal_weight_hours
    )
    return (
        split_into_blocks(expected_flows, "interval_start_utc", max_lag, max_lag)
        .withColumn("earlier", last_residual.over(block_window(["zone_id"])))
        .withColumn("later", last_residual.over(reverse_window))
        .filter("net IS NULL AND NOT is_lent")
        .selectExpr(
            *ZONE_HOUR,
            f"expected + {correction_sql('earlier', 'later')} + {correction_sql('later', 'earlier')} AS net_flow_mwh",
            f"{method_sql} AS method",
            f"{min_distance} AS hours_to_known_flow",
        )
        .withColumn("trade_position", trade_position("net_flow_mwh"))
    )


def missing_flow_imputation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute net flow and trade position for the fact table hours labelled 'Unknown'."""
    return impute_flows(read_market_fact(spark, input_dir, trade=True))


JOBS = (missing_flow_imputation,)
