"""Detect generation rows that look like metering or data export errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, hour

from wattmart.functions import alias_expressions, strings_sql
from wattmart.functions.labels import season
from wattmart.plans.warehouse.generation import with_totals
from wattmart.sources.schemas import SOURCES, ZONE_HOUR
from wattmart.sources.tables import read_table
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import resolve_output_dir

# The total tracks demand and is more stable than wind or solar, so it exposes errors in those.
MONITORED_COLUMNS = (*SOURCES, "total_generation_mwh")
PROFILE_KEY = ("zone_id", "season", "hour")

# Minimum score, in robust standard deviations, for a row to be flagged as an outlier.
OUTLIER_THRESHOLD = 8.0


def _with_profile_keys(generation: DataFrame) -> DataFrame:
    keys = {
        "season": season("month(interval_start_utc)"),
        "hour": hour("interval_start_utc"),
    }
    return with_totals(generation.filter("interval_start_utc IS NOT NULL")).withColumns(
        keys
    )


def fit_profiles(generation: DataFrame) -> DataFrame:
    """Fit baseline ``levels`` and ``spreads`` of the monitored columns per zone, season and hour.

    Quartiles keep the baseline robust to the anomalies themselves. Each hour uses the largest
    spread of itself and its two adjacent hours, because sunrise shifts within a season. The
    spread is at least 10% of the level, plus a small fraction of the zone's total, so that minor
    fluctuations in a stable source are not flagged as outliers.
    """
    window_sql = "PARTITION BY zone_id, season ORDER BY hour RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING"

    def spread_sql(name: str) -> str:
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        hourly_spread = (
            f"greatest(({name}[2] - {name}[0]) / 1.349, abs({name}[1]) / 10)"
        )
        return f"max({hourly_spread}) OVER ({window_sql}) + abs(total_generation_mwh[1]) / 1000 + 0.01"

    quartiles = {
        name: f"percentile_approx({name}, array(0.25, 0.5, 0.75))"
        for name in MONITORED_COLUMNS
    }
    profiles = (
        _with_profile_keys(generation)
        .groupBy(*PROFILE_KEY)
        .agg(*alias_expressions(**quartiles))
    )
    return profiles.selectExpr(
        *PROFILE_KEY,
        f"array({', '.join(f'{name}[1]' for name in MONITORED_COLUMNS)}) AS levels",
        f"array({', '.join(map(spread_sql, MONITORED_COLUMNS))}) AS spreads",
    )


def score_generation(generation: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score each timestamped generation row by the column that deviates most from its baseline.

    ``fault`` holds the suspected error type, if any: 'empty', 'all_zero', 'negative',
    'round_estimate' (all amounts are multiples of 100) or 'outlier'. Every faulty row scores at
    least ``OUTLIER_THRESHOLD``, so faulty rows come first when ranked by score.
    """
    # One expression per column would generate a method too large for the JVM to compile.
    scores_sql = (
        "transform(amounts, (amount, i) -> abs(amount - levels[i]) / spreads[i])"
    )
    fault_sql = f"""CASE
        WHEN array_min(amounts) IS NULL THEN 'empty'
        WHEN array_min(amounts) < 0 THEN 'negative'
        WHEN array_max(amounts) = 0 THEN 'all_zero'
        WHEN forall(amounts, amount -> amount IS NULL OR amount % 100 = 0) THEN 'round_estimate'
        WHEN array_max(scores) >= {OUTLIER_THRESHOLD} THEN 'outlier'
    END"""
    return (
        _with_profile_keys(generation)
        .withColumn("amounts", array(*MONITORED_COLUMNS))
        .join(profiles, list(PROFILE_KEY), "left")
        .withColumn("scores", expr(scores_sql))
        .withColumn("worst", expr("int(array_position(scores, array_max(scores)) - 1)"))
        .withColumn("fault", expr(fault_sql))
        .selectExpr(
            *ZONE_HOUR,
            "loaded_at",
            "season",
            "hour",
            f"greatest(array_max(scores), nvl2(fault, {OUTLIER_THRESHOLD}D, NULL)) AS anomaly_score",
            f"get(array({strings_sql(*MONITORED_COLUMNS)}), worst) AS column_name",
            "get(amounts, worst) AS observed_mwh",
            "get(levels, worst) AS normal_mwh",
            "fault",
        )
    )


def generation_anomaly_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit each zone's generation baseline by season and hour, and score the rows against it."""
    generation = read_table(spark, input_dir, "generation_hours")
    path = join_path(
        resolve_output_dir(spark, output_dir), "models", "generation_profiles"
    )
    return score_generation(generation, store(fit_profiles(generation), path))


JOBS = (generation_anomaly_scores,)
