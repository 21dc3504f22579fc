"""Detect hourly price spikes against a rolling baseline of the preceding week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, zeroifnull

from wattmart.operators.hourly_series import split_into_blocks, block_window
from wattmart.plans.history.prices import read_current_prices
from wattmart.sources.schemas import ZONE_HOUR


def find_spikes(
    prices: DataFrame,
    baseline_hours: int = 168,
    min_hours: int = 24,
    z_threshold: int = 3,
) -> DataFrame:
    """Return the current prices whose absolute rolling z-score exceeds ``z_threshold``.

    Spark would re-aggregate a sliding window frame for every row. Subtracting two cumulative sums
    costs the same for any baseline length, and integer cents avoid any loss of precision, so even
    a price right at the threshold is classified exactly.
    """
    preceding_window, pre_baseline_window = (
        block_window(["zone_id"]).rangeBetween(Window.unboundedPreceding, -offset)
        for offset in (1, baseline_hours + 1)
    )

    def aggregate_baseline(aggregate_sql: str, precision: int) -> Column:
        cumulative = [
            zeroifnull(expr(aggregate_sql).over(window))
            for window in (preceding_window, pre_baseline_window)
        ]
        return (cumulative[0] - cumulative[1]).cast(f"decimal({precision})")

    baseline_sums = {
        "n": aggregate_baseline("count(*)", 5),
        "total": aggregate_baseline("sum(bigint(cents))", 16),
        "squares": aggregate_baseline("sum(cents * cents)", 27),
    }
    # The price's deviation from the mean scaled by n, and the variance scaled by n * (n - 1).
    scaled_deviation = "(n * cents - total)"
    scaled_variance = "(n * squares - total * total)"
    is_spike = f"{scaled_deviation} * {scaled_deviation} * (n - 1) > {z_threshold**2} * n * {scaled_variance}"
    stddev = f"sqrt(double({scaled_variance}) / double(n * (n - 1)))"
    return (
        split_into_blocks(prices, "interval_start_utc", baseline_hours)
        .selectExpr(
            "*", "CAST(bigint(rint(price_eur_mwh * 100)) AS decimal(12)) AS cents"
        )
        .withColumns(baseline_sums)
        .filter(
            f"NOT is_lent AND n >= {min_hours} AND {is_spike} AND {scaled_variance} > 0"
        )
        .selectExpr(
            *ZONE_HOUR,
            "price_eur_mwh",
            "bigint(n) AS baseline_hours",
            "double(total) / double(n) / 100 AS baseline_avg_eur_mwh",
            f"{stddev} / 100 AS baseline_stddev",
            f"double({scaled_deviation}) / double(n) / {stddev} AS z_score",
        )
    )


def price_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the hours whose price is an outlier relative to the zone's preceding week."""
    return find_spikes(read_current_prices(spark, input_dir))


JOBS = (price_spikes,)
