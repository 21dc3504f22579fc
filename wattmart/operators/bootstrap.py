"""Block bootstrap for regression slopes, resampling whole days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def _compute_resample_slopes(days: pd.DataFrame, draw_counts: np.ndarray) -> np.ndarray:
    """Compute a slope for each row of ``draw_counts``, which holds how often each day was drawn.

    Resamples with constant x have an undefined slope and are dropped.
    """
    n, mean_x, mean_y, xx, xy = (
        days[["n", "mean_x", "mean_y", "xx", "xy"]].to_numpy(float).T
    )
    weights = draw_counts * n
    # Shift by a sampled day's mean so the sum of squares is exactly 0 when x is constant.
    x = mean_x - mean_x[draw_counts.argmax(axis=1), None]
    x -= np.average(x, axis=1, weights=weights, keepdims=True)
    ss_xx = draw_counts @ xx + (weights * x * x).sum(axis=1)
    ss_xy = draw_counts @ xy + (weights * x) @ (mean_y - np.median(mean_y))
    return ss_xy[ss_xx > 0] / ss_xx[ss_xx > 0]


def bootstrap_slopes(
    daily_moments: DataFrame, key: str, num_resamples: int, seed: int
) -> DataFrame:
    """Estimate the slope, its standard error and a 95% percentile interval for each key.

    ``daily_moments`` has one row per integer key and ``date``, with that day's ``moments``. A task
    therefore holds one small row per calendar day, regardless of how many observations a key has.
    Keys with constant x are omitted.
    """

    def bootstrap_group(days: pd.DataFrame) -> pd.DataFrame:
        days, num_days, group_id = (
            days.sort_values("date"),
            len(days),
            int(days[key].iloc[0]),
        )
        slope = _compute_resample_slopes(days, np.ones((1, num_days)))
        if not slope.size:
            return pd.DataFrame()
        rng = np.random.default_rng([seed, group_id % 2**64])
        slopes = _compute_resample_slopes(
            days,
            rng.multinomial(num_days, np.full(num_days, 1 / num_days), num_resamples),
        )
        low, high = np.percentile(slopes, [2.5, 97.5])
        return pd.DataFrame(
            [(group_id, num_days, slope[0], slopes.std(ddof=1), low, high)]
        )

    stats_schema = "slope double, std_error double, slope_low double, slope_high double"
    groups = daily_moments.select(key, "date", "moments.*").groupBy(key)
    return groups.applyInPandas(
        bootstrap_group, f"{key} bigint, day_count bigint, {stats_schema}"
    )
