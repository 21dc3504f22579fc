"""Test regressions, bootstrap intervals, quantiles and sampling against full-data reference results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import (
    HOUR,
    assert_same_rows,
    at,
    create_df,
    run_sql_to_pandas,
    collect_sorted_tuples,
)
from wattmart.plans.reports.market import approx_price_quantiles
from wattmart.plans.reports.scatter import sample_by_bucket, scatter_stratified_sample
from wattmart.plans.statistics import regressions, robustness
from wattmart.plans.statistics.regressions import PRICE_COLUMN, SHARE_COLUMN

POINT_SCHEMA = f"zone_id bigint, {SHARE_COLUMN} double, {PRICE_COLUMN} double"


@pytest.fixture(params=["sample_dir", "odd_dir"])
def input_dir(request) -> str:
    return request.getfixturevalue(request.param)


def load_mart_points(input_dir: str) -> pd.DataFrame:
    return run_sql_to_pandas("hourly_mart_build", input_dir).dropna(subset=SHARE_COLUMN)


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 20, abs_residuals**2 / 2, 20 * (abs_residuals - 10)
    ).mean()


def compute_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    weights = np.ones_like(x)
    for _ in range(2000):
        residuals = y - np.polyval(np.polyfit(x, y, 1, w=np.sqrt(weights)), x)
        weights = 20 / np.maximum(np.abs(residuals), 20)
    return huber_loss(residuals)


def test_undefined_regression_statistics_are_null(spark):
    zones = {
        1: [(10.1, 5.0), (10.1, 6.0), (10.1, 7.0)],
        2: [(10.0, 5.1), (20.0, 5.1), (30.0, 5.1)],
        3: [(10.0, 5.0), (20.0, 25.0)],
        4: [(10.1, 129.8), (20.2, 109.6), (40.4, 69.2)],
    }
    points_df = create_df(
        spark, POINT_SCHEMA, [(zone, *point) for zone in zones for point in zones[zone]]
    )
    columns = ("zone_id", "slope", "r_squared", "slope_std_error", "significant")
    assert collect_sorted_tuples(regressions.fit_zones(points_df), *columns) == [
        (1, None, None, None, None),
        (2, 0.0, None, 0.0, False),
        (3, approx(2), 1.0, None, None),
        (4, approx(-2), 1.0, 0.0, True),
    ]


def test_flow_regression_matches_numpy_least_squares(spark, input_dir):
    points = load_mart_points(input_dir).dropna(subset="net_flow_mwh")
    result_df = regressions.price_share_flow_regression(spark, input_dir)
    fits = {row[0]: row[1:] for row in collect_sorted_tuples(result_df)}
    zones = {zone: rows for zone, rows in points.groupby("zone_id") if len(rows) >= 30}
    assert fits.keys() == zones.keys()
    for zone, rows in zones.items():
        share = rows[SHARE_COLUMN]
        flow = rows.net_flow_mwh / 1000
        price = rows[PRICE_COLUMN]
        design_matrix = np.column_stack([np.ones(len(rows)), share, flow, share * flow])
        coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
            design_matrix, price
        )
        r_squared = 1 - residual_sum_squares / price.var(ddof=0) / len(rows)
        assert fits[zone] == approx(
            (len(rows), *coefficients, r_squared, share.corr(price) ** 2)
        )


def test_flow_regression_returns_nulls_for_degenerate_inputs(spark):
    flows = {
        1: lambda i: 250.0,
        2: lambda i: 30.3 * i + 7,
        3: lambda i: 500.0 if i == 3 else 0.0,
    }
    rows = [
        (zone, 1.1 * i, float(i * i % 7), flows[zone](i))
        for zone in flows
        for i in range(30)
    ]
    rows += [(4, 1.1 * i, 40.1, float(i * i % 7)) for i in range(30)]
    rows += [(5, 1.1 * i, 1.0 * i, float(i * i % 7)) for i in range(29)]
    fits_df = regressions.fit_with_flows(
        create_df(spark, f"{POINT_SCHEMA}, net_flow_mwh double", rows)
    )
    assert collect_sorted_tuples(fits_df) == [
        *((zone, 30, *[None] * 6) for zone in flows),
        (4, 30, approx(40.1), 0.0, 0.0, 0.0, None, None),
    ]


def test_robust_fit_minimizes_huber_loss(spark, input_dir):
    zones = dict(iter(load_mart_points(input_dir).groupby("zone_id")))
    fits = robustness.robust_merit_order_fit(spark, input_dir).collect()
    assert {fit.zone_id: fit.hour_count for fit in fits} == {
        z: len(zones[z]) for z in zones
    }
    for fit in fits:
        x, y = zones[fit.zone_id][[SHARE_COLUMN, PRICE_COLUMN]].to_numpy().T
        assert fit.mean_loss == approx(
            huber_loss(y - fit.intercept - fit.slope * x), rel=1e-10
        )
        assert fit.mean_loss <= compute_min_huber_loss(x, y) * (1 + 1e-10)


def test_robust_fit_handles_outlier_only_data(spark):
    rng = np.random.default_rng(0)
    x = rng.uniform(0, 100, 41).round(2)
    zones = {
        1: (x, rng.normal(0, 1e5, 41).round(2)),
        2: (x, np.where(np.arange(41) % 2, 5000.0, -400.0)),
        3: (np.append(x[1:], 1e6), np.append(100 - x[1:], 1e9)),
        4: (x, 150 - 2 * x),
    }
    rows = [(zone, *map(float, point)) for zone in zones for point in zip(*zones[zone])]
    excluded_rows = [(5, 1.0, 2.0)] * 40 + [(6, float(i), 2.0) for i in range(29)]
    fits = robustness.fit_robust_regression(
        create_df(spark, POINT_SCHEMA, rows + excluded_rows)
    ).collect()
    assert {fit.zone_id for fit in fits} == zones.keys()
    for fit in fits:
        assert (
            fit.mean_loss
            <= compute_min_huber_loss(*zones[fit.zone_id]) * (1 + 1e-9) + 1e-9
        )


def test_bootstrap_agrees_with_day_clustered_standard_error(spark, sample_dir):
    intervals_df = robustness.slope_bootstrap_interval(spark, sample_dir)
    zones = dict(iter(load_mart_points(sample_dir).groupby("zone_id")))
    actual = intervals_df.collect()
    assert {row.zone_id for row in actual} == {
        z for z in zones if zones[z].date.nunique() >= 10
    }
    for row in actual:
        points = zones[row.zone_id]
        coefficients = np.polyfit(points[SHARE_COLUMN], points[PRICE_COLUMN], 1)
        assert (row.day_count, row.slope) == (
            points.date.nunique(),
            approx(coefficients[0]),
        )
        centered_share = points[SHARE_COLUMN] - points[SHARE_COLUMN].mean()
        scores = centered_share * (
            points[PRICE_COLUMN] - np.polyval(coefficients, points[SHARE_COLUMN])
        )
        clustered_se = (
            np.linalg.norm(scores.groupby(points.date).sum())
            / (centered_share**2).sum()
        )
        if row.day_count >= 30:
            assert 0.7 < row.std_error / clustered_se < 1.5
            assert 1 < (row.slope - row.slope_low) / clustered_se < 4
            assert 1 < (row.slope_high - row.slope) / clustered_se < 4

    repartitioned_df = regressions.read_points(spark, sample_dir).repartition(3)
    assert_same_rows(robustness.compute_slope_intervals(repartitioned_df), intervals_df)


def test_bootstrap_skips_resamples_and_zones_with_constant_share(spark):
    days = [at(f"2021-03-{day:02}").date() for day in range(1, 11)]
    rows = [(zone, 10.1, 50.0, day) for zone in (1, 2) for day in days] + [
        (2, 20.1, 30.0, days[0])
    ]
    rows += [(3, float(day.day), 1.0, day) for day in days[1:]]
    intervals_df = robustness.compute_slope_intervals(
        create_df(spark, f"{POINT_SCHEMA}, date date", rows)
    )
    assert collect_sorted_tuples(intervals_df) == [
        approx((2, 10, -2, 0, -2, -2), abs=1e-9)
    ]


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, input_dir):
    groups = run_sql_to_pandas("hourly_mart_build", input_dir).groupby(
        ["season", "renewable_share_bucket"]
    )
    estimates = collect_sorted_tuples(approx_price_quantiles(spark, input_dir))
    assert len(estimates) == 7 * groups.ngroups
    for season, bucket, percentile, count, price in estimates:
        prices = groups.get_group((season, bucket))[PRICE_COLUMN]
        ranks = np.arange((prices < price).sum(), (prices <= price).sum()) + 1
        assert count == len(prices)
        assert np.abs(ranks - percentile * count / 100).min() <= 0.001 * count + 1


def test_sample_is_representative_of_each_stratum(spark, input_dir):
    stratum_columns = ["zone_id", "renewable_share_bucket"]
    value_columns = ["interval_start_utc", SHARE_COLUMN, PRICE_COLUMN]
    strata = load_mart_points(input_dir).groupby(stratum_columns)
    samples = (
        scatter_stratified_sample(spark, input_dir)
        .toArrow()
        .to_pandas()
        .groupby(stratum_columns)
    )
    assert samples.groups.keys() == strata.groups.keys()
    for key, sample in samples:
        population = strata.get_group(key)
        assert sorted(sample.sample_no) == list(range(1, min(len(population), 200) + 1))
        assert set(sample.stratum_rows) == {len(population)}
        assert sample.weight.sum() == approx(len(population))
        count_diff = sample.value_counts(value_columns).sub(
            population.value_counts(value_columns), fill_value=0
        )
        assert count_diff.max() <= 0
        if len(population) > 200:
            for column in value_columns:
                assert (
                    abs(sample[column].mean() - population[column].mean())
                    < 0.4 * population[column].std()
                )


def test_sample_includes_duplicates_proportionally_and_is_order_independent(spark):
    start = at("2021-03-05")
    rows = [(1, 10.0, 0.0, start)] * 3000 + [
        (1, 10.0, 1.0, start + i * HOUR) for i in range(6000)
    ]
    points_df = create_df(
        spark, f"{POINT_SCHEMA}, interval_start_utc timestamp_ntz", rows
    )
    sample_df = sample_by_bucket(points_df)
    assert sample_df.where(f"{PRICE_COLUMN} = 0").count() == approx(200 / 3, abs=20)
    assert_same_rows(sample_by_bucket(points_df.repartition(5)), sample_df)
