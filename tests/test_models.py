"""Tests for the ML models: holdout accuracy, data leakage and degenerate training data."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pytest import approx

from tests.support import (
    DAY,
    HOUR,
    assert_same_rows,
    at,
    create_df,
    run_sql_to_pandas,
    table,
    collect_sorted_tuples,
)
from wattmart.operators.k_means import fit_centroids, with_nearest_centroid
from wattmart.plans.history.prices import read_current_prices
from wattmart.plans.models import (
    anomalies,
    flow_imputation,
    forecast,
    price_models,
    price_shapes,
)
from wattmart.plans.models.weights import load_weights
from wattmart.plans.statistics.regressions import (
    PRICE_COLUMN,
    SHARE_COLUMN,
    read_points,
)
from wattmart.plans.warehouse.fact import read_market_fact
from wattmart.sources.schemas import ZONE_HOUR, double_columns_ddl

BEFORE_ALL_DATA = date(2000, 1, 1)


def rmse(predicted: pd.Series | float, actual: pd.Series) -> float:
    return float(np.sqrt(np.mean(np.square(predicted - actual).to_numpy())))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def perturb_prices_from(df: DataFrame, start_date: str) -> DataFrame:
    should_perturb = f"interval_start_utc >= TIMESTAMP_NTZ '{start_date}'"
    return df.withColumn(
        PRICE_COLUMN,
        expr(f"if({should_perturb}, 17 - {PRICE_COLUMN} / 20, {PRICE_COLUMN})"),
    )


def load_train_test_prices(input_dir: str) -> tuple[pd.Series, pd.Series]:
    points = run_sql_to_pandas("market_fact_build", input_dir).dropna(
        subset=SHARE_COLUMN
    )
    prices = points.groupby(list(ZONE_HOUR))[PRICE_COLUMN].mean()
    is_training = prices.index.get_level_values(1) < at("2021-07-01")
    return prices[is_training], prices[~is_training]


def test_price_model_beats_mean_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    result_df = price_models.price_model_holdout(spark, sample_dir, str(tmp_path))
    train_prices, test_prices = load_train_test_prices(sample_dir)
    actual = to_pandas(result_df).set_index(list(ZONE_HOUR)).sort_index()
    pd.testing.assert_series_equal(actual[PRICE_COLUMN], test_prices)
    errors = rmse(actual.predicted_eur_mwh, test_prices), rmse(
        train_prices.mean(), test_prices
    )
    assert errors[0] < 0.7 * errors[1]
    metrics = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/models/price/metrics")
    )
    assert metrics == [approx((len(test_prices), *errors))]

    perturbed_df = perturb_prices_from(
        read_points(spark, sample_dir, trade=True), "2021-07-01"
    )
    rerun_df = price_models.predict_prices(perturbed_df, f"{tmp_path}/again")
    assert collect_sorted_tuples(rerun_df.drop(PRICE_COLUMN)) == collect_sorted_tuples(
        result_df.drop(PRICE_COLUMN)
    )


def test_classifier_ranks_negative_price_hours_first_without_target_leakage(
    spark, sample_dir, tmp_path
):
    result_df = price_models.negative_price_classifier(spark, sample_dir, str(tmp_path))
    scores = to_pandas(result_df)
    negative, non_negative = (
        scores.probability[scores.is_negative == label].values
        for label in (True, False)
    )
    auc = (np.sign(negative[:, None] - non_negative).mean() + 1) / 2
    assert auc > 0.9
    assert scores.probability.between(0, 1).all()
    metrics = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/models/negative_price/metrics")
    )
    assert metrics == [(len(negative), len(non_negative), approx(auc, abs=0.002))]

    perturbed_df = perturb_prices_from(
        read_points(spark, sample_dir, trade=True), "2021-07-01"
    )
    rerun_df = price_models.score_negative_prices(
        perturbed_df.repartition(3), f"{tmp_path}/again"
    )
    assert collect_sorted_tuples(
        rerun_df, *ZONE_HOUR, "probability"
    ) == collect_sorted_tuples(result_df, *ZONE_HOUR, "probability")


def test_classifier_handles_perfectly_separable_classes(spark, odd_dir, tmp_path):
    points_df = read_points(spark, odd_dir, trade=True).dropDuplicates(list(ZONE_HOUR))
    separable_df = points_df.where(f"abs({SHARE_COLUMN} - 50) > 5").withColumn(
        PRICE_COLUMN, 50 - col(SHARE_COLUMN)
    )
    scores = to_pandas(price_models.score_negative_prices(separable_df, str(tmp_path)))
    by_class = scores.groupby("is_negative").probability
    assert by_class.min()[True] > by_class.max()[False]


def test_predictions_are_finite_for_unseen_zones_and_edge_case_hours(
    spark, odd_dir, tmp_path
):
    points_df = read_points(spark, odd_dir, trade=True).where(
        "zone_id != 4 OR date >= '2021-07-01'"
    )
    predicted = to_pandas(
        price_models.predict_prices(points_df, str(tmp_path))
    ).predicted_eur_mwh
    assert len(predicted) == len(load_train_test_prices(odd_dir)[1])
    assert np.isfinite(predicted).all()


def test_models_fall_back_on_empty_or_single_class_training_data(
    spark, odd_dir, tmp_path
):
    points_df = read_points(spark, odd_dir, trade=True)
    predictions_df = price_models.predict_prices(
        points_df, f"{tmp_path}/a", BEFORE_ALL_DATA
    )
    assert set(collect_sorted_tuples(predictions_df, "predicted_eur_mwh")) == {(None,)}
    scores_df = price_models.score_negative_prices(
        points_df.where(f"{PRICE_COLUMN} < 0"), f"{tmp_path}/b"
    )
    assert set(collect_sorted_tuples(scores_df, "probability")) == {(1.0,)}
    assert load_weights(spark, f"{tmp_path}/b/weights") == {"intercept": np.inf}
    prices_df = read_current_prices(spark, odd_dir)
    naive = to_pandas(forecast.forecast_prices(prices_df, BEFORE_ALL_DATA))
    assert len(naive) and naive.forecast_eur_mwh.equals(naive.naive_eur_mwh)


def test_forecast_beats_naive_baseline_without_lookahead(spark, sample_dir, tmp_path):
    result_df = forecast.next_day_price_forecast(spark, sample_dir, str(tmp_path))
    actual = to_pandas(result_df).sort_values(list(ZONE_HOUR), ignore_index=True)
    prices = run_sql_to_pandas("current_prices", sample_dir)[[*ZONE_HOUR, PRICE_COLUMN]]
    lagged_prices = prices.assign(interval_start_utc=prices.interval_start_utc + DAY)
    expected = prices.merge(
        lagged_prices.rename(columns={PRICE_COLUMN: "naive_eur_mwh"}), sort=True
    )
    expected = expected[expected.interval_start_utc >= at("2021-07-01")]
    assert actual[expected.columns].values.tolist() == expected.values.tolist()
    assert rmse(actual.forecast_eur_mwh, actual[PRICE_COLUMN]) < rmse(
        actual.naive_eur_mwh, actual[PRICE_COLUMN]
    )
    report_df = spark.read.parquet(f"{tmp_path}/reports/forecast_errors")
    assert (
        dict(collect_sorted_tuples(report_df, "zone_id", "hour_count"))
        == actual.zone_id.value_counts().to_dict()
    )

    cutoff_date = actual.interval_start_utc.median().date()
    perturbed_df = perturb_prices_from(
        read_current_prices(spark, sample_dir), str(cutoff_date)
    )
    cutoff_filter = f"date(interval_start_utc) <= '{cutoff_date}'"
    forecast_dfs = (forecast.forecast_prices(perturbed_df), result_df)
    assert_same_rows(
        *(df.where(cutoff_filter).drop(PRICE_COLUMN) for df in forecast_dfs)
    )


def test_days_are_assigned_to_nearest_centroid(spark, sample_dir, tmp_path):
    result_df = price_shapes.daily_price_shape_clusters(
        spark, sample_dir, str(tmp_path)
    )
    days = to_pandas(result_df).set_index(["zone_id", "date"]).sort_index()
    prices = run_sql_to_pandas("current_prices", sample_dir)
    time = prices.interval_start_utc.dt
    complete_days = (
        prices.groupby(["zone_id", time.date, time.hour])[PRICE_COLUMN]
        .first()
        .unstack()
        .dropna()
    )
    assert list(days.index) == list(complete_days.index)
    assert days.avg_price_eur_mwh.values == approx(complete_days.mean(axis=1).values)

    shapes = complete_days.sub(complete_days.mean(axis=1), axis=0).values
    labels = days.cluster_id.values
    centroids = np.array(
        [shapes[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    assert days.distance.values == approx(distances[np.arange(len(days)), labels])
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    model_df = spark.read.parquet(f"{tmp_path}/models/price_shapes")
    sizes = sorted(np.bincount(labels), reverse=True)
    assert collect_sorted_tuples(model_df) == [
        (n, sizes[n], approx(list(centroids[n]))) for n in range(4)
    ]

    repartitioned_df = price_shapes.compute_daily_shapes(
        read_current_prices(spark, sample_dir)
    ).repartition(3)
    assert_same_rows(price_shapes.cluster_shapes(repartitioned_df)[0], result_df)


@pytest.mark.parametrize("sizes", [[5], [3, 2], [40, 3, 2, 1]])
def test_few_distinct_shapes_each_get_a_cluster(spark, sizes):
    rows = [
        (
            shape,
            at("2021-03-01") + day * DAY + hour * HOUR,
            round(day * 1.1 + hour * shape / 10, 2),
        )
        for shape, size in enumerate(sizes)
        for day in range(size)
        for hour in range(24)
    ]
    prices_df = create_df(
        spark,
        f"zone_id bigint, interval_start_utc timestamp_ntz, {PRICE_COLUMN} double",
        rows,
    )
    clustered_df, _ = price_shapes.cluster_shapes(
        price_shapes.compute_daily_shapes(prices_df)
    )
    expected = [
        (n, n, approx(0, abs=1e-9)) for n, size in enumerate(sizes) for _ in range(size)
    ]
    assert (
        collect_sorted_tuples(clustered_df, "zone_id", "cluster_id", "distance")
        == expected
    )


def test_clustering_handles_cent_level_price_differences(spark):
    cents = np.random.default_rng(0).integers(0, 4, (1500, 24))
    rows = [
        (1, at("2015-01-01") + k * HOUR, (4000 + c) / 100)
        for k, c in enumerate(cents.flat)
    ]
    prices_df = create_df(
        spark,
        f"zone_id bigint, interval_start_utc timestamp_ntz, {PRICE_COLUMN} double",
        rows,
    )
    clustered_df, _ = price_shapes.cluster_shapes(
        price_shapes.compute_daily_shapes(prices_df)
    )
    labels = to_pandas(clustered_df).sort_values("date").cluster_id.values
    shapes = cents - cents.mean(axis=1, keepdims=True)
    centroids = np.array(
        [shapes[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert set(labels) == {0, 1, 2, 3}
    assert (
        np.linalg.norm(shapes[:, None] - centroids, axis=2).argmin(1) == labels
    ).mean() >= 0.98


def test_points_missing_from_seed_sample_get_their_own_clusters(spark):
    points_df = spark.range(500).selectExpr(
        "id", "array(double(greatest(id - 497, 0))) AS point"
    )
    clustered_df = with_nearest_centroid(
        points_df, fit_centroids(points_df, ["id"], 4, seed_rows=5), "cluster"
    )
    assert collect_sorted_tuples(clustered_df.groupBy("cluster").count(), "count") == [
        (1,),
        (1,),
        (498,),
    ]


def test_detects_injected_generation_faults_without_false_positives(spark):
    rng = np.random.default_rng(0)
    rows = [
        {
            "zone_id": 1,
            "interval_start_utc": at("2021-06-01") + hour * HOUR,
            "photovoltaics_mwh": max(0, 6 - abs(hour % 24 - 12)) * rng.uniform(60, 100),
            "wind_onshore_mwh": rng.uniform(50, 900),
            "lignite_mwh": rng.normal(500, 20),
        }
        for hour in range(24 * 30)
    ]
    source_columns = list(rows[0])[2:]
    rows[100]["lignite_mwh"] *= 10
    rows[240]["photovoltaics_mwh"] = 400.5
    rows[300]["wind_onshore_mwh"] = -1.5
    rows[400] |= dict.fromkeys(source_columns, 0.0)
    rows[500] |= dict.fromkeys(source_columns)
    rows[600] |= dict(zip(source_columns, (0.0, 400.0, 500.0)))
    expected_faults = (
        "outlier",
        "outlier",
        "negative",
        "all_zero",
        "empty",
        "round_estimate",
    )
    fault_hours = (
        rows[index]["interval_start_utc"] for index in (100, 240, 300, 400, 500, 600)
    )

    generation_df = table(spark, "generation_hours", [*rows, {"zone_id": 1}])
    scores_df = anomalies.score_generation(
        generation_df, anomalies.fit_profiles(generation_df)
    )
    actual = collect_sorted_tuples(
        scores_df, "interval_start_utc", "fault", "column_name"
    )
    assert len(actual) == len(rows)
    assert [row[:2] for row in actual if row[1]] == list(
        zip(fault_hours, expected_faults)
    )
    assert (actual[100][2], actual[240][2]) == ("lignite_mwh", "photovoltaics_mwh")


def test_every_timestamped_generation_row_is_scored_and_faults_rank_first(
    spark, odd_dir
):
    scores = to_pandas(anomalies.generation_anomaly_scores(spark, odd_dir))
    totals = run_sql_to_pandas("generation_totals", odd_dir).dropna(
        subset="interval_start_utc"
    )
    is_empty = scores.fault == "empty"
    assert (len(scores), is_empty.sum()) == (
        len(totals),
        totals.total_generation_mwh.isna().sum(),
    )
    assert scores.column_name[is_empty].isna().all()
    assert np.isfinite(scores.anomaly_score).all()
    by_fault = scores.groupby(scores.fault.notna()).anomaly_score
    assert by_fault.min()[True] > by_fault.max()[False]


def test_imputation_beats_zone_mean_baseline_on_masked_flows(spark, sample_dir):
    fact_df = read_market_fact(spark, sample_dir, trade=True)
    is_masked = "pmod(hash(zone_id, date, hour DIV 6), 10) = 0"
    masked_df = fact_df.withColumn(
        "net_flow_mwh", expr(f"if({is_masked}, NULL, net_flow_mwh)")
    )
    estimates = to_pandas(flow_imputation.impute_flows(masked_df)).set_index(
        list(ZONE_HOUR)
    )
    true_flows = (
        to_pandas(fact_df).groupby(list(ZONE_HOUR)).net_flow_mwh.first().dropna()
    )
    masked_keys = true_flows.index.intersection(estimates.index)
    baseline_rmse = rmse(
        true_flows.groupby("zone_id").transform("mean")[masked_keys],
        true_flows[masked_keys],
    )
    assert len(masked_keys) > 500
    assert (
        rmse(estimates.net_flow_mwh[masked_keys], true_flows[masked_keys])
        < 0.7 * baseline_rmse
    )


def test_imputes_one_estimate_per_zone_hour_with_null_flow(spark, odd_dir):
    fact_df = read_market_fact(spark, odd_dir, trade=True)
    fact_df = fact_df.withColumn(
        "net_flow_mwh", expr("if(zone_id = 4, NULL, net_flow_mwh)")
    )
    estimates = to_pandas(flow_imputation.impute_flows(fact_df))
    null_flow_keys = collect_sorted_tuples(
        fact_df.where("net_flow_mwh IS NULL").select(*ZONE_HOUR).distinct()
    )
    assert (
        sorted(zip(estimates.zone_id, estimates.interval_start_utc)) == null_flow_keys
    )
    assert np.isfinite(estimates.net_flow_mwh).all()
    assert set(estimates.method[estimates.zone_id == 4]) == {"market_model"}


def test_zone_model_weight_increases_smoothly_with_sample_size(spark):
    def make_row(zone: int, hour_offset: int, net_flow: float | None) -> tuple:
        return zone, at("2021-01-01") + hour_offset * HOUR, net_flow, 50.0, 40.0, 1000.0

    sizes = {1: 5, 2: 47, 3: 48, 4: 49, 5: 500}
    rows = [
        make_row(zone, k, 100.0) for zone, size in sizes.items() for k in range(size)
    ]
    rows += [make_row(9, k, -100.0) for k in range(649)] + [
        make_row(zone, 5000, None) for zone in sizes
    ]
    measures_ddl = double_columns_ddl(
        "net_flow_mwh", SHARE_COLUMN, PRICE_COLUMN, "total_generation_mwh"
    )
    fact_df = create_df(
        spark, f"zone_id bigint, interval_start_utc timestamp_ntz, {measures_ddl}", rows
    )
    actual = dict(
        collect_sorted_tuples(
            flow_imputation.impute_flows(fact_df), "zone_id", "net_flow_mwh"
        )
    )
    assert actual == approx({1: 1.1, 2: 48.9, 3: 50.0, 4: 51.0, 5: 99.1}, abs=0.1)
