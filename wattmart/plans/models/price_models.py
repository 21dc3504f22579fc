"""Predict an hour's price, and whether it is negative, from generation, trade and calendar data.

Both models are trained on the hours before a cutoff date and evaluated on the remaining hours.
They are linear, so training takes only a few aggregations over the examples. Zones are encoded by
statistics of their training hours rather than as categorical features, which scales to any number
of zones and handles unseen ones.

Each model directory contains the ``weights``, the ``zone_profiles`` and the holdout ``metrics``.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when, zeroifnull

from wattmart.functions import alias_expressions
from wattmart.functions.exact import exact_mean, round_half_up, rounded_mean
from wattmart.functions.labels import is_peak_hour, is_weekend
from wattmart.operators.placement import broadcast_if_small
from wattmart.plans.models.weights import (
    INTERCEPT,
    fit_weights,
    assemble_labelled_vectors,
    load_weights,
    save_weights,
    weighted_sum_sql,
)
from wattmart.plans.statistics.regressions import (
    PRICE_COLUMN,
    SHARE_COLUMN,
    read_points,
)
from wattmart.sources.schemas import ZONE_HOUR
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import cached, checkpoint_df, resolve_output_dir

log = logging.getLogger(__name__)

HOLDOUT_START = date(2021, 7, 1)

# Shift labels this far from 0 and 1 so that perfectly separable classes have a finite optimum.
_LABEL_SMOOTHING = 1e-4


def is_training_hour(holdout_start: date) -> Column:
    """Return a predicate for the hours before the holdout period."""
    return expr(f"interval_start_utc < TIMESTAMP_NTZ '{holdout_start}'")


def price_rmse(prediction: str) -> Column:
    """Return an aggregate expression for the root mean squared error of a price prediction."""
    return expr(f"sqrt(avg(pow({prediction} - {PRICE_COLUMN}, 2)))")


def build_hourly_examples(points: DataFrame) -> DataFrame:
    """Average the fact rows into one example per zone-hour."""
    source_columns = {
        PRICE_COLUMN: PRICE_COLUMN,
        "share": SHARE_COLUMN,
        "generation": "total_generation_mwh",
        "solar": "photovoltaics_mwh",
        "net_flow": "net_flow_mwh",
    }
    return (
        points.groupBy(*ZONE_HOUR)
        .agg(
            *(exact_mean(source).alias(name) for name, source in source_columns.items())
        )
        .withColumn("share", _fill_and_clip("share", 0, 100))
    )


def _fill_and_clip(expression: str, lower: float, upper: float) -> Column:
    """Fill nulls with 0 and clip to a plausible range to limit the leverage of faulty hours."""
    return expr(f"greatest({lower}D, least(coalesce({expression}, 0D), {upper}D))")


def _build_features() -> dict[str, Column]:
    """Build the feature expressions, keyed by name.

    Market features are percentages while calendar features lie in [-1, 1]. Regularization thus
    mainly shrinks the latter, which would otherwise extrapolate badly to unseen seasons.
    """
    time_col = "interval_start_utc"
    cycles = {
        "day": f"hour({time_col}) / 24",
        "half_day": f"hour({time_col}) / 12",
        "year": f"dayofyear({time_col}) / 365.25D",
    }
    return {
        "share": col("share"),
        "share_bend": expr("pow(share - 50, 2) / 100"),
        "solar_part": _fill_and_clip("100 * try_divide(solar, generation)", 0, 100),
        "exported_part": _fill_and_clip(
            "100 * try_divide(net_flow, generation)", -100, 100
        ),
        "surplus": _fill_and_clip(
            "100 * try_divide(generation, usual_generation) - 100", -50, 50
        ),
        "price_offset": zeroifnull("price_offset"),
        "share_offset": zeroifnull("share_offset"),
        "weekend": is_weekend(time_col).cast("double"),
        "peak": is_peak_hour(time_col).cast("double"),
        **{
            f"{cycle}_{trig_func}": expr(f"{trig_func}(2 * pi() * {phase})")
            for cycle, phase in cycles.items()
            for trig_func in ("sin", "cos")
        },
    }


@dataclass(frozen=True)
class _TrainTestSplit:
    """Training and holdout sets, with their feature names and training set statistics."""

    training: DataFrame
    held_out: DataFrame
    features: list[str]
    count: int
    negatives: int
    mean_price: float | None


def _split_train_test(
    points: DataFrame, model_dir: str, holdout_start: date
) -> _TrainTestSplit:
    """Split the examples by date, and save each zone's training profile relative to the market."""
    examples = checkpoint_df(build_hourly_examples(points))
    is_training = is_training_hour(holdout_start)
    training_df = examples.filter(is_training)
    count, negative_count, mean_price, mean_share = training_df.agg(
        F.count("*"),
        count_if(col(PRICE_COLUMN) < 0),
        exact_mean(PRICE_COLUMN),
        rounded_mean("share"),
    ).first()
    zone_stats = training_df.groupBy("zone_id").agg(
        (rounded_mean(PRICE_COLUMN) - round(mean_price or 0, 2)).alias("price_offset"),
        (rounded_mean("share") - (mean_share or 0)).alias("share_offset"),
        rounded_mean("generation").alias("usual_generation"),
    )
    profiles = store(zone_stats, join_path(model_dir, "zone_profiles"))
    joined = examples.join(
        broadcast_if_small(profiles, profiles.count()), "zone_id", "left"
    )
    features = _build_features()
    features_df = joined.withColumns(features)
    splits = features_df.filter(is_training), features_df.filter(~is_training)
    return _TrainTestSplit(*splits, list(features), count, negative_count, mean_price)


def _save_and_build_score_sql(
    spark: SparkSession, weights: dict[str, float], model_dir: str
) -> str:
    """Save the weights, then build the scoring SQL expression from the reloaded values."""
    path = join_path(model_dir, "weights")
    save_weights(spark, weights, path)
    return weighted_sum_sql(load_weights(spark, path))


def _report_metrics(metrics: DataFrame, model_dir: str) -> None:
    stored = store(metrics, join_path(model_dir, "metrics"))
    log.info("Held-out results of %s: %s", model_dir, stored.first().asDict())


def predict_prices(
    points: DataFrame, model_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a price model, then predict the holdout hours with the saved model."""
    split = _split_train_test(points, model_dir, holdout_start)
    if not split.count:
        log.warning("There are no hours before %s to learn prices from", holdout_start)
        return split.held_out.selectExpr(
            *ZONE_HOUR, PRICE_COLUMN, "double(NULL) AS predicted_eur_mwh"
        )

    vectors = assemble_labelled_vectors(
        split.training, split.features, col(PRICE_COLUMN)
    )
    estimator = LinearRegression(solver="normal", regParam=0.5, standardization=False)
    weights = fit_weights(estimator, vectors, split.features)
    predicted_price = round_half_up(
        _save_and_build_score_sql(points.sparkSession, weights, model_dir)
    )
    predictions = split.held_out.select(
        *ZONE_HOUR, PRICE_COLUMN, predicted_price.alias("predicted_eur_mwh")
    )
    metrics = predictions.agg(
        F.count("*").alias("hour_count"),
        price_rmse("predicted_eur_mwh").alias("model_rmse"),
        price_rmse(f"{split.mean_price}D").alias("baseline_rmse"),
    )
    _report_metrics(metrics, model_dir)
    return predictions


def _fit_logistic_regression(split: _TrainTestSplit) -> dict[str, float]:
    """Fit a logistic regression by Newton's method, which converges in about a dozen iterations."""
    label = when(col(PRICE_COLUMN) < 0, 1 - _LABEL_SMOOTHING).otherwise(
        _LABEL_SMOOTHING
    )
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.01, tol=1e-3)
    with cached(
        assemble_labelled_vectors(split.training, split.features, label)
    ) as vectors:
        return fit_weights(estimator, vectors, split.features)


def score_negative_prices(
    points: DataFrame, model_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a classifier for negative prices, then score the holdout hours with it.

    If the training set lacks either class, every hour gets its base rate of negative prices.
    """
    split = _split_train_test(points, model_dir, holdout_start)
    is_negative = col(PRICE_COLUMN) < 0
    label = is_negative.cast("double").alias("label")
    if 0 < split.negatives < split.count:
        log_odds = _save_and_build_score_sql(
            points.sparkSession, _fit_logistic_regression(split), model_dir
        )
        probability = expr(f"1 / (1 + exp(-{log_odds}))")
    else:
        fallback_weights = {INTERCEPT: math.inf if split.negatives else -math.inf}
        save_weights(
            points.sparkSession, fallback_weights, join_path(model_dir, "weights")
        )
        probability = lit(split.negatives / max(split.count, 1))
    scores = split.held_out.select(
        *ZONE_HOUR,
        PRICE_COLUMN,
        is_negative.alias("is_negative"),
        probability.alias("probability"),
    )

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    roc_auc = evaluator.evaluate(scores.select("probability", label))
    class_counts = alias_expressions(
        negative_hours="count_if(is_negative)", other_hours="count_if(NOT is_negative)"
    )
    has_both_classes = expr("negative_hours > 0 AND other_hours > 0")
    _report_metrics(
        scores.agg(*class_counts).withColumn(
            "roc_auc", when(has_both_classes, roc_auc)
        ),
        model_dir,
    )
    return scores


def price_model_holdout(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a price model on generation mix, trade and calendar, and predict the holdout hours."""
    model_dir = join_path(resolve_output_dir(spark, output_dir), "models", "price")
    return predict_prices(
        read_points(spark, input_dir, trade=True), model_dir, holdout_start
    )


def negative_price_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Train a classifier for negative prices, and score the holdout hours."""
    model_dir = join_path(
        resolve_output_dir(spark, output_dir), "models", "negative_price"
    )
    points = read_points(spark, input_dir, trade=True)
    return score_negative_prices(points, model_dir, holdout_start)


JOBS = (price_model_holdout, negative_price_classifier)
