"""Fit linear models with MLlib and store them as tables with one weight per feature."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array

from wattmart.storage.parquet import Table, create_literal_df

INTERCEPT = "intercept"

_SCHEMA = "feature string, weight double"

# Summation order across tasks adds floating-point noise around the ninth decimal of a weight.
# Rounding removes it, so predictions are exactly reproducible across runs.
_DECIMALS = 4


def assemble_labelled_vectors(
    examples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    """Convert examples to the ``features`` vector and ``label`` columns that MLlib expects."""
    vector = array_to_vector(array(*features))
    return examples.select(vector.alias("features"), label.alias("label"))


def fit_weights(
    estimator: Estimator, vectors: DataFrame, features: Sequence[str]
) -> dict[str, float]:
    """Fit a linear model on ``assemble_labelled_vectors`` output and return its rounded weights."""
    model = estimator.fit(vectors)
    weights = {
        INTERCEPT: model.intercept,
        **dict(zip(features, model.coefficients.toArray())),
    }
    return {name: round(float(weight), _DECIMALS) for name, weight in weights.items()}


def save_weights(spark: SparkSession, weights: Mapping[str, float], path: str) -> None:
    """Overwrite the table at ``path`` with one row per weight."""
    rows = [{"feature": name, "weight": weight} for name, weight in weights.items()]
    Table(spark, path, _SCHEMA).overwrite(
        create_literal_df(spark, rows, _SCHEMA).coalesce(1)
    )


def load_weights(spark: SparkSession, path: str) -> dict[str, float]:
    """Load the weights written by ``save_weights``."""
    return dict(Table(spark, path, _SCHEMA).read().collect())


def weighted_sum_sql(weights: Mapping[str, float]) -> str:
    """Build a SQL expression for the intercept plus the weighted sum of the feature columns."""
    terms = (
        f"{weights[name]}D * {name}" for name in sorted(weights) if name != INTERCEPT
    )
    return f"({' + '.join([f'{weights[INTERCEPT]}D', *terms])})"
