"""Linear regression on a few features, for any number of groups at once."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wattmart.functions import alias_expressions

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def _compute_covariances(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute per-group means, variances and covariances (``cov_<i>_<j>``, by column index)."""

    def covariance_sql(a: str, b: str) -> str:
        return (
            f"if(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({a}, {b}), 0D)"
        )

    pairs = combinations_with_replacement(enumerate(columns), 2)
    return df.groupBy(*keys).agg(
        *alias_expressions(
            row_count="count(*)",
            **{f"{name}_mean": f"avg({name})" for name in columns},
            **{f"{name}_variance": covariance_sql(name, name) for name in columns},
            **{f"cov_{i}_{j}": covariance_sql(a, b) for (i, a), (j, b) in pairs},
        )
    )


def _eliminate_feature(fit: DataFrame, columns: Sequence[str], step: int) -> DataFrame:
    """Eliminate one feature from the later columns' covariances and store the multipliers."""
    feature = columns[step]
    target_index = len(columns) - 1
    pivot = f"cov_{step}_{step}"
    remaining_indices = range(step + 1, target_index + 1)
    is_independent = f"{pivot} > {_COLLINEARITY_TOLERANCE} * {feature}_variance"
    multipliers = {
        j: f"if({is_independent}, try_divide(cov_{step}_{j}, {pivot}), 0D)"
        for j in remaining_indices
    }
    residual_covariances = {
        f"cov_{i}_{j}": f"cov_{i}_{j} - cov_{step}_{i} * {multipliers[j]}"
        for i, j in combinations_with_replacement(remaining_indices, 2)
    }
    residual_variance = (
        f"greatest({residual_covariances[f'cov_{target_index}_{target_index}']}, 0D)"
    )
    updates = {
        **residual_covariances,
        **{f"cov_{step}_{j}": multipliers[j] for j in remaining_indices},
        f"{feature}_r_squared": f"1 - try_divide({residual_variance}, {columns[target_index]}_variance)",
        "is_determined": f"is_determined AND {is_independent}",
    }
    return fit.withColumns({column: F.expr(expr) for column, expr in updates.items()})


def fit_per_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on ``features`` (all non-null) in each group, without regularization.

    The result has ``row_count``, ``intercept``, ``is_determined`` and, per feature,
    ``<feature>_mean``, ``<feature>_coef`` and ``<feature>_r_squared``: the fraction of variance
    explained by the features up to and including that one. A feature that is linearly dependent
    on earlier ones gets the coefficient 0 and sets ``is_determined`` to false.

    One aggregation yields each group's covariances, so group sizes don't matter. The normal
    equations are then solved by Gaussian elimination, implemented as column expressions.
    """
    columns = [*features, target]
    target_index = len(features)
    fit = _compute_covariances(df, keys, columns).withColumn("is_determined", lit(True))
    for step in range(target_index):
        fit = _eliminate_feature(fit, columns, step)
    for step in reversed(range(target_index)):
        solved_terms = "".join(
            f" - cov_{step}_{j} * {columns[j]}_coef"
            for j in range(step + 1, target_index)
        )
        fit = fit.selectExpr(
            "*", f"cov_{step}_{target_index}{solved_terms} AS {columns[step]}_coef"
        )

    mean_contribution = " + ".join(f"{name}_coef * {name}_mean" for name in features)
    return fit.selectExpr(
        *keys,
        "row_count",
        "is_determined",
        f"{target}_mean - ({mean_contribution}) AS intercept",
        *(
            f"{name}_{stat}"
            for name in features
            for stat in ("mean", "coef", "r_squared")
        ),
    )
