"""Robust linear regression with the Huber loss, for any number of groups at once.

The loss is convex and piecewise quadratic, so Newton's method reaches the exact minimum once it
has identified the outliers: typically after four or five iterations. Each iteration is one
aggregation over the points of the unconverged groups. No task needs to hold an entire group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from wattmart.functions import alias_expressions
from wattmart.operators.placement import broadcast_if_small
from wattmart.operators.versions import newest
from wattmart.storage.workspace import checkpoint_df

# Columns of a candidate line, besides its group key and the damping factor that produced it.
_LINE_COLUMNS = ("centre", "level", "slope", "earlier_loss")

# Damping factors to try next, always including the safe value 1. With enough inliers, one
# aggressive value suffices; otherwise two values near the previous best are tried as well.
_DAMPINGS_SQL = """if(
    inner_0 > 0.25,
    array(damping / 1000, 1D),
    array_distinct(array(damping / 1000, damping / 5, least(damping * 5, 1D), 1D))
)"""
_MAX_CANDIDATES = 4

# The negative gradient (pull), the Hessian (inner) and a safe curvature bound for outliers
# (outer), each computed as means weighted by powers of the centred x.
_MEAN_EXPRS = {
    f"{weight}_{power}": f"avg({weight}_weight{' * dx' * power})"
    for weight, num_powers in (("pull", 2), ("inner", 3), ("outer", 3))
    for power in range(num_powers)
}


def _evaluate_candidates(
    points: DataFrame, candidates: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Return each group's lowest-loss candidate line, with its gradient and curvature."""
    line_exprs = {name: f"any_value({name})" for name in _LINE_COLUMNS}
    scored = (
        points.join(candidates, key)
        .selectExpr(
            "*", "x - centre AS dx", "y - level - slope * (x - centre) AS residual"
        )
        .selectExpr(
            "*",
            f"greatest(-{threshold}D, least(residual, {threshold}D)) AS pull_weight",
        )
        .selectExpr(
            "*",
            "if(pull_weight = residual, 1D, 0D) AS inner_weight",
            "if(pull_weight = residual, 0D, pull_weight / residual) AS outer_weight",
        )
        .groupBy(key, "damping")
        .agg(
            *alias_expressions(
                loss="avg(pull_weight * (residual - pull_weight / 2))",
                **line_exprs,
                **_MEAN_EXPRS,
            )
        )
        .selectExpr("*", "-loss AS merit")
    )
    return newest(
        scored, [key], ["merit"], ["damping", "loss", *_LINE_COLUMNS, *_MEAN_EXPRS]
    )


def _step_sql(damping: str) -> tuple[str, str]:
    """Return SQL expressions for the level and slope updates.

    Damping 0 gives the Newton step. Damping 1 gives the iteratively reweighted least squares
    (IRLS) step, which converges slowly but always reduces the loss.
    """
    a, b, c = (f"(inner_{power} + {damping} * outer_{power})" for power in range(3))
    determinant = f"{a} * {c} - {b} * {b}"
    return (
        f"coalesce(try_divide({c} * pull_0 - {b} * pull_1, {determinant}), 0D)",
        f"coalesce(try_divide({a} * pull_1 - {b} * pull_0, {determinant}), 0D)",
    )


def _next_candidates(best_fits: DataFrame, key: str) -> DataFrame:
    level_delta, slope_delta = _step_sql("tried")
    return best_fits.selectExpr("*", f"explode({_DAMPINGS_SQL}) AS tried").selectExpr(
        key,
        "centre",
        f"level + {level_delta} AS level",
        f"slope + {slope_delta} AS slope",
        "tried AS damping",
        "loss AS earlier_loss",
    )


def fit_huber_lines(
    points: DataFrame, initial_lines: DataFrame, key: str, threshold: float
) -> DataFrame:
    """Fit each group in ``initial_lines`` and return ``intercept``, ``slope`` and ``mean_loss``.

    ``points`` has the key, ``x`` and ``y``, and is read once per iteration, so it should be cached.
    ``initial_lines`` has an initial estimate per key: a ``slope`` and a ``level`` at ``centre``.
    The loss is quadratic for residuals up to ``threshold`` and linear beyond it. A group stops
    iterating once its loss no longer decreases.
    """
    level_delta, slope_delta = _step_sql("1D")
    expected_decrease = f"{level_delta} * pull_0 + {slope_delta} * pull_1"
    is_converged = (
        f"{expected_decrease} <= 1e-18 * (loss + 1) OR loss >= earlier_loss AS is_done"
    )

    candidates = initial_lines.selectExpr(
        key,
        "centre",
        "level",
        "slope",
        "1e-3 AS damping",
        "double('Infinity') AS earlier_loss",
    )
    active_count = initial_lines.count()
    converged_fits = []
    while True:
        lookup = broadcast_if_small(candidates, _MAX_CANDIDATES * active_count)
        best_fits = checkpoint_df(
            _evaluate_candidates(points, lookup, key, threshold).selectExpr(
                "*", is_converged
            )
        )
        converged_fits.append(best_fits.filter("is_done"))
        active_count = best_fits.filter("NOT is_done").count()
        if not active_count:
            return reduce(DataFrame.union, converged_fits).selectExpr(
                key, "level - slope * centre AS intercept", "slope", "loss AS mean_loss"
            )
        candidates = _next_candidates(best_fits.filter("NOT is_done"), key)
