"""Least-squares linear regression from moments that Spark aggregates in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wattmart.functions.exact import to_thousandths_sql

# An unexplained variance fraction below this is rounding noise, so the fit is treated as perfect.
_NOISE_TOLERANCE = 1e-12


def moments(x: str, y: str) -> Column:
    """Aggregate non-null points into a count, means and centered sums of squares and products.

    The sums are forced to exactly 0 for a constant column, which merging partial aggregates
    wouldn't otherwise guarantee.
    """
    x_varies = f"min({x}) < max({x})"
    y_varies = f"min({y}) < max({y})"
    return expr(f"""struct(
        count(*) AS n,
        avg({to_thousandths_sql(x)}) / 1000 AS mean_x,
        avg({to_thousandths_sql(y)}) / 1000 AS mean_y,
        if({x_varies}, var_pop({x}) * count(*), 0D) AS xx,
        if({x_varies} AND {y_varies}, covar_pop({x}, {y}) * count(*), 0D) AS xy,
        if({y_varies}, var_pop({y}) * count(*), 0D) AS yy
    )""")


def merge_moments(partials: str) -> Column:
    """Merge a non-empty array of partial moments into the moments of the combined data."""
    delta_x = "(b.mean_x - a.mean_x)"
    delta_y = "(b.mean_y - a.mean_y)"
    weight = "(b.n / (a.n + b.n))"
    return expr(
        f"""aggregate(slice({partials}, 2, size({partials})), {partials}[0], (a, b) -> struct(
        a.n + b.n AS n,
        a.mean_x + {delta_x} * {weight} AS mean_x,
        a.mean_y + {delta_y} * {weight} AS mean_y,
        a.xx + b.xx + {delta_x} * {delta_x} * a.n * {weight} AS xx,
        a.xy + b.xy + {delta_x} * {delta_y} * a.n * {weight} AS xy,
        a.yy + b.yy + {delta_y} * {delta_y} * a.n * {weight} AS yy
    ))"""
    )


def with_linear_fit(moments_df: DataFrame) -> DataFrame:
    """Flatten the ``moments`` struct and add least-squares regression statistics for y on x.

    Undefined statistics are null: all of them if x is constant, the correlation if y is
    constant, and the standard error if there are fewer than three points.
    """
    r = "try_divide(xy, sqrt(xx * yy))"
    residual_ss = "yy * (1 - coalesce(r_squared, 0))"
    return (
        moments_df.selectExpr("* EXCEPT (moments)", "moments.*")
        .selectExpr(
            "*",
            "try_divide(xy, xx) AS slope",
            f"if(1 - {r} * {r} < {_NOISE_TOLERANCE}, signum(xy), {r}) AS correlation",
        )
        .selectExpr(
            "*",
            "mean_y - slope * mean_x AS intercept",
            "pow(correlation, 2) AS r_squared",
        )
        .selectExpr(
            "*", f"sqrt(try_divide({residual_ss}, (n - 2) * xx)) AS slope_std_error"
        )
    )
