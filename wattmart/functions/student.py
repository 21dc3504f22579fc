"""The p-value of a regression slope under Student's t distribution.

Spark SQL has no built-in for this, and MLlib only tests one model at a time. The UDF runs on
per-group fit results, never on the underlying rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import expr, pandas_udf
from pyspark.sql.types import DoubleType

# With one parameter fixed at 1/2, this depth reaches full precision for any sample size.
_CONTINUED_FRACTION_DEPTH = 100


def _beta_continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate the incomplete beta continued fraction (DLMF 8.17.22) by backward recurrence."""
    tail = np.ones_like(x)
    for m in range(_CONTINUED_FRACTION_DEPTH, -1, -1):
        tail = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)) / tail
        if m:
            tail = 1 + m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)) / tail
    return 1 / tail


def _log_beta_half(a: float) -> float:
    """Return ln B(a, 1/2), using a series for large ``a`` to avoid log-gamma cancellation."""
    if a > 1e4:
        return math.log(math.pi / a) / 2 + 1 / (8 * a)
    return math.lgamma(a) + math.lgamma(0.5) - math.lgamma(a + 0.5)


def _two_sided_p_value(r_squared: pd.Series, freedom: pd.Series) -> pd.Series:
    r2 = r_squared.to_numpy(float)
    half_dof = freedom.where(freedom > 0).to_numpy(float) / 2
    # The continued fraction converges quickly on only one side of the mode, so use the symmetry
    # I_x(a, b) = 1 - I_(1-x)(b, a) on the other side.
    use_symmetry = r2 < 1.5 / (half_dof + 2.5)
    x = np.where(use_symmetry, r2, 1 - r2)
    a = np.where(use_symmetry, 0.5, half_dof)
    b = np.where(use_symmetry, half_dof, 0.5)
    with np.errstate(divide="ignore"):
        log_density = half_dof * np.log1p(-r2) + np.log(r2) / 2
    cdf = (
        np.exp(log_density - [*map(_log_beta_half, half_dof)])
        * _beta_continued_fraction(x, a, b)
        / a
    )
    return pd.Series(np.where(use_symmetry, 1 - cdf, cdf))


def slope_p_value(r_squared: str, degrees_of_freedom: str) -> Column:
    """Return the two-sided p-value for the null hypothesis that the slope is 0."""
    return pandas_udf(_two_sided_p_value, DoubleType())(
        expr(r_squared), expr(degrees_of_freedom)
    )
