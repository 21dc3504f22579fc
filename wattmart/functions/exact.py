"""Decimal-exact sums and rounding for values stored as doubles.

Market data is published in decimals but stored as doubles, so ``0.1 + 0.2`` isn't ``0.3``
and a mean of exactly 1.005 may round either way depending on row order. Casting to ``DECIMAL``
fixes that but costs a string conversion per value. These expressions scale values to integer
thousandths instead (kWh, tenths of a cent). Doubles represent integers up to 2**53 exactly, so
the sums are exact in any order, and the single final division produces a rounding tie only
when the decimal value is one. Values with more decimal places, and totals above 9e12, fall back
to ordinary floating-point arithmetic, without truncation or overflow.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

# Multiplying by the next double above 1 moves an exact half just past the tie, away from zero.
_TIE_BREAK_FACTOR = math.nextafter(1.0, 2.0)


def to_thousandths_sql(value: str) -> str:
    """Return SQL for ``value`` times 1000, an exact integer for up to three decimal places."""
    scaled = f"({value}) * 1000D"
    return f"if(rint({scaled}) / 1000D = ({value}), rint({scaled}), {scaled})"


def row_sum_in_thousandths(columns: Sequence[str]) -> Column:
    """Sum across columns in thousandths, ignoring nulls; null if all are null or none are given."""
    if not columns:
        return lit(None).cast("double")
    total = " + ".join(
        f"coalesce({to_thousandths_sql(column)}, 0D)" for column in columns
    )
    return expr(f"if(coalesce({', '.join(columns)}) IS NULL, NULL, {total})")


def exact_sum(value: str) -> Column:
    """Return the group's sum, independent of row order; null if it has no non-null values."""
    return expr(f"sum({to_thousandths_sql(value)}) / 1000D")


def exact_mean(value: str) -> Column:
    """Return the group's unrounded, order-independent mean; null if it has no non-null values."""
    return expr(f"try_divide(sum({to_thousandths_sql(value)}), count({value}) * 1000D)")


def rounded_ratio(
    numerator: str, denominator: str, decimals: int, half_even: bool = False
) -> Column:
    """Divide two integer values and round the result; null if the denominator is 0.

    Ties round away from zero, or to the nearest even digit if ``half_even`` is set.
    """
    scale_factor = f"{10**decimals}D"
    quotient = f"try_divide(({numerator}) * {scale_factor}, {denominator})"
    rounded = (
        f"rint({quotient})" if half_even else f"rint({quotient} * {_TIE_BREAK_FACTOR}D)"
    )
    # Adding zero turns -0.0 into 0.0.
    return expr(f"{rounded} / {scale_factor} + 0D")


def round_half_up(value: str, decimals: int = 2) -> Column:
    """Round a value, with ties away from zero."""
    return rounded_ratio(to_thousandths_sql(value), "1000D", decimals)


def percentage(
    numerator: str, denominator: str, decimals: int = 2, half_even: bool = False
) -> Column:
    """Return the ratio of two integers as a rounded percentage; null if the denominator is 0."""
    return rounded_ratio(f"100D * ({numerator})", denominator, decimals, half_even)


def rounded_sum(value: str, decimals: int = 2) -> Column:
    """Return the group's sum, rounded with ties away from zero."""
    return rounded_ratio(f"sum({to_thousandths_sql(value)})", "1000D", decimals)


def rounded_mean(value: str, decimals: int = 2) -> Column:
    """Return the group's mean, rounded with ties away from zero."""
    return rounded_ratio(
        f"sum({to_thousandths_sql(value)})", f"count({value}) * 1000D", decimals
    )


def rounded_stddev(value: str, decimals: int = 2) -> Column:
    """Return the group's rounded sample standard deviation; null for a single value.

    A standard deviation can also be an exact tie, e.g. for 0, 0, 0 and 0.01. Rounding to eleven
    decimal places first removes floating-point noise so that such ties round correctly.
    """
    return rounded_ratio(f"rint(stddev_samp({value}) * 1e11D)", "1e11D", decimals)


def nan_as_null(value: str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return expr(f"nanvl({value}, NULL)")
