"""Generation totals and the renewable share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattmart.functions.exact import percentage, row_sum_in_thousandths
from wattmart.sources.schemas import (
    CONVENTIONAL_SOURCES,
    RENEWABLE_SOURCES,
    SOURCES,
    ZONE_HOUR,
)
from wattmart.sources.tables import read_table

TOTALS = ("total_renewable_mwh", "total_generation_mwh", "renewable_share_pct")


def with_totals(generation: DataFrame) -> DataFrame:
    """Add the renewable total, the generation total and the renewable share in percent.

    The totals use the source columns that are present and skip nulls; a total is null only if
    it has no non-null input. The share is rounded half-even to two decimals.
    """
    available_columns = set(generation.columns)
    source_groups = {
        "renewable_kwh": RENEWABLE_SOURCES,
        "conventional_kwh": CONVENTIONAL_SOURCES,
    }
    group_sums = {
        group: row_sum_in_thousandths(
            [name for name in sources if name in available_columns]
        )
        for group, sources in source_groups.items()
    }
    total_kwh = (
        "coalesce(renewable_kwh + conventional_kwh, renewable_kwh, conventional_kwh)"
    )
    totals = (
        expr("renewable_kwh / 1000"),
        expr(f"{total_kwh} / 1000"),
        percentage("renewable_kwh", total_kwh, half_even=True),
    )
    return (
        generation.withColumns(group_sums)
        .withColumns(dict(zip(TOTALS, totals)))
        .drop(*source_groups)
    )


def with_decimal_totals(generation: DataFrame) -> DataFrame:
    """Add totals like ``with_totals``, for delivered values that may exceed three decimal places.

    At that precision, doubles can't distinguish a rounding tie from a near tie. Shares close to a
    midpoint are rounded using decimal arithmetic, exact for up to 15 places and totals below 1e12.
    """
    decimal_type = "decimal(27, 15)"

    def decimal_sum(sources: Sequence[str]) -> str:
        merge_sql = f"(total, mwh) -> try_cast(total + try_cast(nvl(mwh, 0) AS {decimal_type}) AS {decimal_type})"
        return f"aggregate(array({', '.join(sources)}), CAST(0 AS {decimal_type}), {merge_sql})"

    basis_points = "try_divide(10000 * total_renewable_mwh, total_generation_mwh)"
    lower_bound = f"rint({basis_points} - 0.5)"
    midpoint_sign = f"""sign(total_generation_mwh) * sign(
        20000 * {decimal_sum(RENEWABLE_SOURCES)}
        - try_cast(2 * {lower_bound} + 1 AS decimal(9)) * {decimal_sum(SOURCES)})"""
    rounded_share = f"rint({lower_bound} + 0.5 + {midpoint_sign} / 4) / 100 + 0D"
    share = f"nvl(if(abs({basis_points} - {lower_bound} - 0.5) < 1e-6, {rounded_share}, NULL), {TOTALS[2]})"
    return with_totals(generation).withColumn(TOTALS[2], expr(share))


def generation_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the renewable total, generation total and renewable share of each generation row."""
    return with_totals(read_table(spark, input_dir, "generation_hours")).select(
        *ZONE_HOUR, *TOTALS
    )


JOBS = (generation_totals,)
