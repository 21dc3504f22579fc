"""Not-null, unique and accepted-values data tests for the warehouse models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattmart.functions.labels import COARSE_PRICE_BANDS, FINE_PRICE_BANDS, SEASONS
from wattmart.operators.expectations import Expectations
from wattmart.plans.warehouse.build import build_from_history, open_warehouse
from wattmart.plans.warehouse.generation import TOTALS

# Data tests by model. Uniqueness is checked within each zone.
EXPECTATIONS = {
    "staged_fact": Expectations(
        not_null=("interval_start_utc", "price_eur_mwh", *TOTALS, "season"),
        unique=("interval_start_utc",),
        accepted_values={
            "season": SEASONS,
            "spark_price_band": COARSE_PRICE_BANDS.labels,
        },
    ),
    "hourly_mart": Expectations(
        not_null=(
            "interval_start_utc",
            "price_eur_mwh",
            "renewable_share_pct",
            "price_band",
        ),
        unique=("interval_start_utc",),
        accepted_values={"price_band": FINE_PRICE_BANDS.labels},
    ),
    "daily_mart": Expectations(
        not_null=("date", "avg_renewable_share_pct", "avg_price_eur_mwh"),
        unique=("date",),
    ),
    "merit_order_mart": Expectations(
        not_null=("renewable_share_bucket", "avg_price_eur_mwh")
    ),
}


def check_models(
    model_dfs: Mapping[str, DataFrame], per: Sequence[str] = ()
) -> DataFrame:
    """Return the result of every data test. Failures are reported as rows rather than raised."""
    result_dfs = (
        expectations.check(model_dfs[name], per).select(lit(name).alias("model"), "*")
        for name, expectations in EXPECTATIONS.items()
    )
    return reduce(DataFrame.unionByName, result_dfs)


def _load_or_build_models(
    spark: SparkSession, input_dir: str, output_dir: str | None, warehouse: bool
) -> dict[str, DataFrame]:
    if warehouse:
        return open_warehouse(spark, input_dir)
    return build_from_history(spark, input_dir, output_dir)


def warehouse_tests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: bool = False,
) -> DataFrame:
    """Build the warehouse, run the 21 data tests on its models and count the failures.

    If ``warehouse`` is true, the input is an existing warehouse and is not rebuilt.
    """
    return check_models(_load_or_build_models(spark, input_dir, output_dir, warehouse))


def warehouse_failures_by_zone(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: bool = False,
) -> DataFrame:
    """Report data test failures by zone to identify the feeds that need fixing."""
    results_df = check_models(
        _load_or_build_models(spark, input_dir, output_dir, warehouse), per=["zone_id"]
    )
    return results_df.filter("NOT passed").drop("passed")


JOBS = (warehouse_tests, warehouse_failures_by_zone)
