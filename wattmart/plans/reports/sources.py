"""Monthly generation mix and capture price reports by generation source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, month, try_divide, year

from wattmart.functions.exact import exact_mean, to_thousandths_sql
from wattmart.plans.warehouse.fact import read_market_fact
from wattmart.sources.schemas import RENEWABLE_SOURCES, SOURCES, ZONE_HOUR
from wattmart.sources.tables import read_table

ZONE_MONTH = ("zone_id", "year", "month")


def _aggregate_by_source_and_month(
    df: DataFrame,
    sources: Sequence[str],
    extra_aggregates: Callable[[str], Mapping[str, str]] = lambda source: {},
) -> DataFrame:
    """Compute hour count, energy and ``extra_aggregates`` by zone, month and source.

    Groups with only null values are dropped. Source columns are unpivoted after aggregation
    to avoid multiplying the hourly rows.
    """

    def build_struct_sql(source: str) -> str:
        fields = {
            "source": f"'{source.removesuffix('_mwh')}'",
            "hour_count": f"count({source})",
            "energy_mwh": f"sum({to_thousandths_sql(source)}) / 1000",
            **extra_aggregates(source),
        }
        return f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"

    source_structs = expr(
        f"array({', '.join(map(build_struct_sql, sources))}) AS sources"
    )
    wide_df = df.groupBy(*ZONE_MONTH).agg(source_structs)
    return wide_df.selectExpr(*ZONE_MONTH, "inline(sources)").filter("hour_count > 0")


def compute_capture_prices(fact_df: DataFrame) -> DataFrame:
    """Compare each renewable source's capture price with the unweighted mean for the same hours."""

    def build_price_aggregates(source: str) -> dict[str, str]:
        price_sql = to_thousandths_sql("price_eur_mwh")
        return {
            "value_eur": f"sum({source} * price_eur_mwh)",
            "base_price": f"avg({price_sql}) FILTER (WHERE {source} IS NOT NULL) / 1000",
        }

    return _aggregate_by_source_and_month(
        fact_df, RENEWABLE_SOURCES, build_price_aggregates
    ).selectExpr(
        "* EXCEPT (value_eur, base_price)",
        "value_eur / 1000 AS market_value_keur",
        "try_divide(value_eur, energy_mwh) AS capture_price_eur_mwh",
        "base_price AS base_price_eur_mwh",
        "try_divide(try_divide(value_eur, energy_mwh), base_price) AS value_factor",
    )


def compute_monthly_mix(generation_df: DataFrame) -> DataFrame:
    """Compute each source's percentage of a zone's monthly generation, with the prior-year value.

    Duplicate rows for a zone and hour are averaged so that the hour counts once.
    """
    hourly_df = (
        generation_df.filter(isnotnull("interval_start_utc"))
        .groupBy(*ZONE_HOUR)
        .agg(
            year("interval_start_utc").alias("year"),
            month("interval_start_utc").alias("month"),
            *(exact_mean(source).alias(source) for source in SOURCES),
        )
    )
    energy = expr(to_thousandths_sql("energy_mwh"))
    total_energy = F.sum(energy).over(Window.partitionBy(*ZONE_MONTH))
    year_window = Window.partitionBy("zone_id", "month", "source").orderBy("year")
    return (
        _aggregate_by_source_and_month(hourly_df, SOURCES)
        .withColumn("mix_pct", try_divide(100 * energy, total_energy))
        .withColumn(
            "prior_year_mix_pct",
            F.max("mix_pct").over(year_window.rangeBetween(-1, -1)),
        )
    )


def capture_price_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each renewable source's capture price with the monthly average price."""
    return compute_capture_prices(read_market_fact(spark, input_dir))


def generation_mix_monthly(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each zone's monthly generation mix with a year-over-year comparison."""
    return compute_monthly_mix(read_table(spark, input_dir, "generation_hours"))


JOBS = (capture_price_by_source, generation_mix_monthly)
