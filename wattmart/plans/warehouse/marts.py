"""The warehouse models: staged and enriched fact rows, and the three marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, month, year
from pyspark.sql.types import StructType

from wattmart.functions import labels
from wattmart.functions.exact import (
    percentage,
    round_half_up,
    rounded_mean,
    rounded_ratio,
    rounded_stddev,
    rounded_sum,
    to_thousandths_sql,
)
from wattmart.plans.warehouse.descriptions import DAILY_SUMS, annotate_schema
from wattmart.plans.warehouse.fact import read_market_fact
from wattmart.plans.warehouse.generation import TOTALS
from wattmart.sources.schemas import (
    FLOW_AMOUNTS,
    RENEWABLE_SOURCES,
    ZONE_HOUR,
    double_columns_ddl,
)
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir

# Maps merit-order mart columns to the hourly columns they average.
MERIT_ORDER_MEANS = {
    "avg_renewable_share_pct": "renewable_share_pct",
    "avg_wind_share_pct": "wind_share_pct",
    "avg_solar_share_pct": "solar_share_pct",
    "avg_total_generation_mwh": "total_generation_mwh",
    "avg_renewable_mwh": "total_renewable_mwh",
}

HOURLY_MART_SCHEMA = f"""
    zone_id bigint, interval_start_utc timestamp_ntz, date date, year bigint, month bigint,
    hour bigint, day_of_week bigint, is_weekend boolean, is_peak_hour boolean, season string,
    renewable_share_bucket string, price_band string, spark_price_band string,
    trade_position string, {double_columns_ddl(*RENEWABLE_SOURCES, "total_wind_mwh", *TOTALS)},
    wind_share_pct double, solar_share_pct double, biomass_share_pct double, price_eur_mwh double,
    {double_columns_ddl(*FLOW_AMOUNTS, "net_flow_mwh", "market_value_keur", "renewable_market_value_keur")}
"""
DAILY_MART_SCHEMA = f"""
    zone_id bigint, date date, year bigint, month bigint, season string, is_weekend boolean,
    {double_columns_ddl(*DAILY_SUMS)},
    avg_renewable_share_pct double, max_renewable_share_pct double, min_renewable_share_pct double,
    avg_price_eur_mwh double, min_price_eur_mwh double, max_price_eur_mwh double,
    negative_price_hours bigint, hour_count bigint
"""
MERIT_ORDER_MART_SCHEMA = f"""
    zone_id bigint, renewable_share_bucket string, season string, is_peak_hour boolean,
    is_weekend boolean, year bigint, hour_count bigint, {double_columns_ddl(*MERIT_ORDER_MEANS)},
    avg_price_eur_mwh double, min_price_eur_mwh double, max_price_eur_mwh double,
    stddev_price_eur_mwh double, negative_price_hours bigint, negative_price_pct double
"""

# Each mart's schema, partition columns and sort columns.
_MART_LAYOUTS = {
    "hourly_mart": (HOURLY_MART_SCHEMA, ("year", "month"), ZONE_HOUR),
    "daily_mart": (DAILY_MART_SCHEMA, ("year", "month"), ("zone_id", "date")),
    "merit_order_mart": (
        MERIT_ORDER_MART_SCHEMA,
        ("year", "season"),
        ("zone_id", "renewable_share_bucket", "is_peak_hour"),
    ),
}


def mart_table(
    spark: SparkSession, warehouse_dir: str, name: str, prearranged: bool = False
) -> Table:
    """Return the table for the named mart. ``prearranged`` is passed through to ``Table``."""
    schema, partition_by, sort_by = _MART_LAYOUTS[name]
    path = join_path(warehouse_dir, "marts", name)
    schema = annotate_schema(name, schema)
    return Table(
        spark,
        path,
        schema,
        partition_by,
        sort_by,
        ordered=True,
        prearranged=prearranged,
    )


def mean_min_max_aggregates(name: str) -> list[Column]:
    """Return a column's ``avg_``, ``min_`` and ``max_`` aggregates, rounded to two decimals."""
    return [
        rounded_mean(name).alias(f"avg_{name}"),
        round_half_up(f"min({name})").alias(f"min_{name}"),
        round_half_up(f"max({name})").alias(f"max_{name}"),
    ]


def negative_price_aggregates(decimals: int) -> list[Column]:
    """Return aggregates for the count and percentage of rows with a negative price."""
    return [
        labels.negative_price_hours().alias("negative_price_hours"),
        percentage("count_if(price_eur_mwh < 0)", "count(*)", decimals).alias(
            "negative_price_pct"
        ),
    ]


def stage(fact: DataFrame) -> DataFrame:
    """Cast fact columns to the mart types and drop rows without a timestamp or a valid price.

    The coarse ``price_band`` is renamed to ``spark_price_band`` to avoid colliding with the mart
    column. Year and month are passed through, not recomputed, to preserve partition pruning.
    """
    renamed_df = fact.withColumnRenamed("price_band", "spark_price_band")
    target_types = {
        field.name: field.dataType for field in StructType.fromDDL(HOURLY_MART_SCHEMA)
    }
    casts = {
        field.name: col(field.name).cast(target_types[field.name])
        for field in renamed_df.schema
        if field.dataType != target_types.get(field.name, field.dataType)
    }
    typed_df = renamed_df.withColumns(casts)
    return typed_df.filter(isnotnull("interval_start_utc") & labels.is_valid_price())


def enrich(staged: DataFrame) -> DataFrame:
    """Add combined wind, source shares, peak flag, price band, share bucket and market value."""
    wind_kwh = f"{to_thousandths_sql('wind_offshore_mwh')} + {to_thousandths_sql('wind_onshore_mwh')}"
    generation_kwh = to_thousandths_sql("total_generation_mwh")

    def compute_value_keur(energy_column: str) -> Column:
        # Both factors are scaled by 1000, so the product is in micro-euros. Round to tens of euros.
        micro_euros = f"{to_thousandths_sql(energy_column)} * {to_thousandths_sql('price_eur_mwh')}"
        return rounded_ratio(micro_euros, "1e7D", 0) / 100

    return staged.withColumns(
        {
            "is_peak_hour": labels.is_peak_hour("interval_start_utc"),
            "renewable_share_bucket": labels.SHARE_BUCKETS.label("renewable_share_pct"),
            "price_band": labels.FINE_PRICE_BANDS.label("price_eur_mwh"),
            "total_wind_mwh": rounded_ratio(wind_kwh, "1000D", 2),
            "wind_share_pct": percentage(wind_kwh, generation_kwh),
            "solar_share_pct": percentage(
                to_thousandths_sql("photovoltaics_mwh"), generation_kwh
            ),
            "biomass_share_pct": percentage(
                to_thousandths_sql("biomass_mwh"), generation_kwh
            ),
            "market_value_keur": compute_value_keur("total_generation_mwh"),
            "renewable_market_value_keur": compute_value_keur("total_renewable_mwh"),
        }
    )


def summarise_days(hourly: DataFrame) -> DataFrame:
    """Aggregate hourly rows by zone and date for the daily mart, without deduplicating them."""
    return (
        hourly.groupBy("zone_id", "date")
        .agg(
            *(rounded_sum(source).alias(name) for name, source in DAILY_SUMS.items()),
            *mean_min_max_aggregates("renewable_share_pct"),
            *mean_min_max_aggregates("price_eur_mwh"),
            labels.negative_price_hours().alias("negative_price_hours"),
            count("*").alias("hour_count"),
        )
        .withColumns(
            {
                "year": year("date").cast("bigint"),
                "month": month("date").cast("bigint"),
                "season": labels.season("month(date)"),
                "is_weekend": labels.is_weekend("date"),
            }
        )
    )


def summarise_merit_order(hourly: DataFrame) -> DataFrame:
    """Aggregate merit-order statistics by zone, share bucket, season, peak, weekend and year."""
    group_keys = [
        "zone_id",
        "renewable_share_bucket",
        "season",
        "is_peak_hour",
        "is_weekend",
        "year",
    ]
    return (
        hourly.filter(isnotnull("price_eur_mwh"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("hour_count"),
            *(
                rounded_mean(source).alias(name)
                for name, source in MERIT_ORDER_MEANS.items()
            ),
            *mean_min_max_aggregates("price_eur_mwh"),
            rounded_stddev("price_eur_mwh").alias("stddev_price_eur_mwh"),
            *negative_price_aggregates(decimals=2),
        )
    )


def read_hourly(spark: SparkSession, input_dir: str, trade: bool = False) -> DataFrame:
    """Derive hourly mart rows from the history tables, with trade columns if ``trade`` is set."""
    return enrich(stage(read_market_fact(spark, input_dir, trade)))


def _store_mart(name: str, df: DataFrame, output_dir: str | None) -> DataFrame:
    table = mart_table(
        df.sparkSession, resolve_output_dir(df.sparkSession, output_dir), name
    )
    table.overwrite(df)
    return table.read()


def hourly_mart_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the hourly mart: source shares, peak flag, bands, buckets and market value."""
    return _store_mart(
        "hourly_mart", read_hourly(spark, input_dir, trade=True), output_dir
    )


def daily_mart_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily mart: generation totals, share and price statistics per zone and day."""
    return _store_mart(
        "daily_mart", summarise_days(read_hourly(spark, input_dir)), output_dir
    )


def merit_order_mart_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the merit-order mart: price statistics by renewable share bucket and time of use."""
    mart_df = summarise_merit_order(read_hourly(spark, input_dir))
    return _store_mart("merit_order_mart", mart_df, output_dir)


JOBS = (hourly_mart_build, daily_mart_build, merit_order_mart_build)
