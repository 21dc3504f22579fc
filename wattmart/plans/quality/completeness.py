"""Check the history tables for missing or duplicate data, and its impact on the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from wattmart.functions import alias_expressions
from wattmart.functions.clock import to_calendar_date
from wattmart.functions.labels import is_valid_price
from wattmart.operators.expectations import build_null_report
from wattmart.operators.hourly_series import find_gaps
from wattmart.operators.sieve import BloomFilter
from wattmart.plans.warehouse.fact import (
    HISTORY_TABLES,
    read_market_fact,
    unknown_trade_aggregates,
)
from wattmart.plans.warehouse.generation import with_totals
from wattmart.sources.schemas import GENERATION_MEASURES, ZONE_HOUR
from wattmart.sources.tables import read_tables


def _union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, prepending a column with the name of each row's source."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled)


def count_nulls_per_zone(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the null count and percentage for each table, zone and column that has nulls."""
    reports = {name: build_null_report(df, ["zone_id"]) for name, df in tables.items()}
    null_pct = 100 * col("null_count") / col("row_count")
    return _union_with_label(reports, "table_name").withColumn("null_pct", null_pct)


def _find_duplicate_keys(generation: DataFrame, prices: DataFrame) -> DataFrame:
    feeds = _union_with_label({"generation": generation, "price": prices}, "feed")
    is_duplicate = "count_if(feed = 'generation') > 1 OR count_if(feed = 'price') > 1"
    return (
        feeds.filter(isnotnull("interval_start_utc"))
        .groupBy(*ZONE_HOUR)
        .agg(*alias_expressions(is_repeated=is_duplicate))
        .filter("is_repeated")
        .select(*ZONE_HOUR)
    )


def find_duplicate_hours(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """The zone-hours that either table holds more than once, with rows, versions and fact rows.

    The keys are counted first, so that tasks don't hold the measures of hours that occur once.
    """
    bloom_filter = BloomFilter(_find_duplicate_keys(generation, prices))
    generation, prices = (
        bloom_filter.split(df, ZONE_HOUR)[0] for df in (generation, prices)
    )
    versions = _union_with_label(
        {
            "generation": generation.groupBy(*ZONE_HOUR, *GENERATION_MEASURES).count(),
            "price": prices.groupBy(*ZONE_HOUR, "price_eur_mwh").count(),
        },
        "feed",
    )

    def build_feed_counts(feed: str) -> list:
        matches_feed = col("feed") == feed
        return [
            F.sum(when(matches_feed, col("count")).otherwise(0)).alias(f"{feed}_rows"),
            count_if(matches_feed).alias(f"{feed}_versions"),
        ]

    valid_price_count = F.sum(when(is_valid_price(), col("count")).otherwise(0))
    return (
        versions.filter(isnotnull("interval_start_utc"))
        .groupBy(*ZONE_HOUR)
        .agg(
            *build_feed_counts("generation"),
            *build_feed_counts("price"),
            valid_price_count.alias("valid_prices"),
        )
        .filter("generation_rows > 1 OR price_rows > 1")
        .withColumn("fact_rows", col("generation_rows") * col("valid_prices"))
        .drop("valid_prices")
    )


def find_irregular_days(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Find zone-days that don't have exactly one fact row for each of the 24 hours.

    An hour's fact row count is the product of its row counts in both feeds, so no join is needed.
    """
    feeds = _union_with_label(
        {"generation": generation, "price": prices.filter(is_valid_price())}, "feed"
    )
    fact_row_count = "count_if(feed = 'generation') * count_if(feed = 'price')"
    daily_aggregates = alias_expressions(
        hour_count="sum(fact_rows)",
        distinct_hours="count(*)",
        missing_hours="array_except(sequence(0, 23), collect_list(hour))",
        repeated_hours="sort_array(collect_list(hour) FILTER (WHERE fact_rows > 1))",
    )
    return (
        feeds.filter("interval_start_utc IS NOT NULL")
        .groupBy(*ZONE_HOUR)
        .agg(
            *alias_expressions(
                hour="hour(interval_start_utc)", fact_rows=fact_row_count
            )
        )
        .filter("fact_rows > 0")
        .groupBy("zone_id", to_calendar_date("interval_start_utc").alias("date"))
        .agg(*daily_aggregates)
        .filter("hour_count != 24 OR distinct_hours != 24")
    )


def find_feed_gaps(
    generation: DataFrame, prices: DataFrame, flows: DataFrame
) -> DataFrame:
    """Find ranges of missing hours per feed and zone. Invalid prices count as missing."""
    hours_by_feed = {
        "generation": generation.select(*ZONE_HOUR),
        "price": prices.filter(is_valid_price()).select(*ZONE_HOUR),
        "flow": flows.select("zone_id", col("hour_utc").alias("interval_start_utc")),
    }
    return find_gaps(
        _union_with_label(hours_by_feed, "feed"),
        ["feed", "zone_id"],
        "interval_start_utc",
    )


def history_null_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls per zone in every column of the history tables, including generation totals."""
    generation, *other_tables = read_tables(spark, input_dir, *HISTORY_TABLES)
    return count_nulls_per_zone(
        dict(zip(HISTORY_TABLES, [with_totals(generation), *other_tables]))
    )


def duplicate_hour_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find zone-hours that fan out the fact join, separating exact duplicates from conflicts."""
    return find_duplicate_hours(
        *read_tables(spark, input_dir, "generation_hours", "price_hours")
    )


def unknown_trade_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the share of each zone's fact rows that lack cross-border flow data."""
    fact = read_market_fact(spark, input_dir, trade=True)
    return fact.groupBy("zone_id").agg(*unknown_trade_aggregates())


def incomplete_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the days in the daily mart that have missing or duplicate hours."""
    return find_irregular_days(
        *read_tables(spark, input_dir, "generation_hours", "price_hours")
    )


def missing_hour_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the missing hours per feed and zone, as ranges to backfill."""
    return find_feed_gaps(*read_tables(spark, input_dir, *HISTORY_TABLES))


JOBS = (
    history_null_report,
    duplicate_hour_keys,
    unknown_trade_rate,
    incomplete_days,
    missing_hour_gaps,
)
