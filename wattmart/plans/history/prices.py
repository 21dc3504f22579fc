"""Resolve price revisions into current prices, version history and restated days.

For each zone-hour, the latest load takes precedence. Ties within a load resolve to the highest
price, and to null only if there is no non-null price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lag, lead, row_number, when

from wattmart.functions import alias_expressions
from wattmart.functions.clock import to_calendar_date
from wattmart.functions.exact import exact_mean
from wattmart.functions.labels import is_valid_price
from wattmart.operators.placement import broadcast_if_small
from wattmart.operators.ranks import with_row_number
from wattmart.operators.versions import newest
from wattmart.sources.schemas import ZONE_HOUR
from wattmart.sources.tables import read_table
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store
from wattmart.storage.workspace import checkpoint_df, resolve_output_dir

# The morning run reports each day's prices at 06:10 UTC on the following day.
REPORTING_DELAY = "INTERVAL 1 DAY 6 HOURS 10 MINUTES"

# Skew threshold: a zone-hour with more rows than this is split across multiple tasks.
MAX_ROWS_PER_WINDOW = 1_000_000


def _drop_null_timestamps(prices: DataFrame) -> DataFrame:
    return prices.filter(isnotnull("interval_start_utc"))


def current_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price per zone-hour, dropping hours where it is null or a placeholder."""
    latest = newest(
        _drop_null_timestamps(prices), ZONE_HOUR, ["loaded_at", "price_eur_mwh"]
    )
    return latest.filter(is_valid_price()).drop("loaded_at")


def read_current_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the price history and deduplicate it with ``current_prices``."""
    return current_prices(read_table(spark, input_dir, "price_hours"))


def _build_versions_by_window(loads: DataFrame) -> DataFrame:
    window = Window.partitionBy(*ZONE_HOUR).orderBy("valid_from")
    price = col("price_eur_mwh")
    is_change = (row_number().over(window) == 1) | ~price.eqNullSafe(
        lag(price).over(window)
    )
    changes = loads.withColumn("is_change", is_change).filter("is_change")
    return changes.select(
        *loads.columns,
        row_number().over(window).alias("version_no"),
        lead("valid_from").over(window).alias("valid_to"),
    )


def _build_versions_by_joins(loads: DataFrame) -> DataFrame:
    """Build versions using distributed row numbering and self-joins in place of lag and lead."""
    numbered = with_row_number(loads, ZONE_HOUR, "valid_from", "load_no")
    previous_prices = numbered.selectExpr(
        *ZONE_HOUR, "load_no + 1 AS load_no", "price_eur_mwh AS previous"
    )
    changes = (
        numbered.join(previous_prices, [*ZONE_HOUR, "load_no"], "left")
        .filter("load_no = 1 OR price_eur_mwh IS DISTINCT FROM previous")
        .select(*loads.columns)
    )
    versions = with_row_number(changes, ZONE_HOUR, "valid_from", "version_no")
    end_times = versions.selectExpr(
        *ZONE_HOUR, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, [*ZONE_HOUR, "version_no"], "left")


def price_versions(prices: DataFrame, max_rows: int = MAX_ROWS_PER_WINDOW) -> DataFrame:
    """Build an SCD Type 2 history with one row per zone-hour and period of unchanged price.

    Most hours have one or two loads. Skewed keys with more than ``max_rows`` rows, such as those
    from a runaway feed, are processed across multiple tasks instead of in one window partition.
    """
    timestamped_prices = _drop_null_timestamps(prices)
    keys = list(ZONE_HOUR)
    loads = timestamped_prices.groupBy(*keys, col("loaded_at").alias("valid_from")).agg(
        F.max("price_eur_mwh").alias("price_eur_mwh")
    )
    skewed_keys = checkpoint_df(
        timestamped_prices.groupBy(keys).count().filter(f"count > {max_rows}")
    )
    skewed_key_count = skewed_keys.count()
    if skewed_key_count:
        skewed_keys = broadcast_if_small(skewed_keys, skewed_key_count)
        regular_loads, skewed_loads = (
            loads.join(skewed_keys, keys, how) for how in ("left_anti", "left_semi")
        )
        versions = _build_versions_by_window(regular_loads).unionByName(
            _build_versions_by_joins(skewed_loads)
        )
    else:
        versions = _build_versions_by_window(loads)
    return versions.selectExpr(
        *keys,
        "int(version_no) AS version_no",
        "price_eur_mwh",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def find_restated_days(prices: DataFrame) -> DataFrame:
    """Return the zone-days whose current prices differ from those known at the morning run."""
    revision_sql = "struct(loaded_at, price_eur_mwh)"
    cutoff_sql = f"CAST(date(interval_start_utc) AS timestamp_ntz) + {REPORTING_DELAY}"
    price_aggs = {
        "reported": f"max(if(loaded_at <= {cutoff_sql}, {revision_sql}, NULL)).price_eur_mwh",
        "final": f"max({revision_sql}).price_eur_mwh",
    }
    count_aggs = alias_expressions(
        changed_hours="count_if(reported IS DISTINCT FROM final)",
        first_hours="count(reported)",
        final_hours="count(final)",
    )
    return (
        _drop_null_timestamps(prices)
        .groupBy("interval_start_utc", "zone_id")
        .agg(*alias_expressions(**price_aggs))
        .withColumns(
            {name: when(is_valid_price(name), col(name)) for name in price_aggs}
        )
        .groupBy("zone_id", to_calendar_date("interval_start_utc").alias("date"))
        .agg(
            *count_aggs,
            exact_mean("reported").alias("first_avg_eur_mwh"),
            exact_mean("final").alias("final_avg_eur_mwh"),
        )
        .filter("changed_hours > 0")
    )


def price_revision_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store a version history from repeated price loads, for point-in-time queries."""
    versions = price_versions(read_table(spark, input_dir, "price_hours"))
    return store(
        versions, join_path(resolve_output_dir(spark, output_dir), "price_versions")
    )


def daily_price_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show which daily average prices changed after the morning run had reported them."""
    return find_restated_days(read_table(spark, input_dir, "price_hours"))


JOBS = (price_revision_history, daily_price_restatements)
