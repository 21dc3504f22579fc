"""Merge new deliveries into the stored histories and incrementally refresh the marts by month."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from wattmart.functions import labels
from wattmart.functions.exact import exact_sum
from wattmart.plans.history import flows
from wattmart.plans.history.exports import GENERATION, PRICES
from wattmart.plans.warehouse import marts
from wattmart.plans.warehouse.build import build_from_history
from wattmart.plans.warehouse.fact import fact_table, market_fact
from wattmart.plans.warehouse.generation import with_decimal_totals
from wattmart.session import run_concurrently
from wattmart.storage.editions import SnapshotStore
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table, create_literal_df
from wattmart.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)

_BASELINE_DAYS_SCHEMA = (
    "zone_id bigint, date date, hour_count bigint, avg_price_eur_mwh double"
)


class MartCheckpoint:
    """Track how many loads of each feed have been applied to the marts.

    The checkpoint is stored in the fact table's folder, so a full rebuild by another job resets it.
    """

    _SCHEMA = "feed string, loads int"

    def __init__(self, spark: SparkSession, warehouse_dir: str) -> None:
        self._spark = spark
        self._editions = SnapshotStore(
            spark, join_path(fact_table(spark, warehouse_dir).path, "_loads")
        )

    def read(self) -> dict[str, int]:
        """Return the applied load count per feed, or an empty dict before the first refresh."""
        return dict(self._table(self._editions.current()).read_or_empty().collect())

    def record(self, load_counts: Mapping[str, int]) -> None:
        """Write the applied load counts as a new checkpoint snapshot."""
        entries = [
            {"feed": feed, "loads": count} for feed, count in load_counts.items()
        ]
        df = create_literal_df(self._spark, entries, self._SCHEMA)
        self._table(self._editions.current() + 1).overwrite(df.coalesce(1))

    def _table(self, version: int) -> Table:
        return Table(self._spark, self._editions.folder(version), self._SCHEMA)


def rebuild_months(
    spark: SparkSession, warehouse_dir: str, months: Collection[tuple[int, int]]
) -> None:
    """Rebuild the given months of the fact table and marts from the stored histories.

    The merit-order mart isn't partitioned by month, so its affected (year, season) partitions
    are replaced instead.
    """
    day_globs = [(f"{year:04}-{month:02}-*",) for year, month in months]
    generation, prices, flow_history = (
        get_history_table(spark, warehouse_dir).read_partitions(day_globs)
        for get_history_table in (
            GENERATION.table,
            PRICES.table,
            flows.flow_history_table,
        )
    )
    fact = fact_table(spark, warehouse_dir)
    hourly = marts.mart_table(spark, warehouse_dir, "hourly_mart", prearranged=True)
    daily, merit_order = (
        marts.mart_table(spark, warehouse_dir, name)
        for name in ("daily_mart", "merit_order_mart")
    )
    partitions = [(str(year), str(month)) for year, month in months]
    fact.replace_partitions(
        market_fact(with_decimal_totals(generation), prices, flow_history), partitions
    )
    hourly.replace_partitions(
        marts.enrich(marts.stage(fact.read_partitions(partitions))), partitions
    )
    daily.replace_partitions(
        marts.summarise_days(hourly.read_partitions(partitions)), partitions
    )

    season_map = dict(spark.range(1, 13).select("id", labels.season("id")).collect())
    seasons = {(str(year), season_map[month]) for year, month in months}
    season_hours = hourly.read_partitions(
        [
            (year, str(m))
            for year, season in seasons
            for m in season_map
            if season_map[m] == season
        ]
    )
    merit_order.replace_partitions(marts.summarise_merit_order(season_hours), seasons)


def refresh_marts(spark: SparkSession, warehouse_dir: str) -> None:
    """Rebuild the months changed by any job's loads since the last refresh.

    The checkpoint is written last, so an interrupted refresh is repeated on the next run.
    """
    journals = {
        "generation": GENERATION.journal(spark, warehouse_dir),
        "price": PRICES.journal(spark, warehouse_dir),
        "flow": flows.run_journal(spark, warehouse_dir),
    }
    checkpoint = MartCheckpoint(spark, warehouse_dir)
    applied_loads = checkpoint.read()
    changed_months = {
        (day.year, day.month)
        for feed, journal in journals.items()
        for day in journal.days_changed(after=applied_loads.get(feed, 0))
    }
    if changed_months:
        rebuild_months(spark, warehouse_dir, changed_months)
        checkpoint.record({feed: journal.loads for feed, journal in journals.items()})
    log.info("Rebuilt the months %s of %s", sorted(changed_months), warehouse_dir)


def _compare_days(
    baseline: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    keys = ["zone_id", "date"]
    daily_trade = hourly.groupBy(keys).agg(
        count_if(col("trade_position") == labels.UNKNOWN).alias("unknown_hours"),
        exact_sum("net_flow_mwh").alias("net_flow_mwh"),
    )
    baseline_metrics = baseline.toDF(
        *keys, "hour_count_before", "avg_price_before_eur_mwh"
    )
    return (
        daily.join(daily_trade, keys)
        .join(baseline_metrics, keys, "left")
        .fillna(0, ["hour_count_before"])
        .select(
            *baseline_metrics.columns,
            *(
                "hour_count",
                "daily_generation_mwh",
                "avg_renewable_share_pct",
                "avg_price_eur_mwh",
            ),
            *("negative_price_hours", "unknown_hours", "net_flow_mwh"),
        )
    )


def delivery_refresh_end_to_end(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new exports and flow runs, and rewrite only the affected mart partitions.

    The first run starts by building the warehouse from the history tables. The result compares
    each day of the refreshed marts with the baseline from that initial build.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    baseline = Table(
        spark, join_path(warehouse_dir, "journal", "first_days"), _BASELINE_DAYS_SCHEMA
    )
    if not baseline.exists():
        baseline.overwrite(
            build_from_history(spark, input_dir, warehouse_dir)["daily_mart"]
        )
    run_concurrently(
        spark,
        lambda: GENERATION.update(spark, input_dir, warehouse_dir),
        lambda: PRICES.update(spark, input_dir, warehouse_dir),
        lambda: flows.flow_ingest_daily_upsert(spark, input_dir, warehouse_dir),
    )
    refresh_marts(spark, warehouse_dir)
    daily = marts.mart_table(spark, warehouse_dir, "daily_mart").read()
    hourly = marts.mart_table(spark, warehouse_dir, "hourly_mart").read()
    return _compare_days(baseline.read(), daily, hourly)


JOBS = (delivery_refresh_end_to_end,)
