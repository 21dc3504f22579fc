"""Upsert export files into the generation and price history tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, expr, lit, when

from wattmart.functions.clock import to_calendar_date
from wattmart.functions.labels import is_valid_price
from wattmart.operators.placement import repartition_across_cores
from wattmart.operators.versions import newest
from wattmart.plans.exports import cleaning, lines
from wattmart.plans.history.journal import LoadJournal, filter_by_ids
from wattmart.plans.warehouse.generation import TOTALS
from wattmart.sources.schemas import GENERATION_MEASURES, ZONE_HOUR, double_columns_ddl
from wattmart.sources.tables import read_table
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import cached, resolve_output_dir


def _with_history_columns(df: DataFrame, change_kind: str) -> DataFrame:
    day = to_calendar_date("interval_start_utc")
    return df.withColumns({"change_kind": lit(change_kind), "day": day})


@dataclass(frozen=True)
class ExportHistory:
    """Incrementally loaded history of a feed's hourly ``measures``.

    ``cleans`` is the cleaning function for raw exports, and ``takes`` filters the rows to merge.
    """

    feed: str
    measures: Sequence[str]
    cleans: Callable[..., DataFrame]
    takes: Callable[[DataFrame], DataFrame] = lambda df: df

    def table(self, spark: SparkSession, warehouse_dir: str) -> Table:
        """Return the history table, partitioned by day."""
        schema = f"""
            zone_id bigint, interval_start_utc timestamp_ntz, {double_columns_ddl(*self.measures)},
            received_at timestamp_ntz, file_id bigint, line_no int, change_kind string, day date
        """
        path = join_path(warehouse_dir, f"{self.feed}_history")
        return Table(spark, path, schema, partition_by=("day",), sort_by=("zone_id",))

    def journal(self, spark: SparkSession, warehouse_dir: str) -> LoadJournal:
        """Return the journal of export files already loaded into the history."""
        columns = "file_id bigint, received_at timestamp_ntz"
        return LoadJournal(spark, warehouse_dir, f"{self.feed}_loads", columns)

    def update(
        self, spark: SparkSession, input_dir: str, warehouse_dir: str
    ) -> DataFrame:
        """Merge new exports and return all rows, first seeding a missing table from the input."""
        history = self.table(spark, warehouse_dir)
        if not history.exists():
            seed_df = _with_history_columns(
                read_table(spark, input_dir, f"{self.feed}_hours"), "kept"
            )
            history.overwrite(
                history.no_rows().unionByName(seed_df, allowMissingColumns=True)
            )
        self.merge(read_table(spark, input_dir, f"{self.feed}_files"), warehouse_dir)
        source_file_id = col("file_id").alias("source_file_id")
        return history.read().select(
            *ZONE_HOUR, *self.measures, source_file_id, "change_kind"
        )

    def merge(self, files: DataFrame, warehouse_dir: str) -> None:
        """Upsert the latest delivered row per zone-hour, replacing all existing rows for that key.

        Only files missing from the journal are read, and only their day partitions are rewritten.
        Merged rows keep their delivery metadata, so the result is independent of file order.
        ``change_kind`` is 'kept' or 'replaced' for seeded hours and 'added' for all others.
        """
        history = self.table(files.sparkSession, warehouse_dir)
        journal = self.journal(files.sparkSession, warehouse_dir)
        history.recover()
        pending = journal.pending(files.select("file_id", "received_at"))
        if pending.isEmpty():
            return
        new_files = repartition_across_cores(filter_by_ids(files, pending, "file_id"))
        exports = lines.split_exports(new_files.withColumn("feed", lit(self.feed)))
        cleaned = self.cleans(exports, with_rejected=True).drop(
            "further_columns", *TOTALS
        )

        with cached(cleaned):
            journal.quarantine(lines.select_rejected_lines(cleaned))
            accepted = self.takes(cleaned.filter("reason IS NULL"))
            updates = _with_history_columns(accepted, "added").select(history.columns)
            partitions = history.partitions_of(updates)
            merge_keys = list(ZONE_HOUR)
            existing = history.read_partitions(partitions)
            was_seeded = bool_or(col("change_kind") != "added")
            latest = newest(
                updates.unionByName(existing.join(updates, merge_keys, "left_semi")),
                merge_keys,
                cleaning.DELIVERY_ORDER,
                carry=[*self.measures, "day"],
                change_kind=when(was_seeded, "replaced").otherwise("added"),
            )
            unchanged = existing.join(updates, merge_keys, "left_anti")
            history.rewrite_partitions(unchanged.unionByName(latest))
        journal.record(pending, partitions)


def _clean_home_column(exports: DataFrame, with_rejected: bool) -> DataFrame:
    home_columns = expr(
        f"filter(value_columns, c -> c.column_name = '{lines.HOME_PRICE_COLUMN}')"
    )
    return cleaning.clean_prices(
        exports.withColumn("value_columns", home_columns), with_rejected
    )


def _filter_valid_home_prices(prices: DataFrame) -> DataFrame:
    return cleaning.filter_home_prices(prices).filter(is_valid_price())


GENERATION = ExportHistory(
    lines.GENERATION_FEED, GENERATION_MEASURES, cleaning.clean_generation
)
PRICES = ExportHistory(
    lines.PRICE_FEED, ("price_eur_mwh",), _clean_home_column, _filter_valid_home_prices
)


def generation_history_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert generation exports into the history table, replacing revised hours."""
    return GENERATION.update(spark, input_dir, resolve_output_dir(spark, output_dir))


def price_history_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert price exports into the history table. A missing price never replaces a valid one."""
    return PRICES.update(spark, input_dir, resolve_output_dir(spark, output_dir))


JOBS = (generation_history_upsert, price_history_upsert)
