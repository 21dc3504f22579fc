"""Hourly graph analysis of the grid: price-coupled regions and renewable flow tracing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct

from wattmart.functions.clock import to_epoch_hour, from_epoch_hour
from wattmart.functions.exact import exact_mean
from wattmart.operators.components import with_components
from wattmart.operators.hourly_graphs import MAX_ROWS_PER_TASK, NEIGHBOR_KEY
from wattmart.operators.mixing import with_mixed_values
from wattmart.plans.borders.neighbors import filter_reporting_neighbors
from wattmart.plans.history.flows import current_flows
from wattmart.plans.history.prices import current_prices
from wattmart.plans.warehouse.generation import with_totals
from wattmart.sources.schemas import BORDER
from wattmart.sources.tables import read_tables
from wattmart.storage.workspace import checkpoint_df


def find_coupled_regions(
    prices: DataFrame, borders: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Assign each current price a region: its connected component of equally priced zones."""
    epoch_hour = to_epoch_hour("interval_start_utc").alias("hour_no")
    nodes = checkpoint_df(prices.select(epoch_hour, "zone_id", "price_eur_mwh"))
    # One direction per border is enough. Hub zones are listed by their neighbours, so preserving
    # the listed direction limits the join fan-out to a few links per price.
    unique_borders = (
        borders.groupBy(least(*BORDER), greatest(*BORDER))
        .agg(F.min(struct(*BORDER)).alias("border"))
        .select("border.*")
    )
    links = checkpoint_df(
        nodes.join(unique_borders, "zone_id")
        .join(
            nodes.withColumnRenamed("zone_id", "neighbor_id"),
            [*NEIGHBOR_KEY, "price_eur_mwh"],
        )
        .select("hour_no", *BORDER)
    )
    return with_components(nodes, links, max_rows).select(
        "zone_id",
        from_epoch_hour("hour_no").alias("interval_start_utc"),
        "price_eur_mwh",
        col("component_id").alias("region_id"),
        col("component_size").alias("region_size"),
    )


def trace_renewables(
    generation_totals: DataFrame, flows: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Compute the renewable share of combined generation and imports per zone and hour.

    An import has the traced share of its source zone. Only current, positive imports from other
    zones with known generation can be traced. Duplicate generation rows are averaged.
    """
    # As a filter, this predicate would be pushed down and the totals computed three times.
    is_valid = "total_generation_mwh > 0 AND total_renewable_mwh IS NOT NULL"
    avg_generation = exact_mean(f"if({is_valid}, total_generation_mwh, NULL)")
    avg_renewable = exact_mean(f"if({is_valid}, total_renewable_mwh, NULL)")
    nodes = (
        generation_totals.filter("interval_start_utc IS NOT NULL")
        .groupBy(to_epoch_hour("interval_start_utc").alias("hour_no"), "zone_id")
        .agg(
            avg_generation.alias("supply"),
            (100 * avg_renewable / avg_generation).alias("own"),
        )
        .filter("supply IS NOT NULL")
    )
    links = flows.filter("total_imports_mwh > 0 AND zone_id != neighbor_id").select(
        to_epoch_hour("hour_utc").alias("hour_no"),
        *BORDER,
        col("total_imports_mwh").alias("inflow"),
    )
    return with_mixed_values(
        checkpoint_df(nodes), checkpoint_df(links), max_rows
    ).select(
        "zone_id",
        from_epoch_hour("hour_no").alias("interval_start_utc"),
        col("total_inflow").alias("traced_imports_mwh"),
        col("own").alias("own_share_pct"),
        col("mixed").alias("traced_share_pct"),
    )


def price_coupled_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find, for every hour, the regions of adjacent zones that cleared at the same price."""
    prices, borders = read_tables(spark, input_dir, "price_hours", "zone_borders")
    return find_coupled_regions(
        current_prices(prices), filter_reporting_neighbors(borders, prices)
    )


def renewable_flow_tracing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace imports through the grid to compute the renewable share of available power."""
    generation, flows = read_tables(spark, input_dir, "generation_hours", "flow_hours")
    traceable_flows = current_flows(filter_reporting_neighbors(flows, generation))
    return trace_renewables(with_totals(generation), traceable_flows)


JOBS = (price_coupled_regions, renewable_flow_tracing)
