"""Flow map pipeline: ingest responses, export the history as CSV and build the map data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from wattmart.plans.borders.flow_map import arcs, average_net_flows, classify_borders
from wattmart.plans.flows.ingest import read_flow_csv, write_flow_csv
from wattmart.plans.history.flows import flow_ingest_daily_upsert
from wattmart.sources.schemas import BORDER
from wattmart.sources.tables import read_tables
from wattmart.storage.files import join_path
from wattmart.storage.parquet import materialize_sparse
from wattmart.storage.workspace import checkpoint_df, resolve_output_dir

log = logging.getLogger(__name__)


def build_map_borders(
    flows: DataFrame, borders: DataFrame, zones: DataFrame
) -> DataFrame:
    """Combine border arcs and statuses with a full outer join, scanning the flows only once."""
    averages = checkpoint_df(average_net_flows(flows))
    join_keys = list(BORDER)
    statuses = classify_borders(averages, borders, zones).selectExpr(
        *join_keys, "neighbor_name AS configured_name", "status"
    )
    return (
        statuses.join(arcs(averages, zones).drop("avg_net_flow_mwh"), join_keys, "full")
        .join(averages, join_keys, "left")
        .selectExpr(
            *join_keys,
            "nvl(neighbor_name, configured_name) AS neighbor_name",
            "nvl(row_count, 0) AS row_count",
            *("first_hour_utc", "last_hour_utc", "avg_net_flow_mwh", "status"),
            *("from_latitude", "from_longitude", "to_latitude", "to_longitude"),
            *("color", "line_width", "label"),
        )
    )


def flow_map_end_to_end(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    flows_csv: str | None = None,
) -> DataFrame:
    """Load new flow runs, export the history as CSV, and write map data built from those files.

    If ``flows_csv`` is given, only the last step runs, reading from that folder. If there are no
    arcs to draw, existing map data is left unchanged.
    """
    warehouse_dir = resolve_output_dir(spark, output_dir)
    if flows_csv is None:
        flows_csv = join_path(warehouse_dir, "flows_csv")
        write_flow_csv(
            flow_ingest_daily_upsert(spark, input_dir, warehouse_dir), flows_csv
        )
    lookup_tables = read_tables(spark, input_dir, "zone_borders", "market_zones")
    map_borders = checkpoint_df(
        build_map_borders(read_flow_csv(spark, flows_csv), *lookup_tables)
    )
    path = join_path(warehouse_dir, "flow_map", "borders")
    if map_borders.filter("color IS NOT NULL").isEmpty():
        log.warning("There are no arcs to draw; nothing is written to %s", path)
        return map_borders
    return materialize_sparse(map_borders, path)


JOBS = (flow_map_end_to_end,)
