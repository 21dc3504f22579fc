"""Datasets for the map of average cross-border flows. Rendering is left to a plotting tool."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    rint,
    try_divide,
    when,
)

from wattmart.functions import alias_expressions
from wattmart.functions.exact import to_thousandths_sql
from wattmart.sources.schemas import BORDER
from wattmart.sources.tables import read_tables
from wattmart.storage.files import join_path
from wattmart.storage.parquet import materialize_sparse
from wattmart.storage.workspace import cached, resolve_output_dir

log = logging.getLogger(__name__)

# Map styling: arc colours, minimum and maximum arc widths, MWh per unit of width on the fixed
# scale, and marker sizes.
EXPORT_COLOR = "#74C476"
IMPORT_COLOR = "#EF6548"
MIN_WIDTH = 1.0
MAX_WIDTH = 10.0
MWH_PER_WIDTH = 500.0
HOME_MARKER_SIZE = 14
NEIGHBOR_MARKER_SIZE = 8

_MAP_TABLES = ("flow_hours", "zone_borders", "market_zones")


def average_net_flows(flows: DataFrame) -> DataFrame:
    """Average exports minus imports per border, over the ``row_count`` rows that have both."""
    net_flow_sql = f"{to_thousandths_sql('total_exports_mwh')} - {to_thousandths_sql('total_imports_mwh')}"
    mean_sql = f"try_divide(sum({net_flow_sql}), count({net_flow_sql}) * 1000D)"
    valid_hour_sql = "nvl2(total_exports_mwh - total_imports_mwh, hour_utc, NULL)"
    return flows.groupBy(*BORDER).agg(
        *alias_expressions(
            row_count=f"count({net_flow_sql})", avg_net_flow_mwh=mean_sql
        ),
        *alias_expressions(
            first_hour_utc=f"min({valid_hour_sql})",
            last_hour_utc=f"max({valid_hour_sql})",
        ),
    )


def _as_neighbors(zones: DataFrame) -> DataFrame:
    return zones.selectExpr(
        "zone_id AS neighbor_id",
        "zone_name AS neighbor_name",
        "latitude AS to_latitude",
        "longitude AS to_longitude",
    )


def arcs(avg_flows: DataFrame, zones: DataFrame) -> DataFrame:
    """Build one arc per border that has a net flow and coordinates for both endpoints.

    Widths are scaled to the zone's largest flow. A neighbour listed in ``zones`` without
    coordinates gets no arc but still counts towards the scale.
    """
    origins = zones.selectExpr(
        "zone_id", "latitude AS from_latitude", "longitude AS from_longitude"
    )
    coordinate_cols = ["from_latitude", "from_longitude", "to_latitude", "to_longitude"]
    avg_net_flow = col("avg_net_flow_mwh")
    max_abs_flow = F.max(F.abs(avg_net_flow)).over(Window.partitionBy("zone_id"))
    width = greatest(
        lit(MIN_WIDTH), try_divide(MAX_WIDTH * F.abs(avg_net_flow), max_abs_flow)
    )
    label = format_string(
        "%s: %d MWh", "neighbor_name", rint(avg_net_flow).cast("long")
    )
    return (
        avg_flows.filter(avg_net_flow.isNotNull())
        .join(_as_neighbors(zones), "neighbor_id")
        .join(origins, "zone_id")
        .select(
            *BORDER,
            "neighbor_name",
            *coordinate_cols,
            avg_net_flow,
            when(avg_net_flow > 0, EXPORT_COLOR).otherwise(IMPORT_COLOR).alias("color"),
            width.alias("line_width"),
            label.alias("label"),
        )
        .dropna(subset=coordinate_cols)
    )


def classify_borders(
    avg_flows: DataFrame, borders: DataFrame, zones: DataFrame
) -> DataFrame:
    """Classify every configured border of a reporting zone as 'Export', 'Import' or 'No data'."""
    avg_net_flow = col("avg_net_flow_mwh")
    status = (
        when(avg_net_flow.isNull(), "No data")
        .when(avg_net_flow > 0, "Export")
        .otherwise("Import")
    )
    configured = borders.distinct().withColumn("is_configured", lit(True))
    return (
        configured.join(avg_flows, list(BORDER), "full")
        .withColumn(
            "is_reporting", expr("count(row_count) OVER (PARTITION BY zone_id) > 0")
        )
        .filter("is_configured AND is_reporting")
        .join(_as_neighbors(zones), "neighbor_id", "left")
        .select(
            *BORDER,
            "neighbor_name",
            coalesce("row_count", lit(0)).alias("row_count"),
            avg_net_flow,
            status.alias("status"),
            (F.abs(avg_net_flow) / MWH_PER_WIDTH).alias("line_width"),
        )
    )


def build_markers(flows: DataFrame, borders: DataFrame, zones: DataFrame) -> DataFrame:
    """Build map markers for each reporting zone (labelled by code) and its neighbours (by name)."""
    locations = zones.withColumnRenamed("zone_id", "place_id").dropna(
        subset=["latitude", "longitude"]
    )
    is_home = col("place_id") == col("zone_id")
    return (
        borders.join(flows.select("zone_id").distinct(), "zone_id", "left_semi")
        .select("zone_id", explode(array(*BORDER)).alias("place_id"))
        .distinct()
        .join(locations, "place_id")
        .select(
            "zone_id",
            "place_id",
            "latitude",
            "longitude",
            is_home.alias("is_home"),
            when(is_home, HOME_MARKER_SIZE)
            .otherwise(NEIGHBOR_MARKER_SIZE)
            .alias("marker_size"),
            when(is_home, col("zone_code")).otherwise(col("zone_name")).alias("label"),
        )
    )


def flow_map_arcs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flow map's arcs: average net flow, endpoints, colour, width and label."""
    path = join_path(resolve_output_dir(spark, output_dir), "flow_map", "arcs")
    flows, zones = read_tables(spark, input_dir, "flow_hours", "market_zones")
    with cached(arcs(average_net_flows(flows), zones)) as arcs_df:
        if arcs_df.isEmpty():
            log.warning("There are no arcs to draw; nothing is written to %s", path)
            return arcs_df.limit(0)
        return materialize_sparse(arcs_df, path)


def flow_map_border_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each configured border's status (export, import or no data) and fixed-scale width."""
    flows, *dimension_tables = read_tables(spark, input_dir, *_MAP_TABLES)
    return classify_borders(average_net_flows(flows), *dimension_tables)


def flow_map_markers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return markers with coordinates and labels for each reporting zone and its neighbours."""
    return build_markers(*read_tables(spark, input_dir, *_MAP_TABLES))


JOBS = (flow_map_arcs, flow_map_border_status, flow_map_markers)
