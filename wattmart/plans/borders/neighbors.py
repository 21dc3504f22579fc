"""Filter borders to those whose neighbouring zone reports its own data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattmart.operators.placement import prepare_lookup


def filter_reporting_neighbors(border_df: DataFrame, reports: DataFrame) -> DataFrame:
    """Keep the rows whose ``neighbor_id`` appears as a ``zone_id`` in ``reports``.

    Many neighbours report no data. An analysis that needs both sides of a border can filter out
    their rows before the first shuffle, at the cost of scanning one column.
    """
    reporting_zones = prepare_lookup(
        reports.selectExpr("zone_id AS neighbor_id").distinct()
    )
    return border_df.join(reporting_zones, "neighbor_id", "left_semi")
