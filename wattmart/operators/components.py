"""Connected components of hourly graphs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least

from wattmart.operators.hourly_graphs import (
    MAX_ROWS_PER_TASK,
    NODE_KEY,
    solve_by_hour,
    with_node_indices,
)
from wattmart.storage.editions import IterationStateStore
from wattmart.storage.workspace import checkpoint_df


def _label_components_locally(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Label components in memory using vectorised union-find with path compression."""
    nodes = nodes.sort_values(NODE_KEY, ignore_index=True)
    src, dst = with_node_indices(nodes, links)[["near", "far"]].to_numpy().T
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return nodes.assign(
        component_id=nodes["zone_id"].to_numpy()[root],
        component_size=np.bincount(root)[root],
    )


def _relink_to_min_neighbor(links: DataFrame, endpoint_sql: str) -> DataFrame:
    """Relink the nodes in ``endpoint_sql`` to the minimum id among each zone and its neighbours."""
    min_ids = links.groupBy(*NODE_KEY).agg(
        least(F.min("neighbor_id"), "zone_id").alias("smallest")
    )
    return (
        links.join(checkpoint_df(min_ids), NODE_KEY)
        .select(
            "hour_no",
            expr(endpoint_sql).alias("zone_id"),
            col("smallest").alias("neighbor_id"),
        )
        .where("zone_id != neighbor_id")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every zone linked to a smaller zone id has no other link."""
    endpoints = links.selectExpr(
        "hour_no", "posexplode(array(zone_id, neighbor_id)) AS (side, zone_id)"
    )
    per_zone = endpoints.groupBy(*NODE_KEY).agg(
        expr("min(side) = 0 AND count(*) > 1 AS breaks_star")
    )
    return per_zone.where("breaks_star").isEmpty()


def _label_components_distributed(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label components by alternating the large-star and small-star steps of Kiveris et al. (2014).

    Every component converges to a star centred on its smallest zone id, in practice within a
    logarithmic number of iterations.
    """
    state_store = IterationStateStore()
    while True:
        symmetric_links = links.unionByName(
            links.selectExpr(
                "hour_no", "neighbor_id AS zone_id", "zone_id AS neighbor_id"
            )
        )
        links = _relink_to_min_neighbor(
            symmetric_links, "if(neighbor_id > zone_id, neighbor_id, NULL)"
        )
        links = _relink_to_min_neighbor(links, "explode(array(zone_id, neighbor_id))")
        links = state_store.replace(links)
        if _is_star_forest(links):
            break
    labelled = nodes.join(links, NODE_KEY, "left").select(
        *nodes.columns, coalesce("neighbor_id", "zone_id").alias("component_id")
    )
    sizes = labelled.groupBy("hour_no", "component_id").agg(
        count("*").alias("component_size")
    )
    return labelled.join(checkpoint_df(sizes), ["hour_no", "component_id"])


def with_components(
    nodes: DataFrame, links: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add ``component_id`` (the smallest zone id in the node's component) and ``component_size``.

    Links are treated as undirected. See ``solve_by_hour`` for the input requirements.
    """
    added_schema = "component_id bigint, component_size bigint"
    return solve_by_hour(
        nodes,
        links,
        _label_components_locally,
        _label_components_distributed,
        added_schema,
        max_rows,
    )
