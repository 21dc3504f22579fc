"""Run a graph algorithm for each hour, with zones as nodes and borders as links.

Hours are independent and numerous, so the fast path shuffles once and solves a batch of hours
locally in each task. It is used only for hours whose row count is within the limit. Larger hours
fall back to iterative joins, so no task has to hold an entire hour in memory.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from wattmart.storage.workspace import checkpoint_df

# Limit on nodes and links combined; solving this many takes a few hundred megabytes.
MAX_ROWS_PER_TASK = 2_000_000
MAX_HOURS_PER_TASK = 168

NODE_KEY = ["hour_no", "zone_id"]
NEIGHBOR_KEY = ["hour_no", "neighbor_id"]


def with_node_indices(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Add the endpoints' node indices as ``near`` and ``far``, dropping links to unknown nodes."""
    index = pd.MultiIndex.from_frame(nodes[NODE_KEY])
    src = index.get_indexer(pd.MultiIndex.from_frame(links[NODE_KEY]))
    dst = index.get_indexer(pd.MultiIndex.from_frame(links[NEIGHBOR_KEY]))
    return links.assign(near=src, far=dst)[np.minimum(src, dst) >= 0]


def solve_by_hour(
    nodes: DataFrame,
    links: DataFrame,
    local_solver: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    distributed_solver: Callable[[DataFrame, DataFrame], DataFrame],
    added_schema: str,
    max_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Solve each hour's graph and return the nodes with the columns in ``added_schema`` appended.

    Nodes must be unique by ``hour_no`` and ``zone_id``; links also have a ``neighbor_id``. Both
    inputs are read more than once, so they should be checkpointed.
    """
    hour_sizes = (
        nodes.select("hour_no")
        .union(links.select("hour_no"))
        .groupBy("hour_no")
        .count()
    )
    max_hour_size = hour_sizes.agg(F.max("count")).first()[0] or 1
    hours_per_task = max(1, min(max_rows // max_hour_size, MAX_HOURS_PER_TASK))
    schema = f"{nodes.schema.toDDL()}, {added_schema}"

    def apply_local_solver(*dfs: DataFrame) -> DataFrame:
        batch_id = floor(col("hour_no") / hours_per_task)
        left, right = (df.toDF(*df.columns).groupBy(batch_id) for df in dfs)
        return left.cogroup(right).applyInPandas(local_solver, schema)

    if max_hour_size <= max_rows:
        return apply_local_solver(nodes, links)

    large_hours = checkpoint_df(hour_sizes.where(col("count") > max_rows))
    large_nodes = nodes.join(large_hours, "hour_no", "left_semi")
    large_links = links.join(large_nodes, NODE_KEY, "left_semi").join(
        large_nodes.withColumnRenamed("zone_id", "neighbor_id"),
        NEIGHBOR_KEY,
        "left_semi",
    )
    local_results = apply_local_solver(
        *(df.join(large_hours, "hour_no", "left_anti") for df in (nodes, links))
    )
    return local_results.unionByName(
        distributed_solver(large_nodes, checkpoint_df(large_links))
    )
