"""Proportional mixing in hourly graphs.

A node's mixed value is the weighted average of its own value and its neighbours' mixed values:

    mixed * (supply + sum of inflows) = own * supply + sum of (inflow * the neighbour's mixed)

With positive supplies this linear system has a unique solution, even if the graph has cycles.
Jacobi iteration converges to it. Each node tracks the fraction of its mix that hasn't yet been
traced back to any supply; this bounds the error and serves as the stopping criterion.

Convergence is slow where cyclic flows far exceed the supplies. Such a node is *eliminated*: its
downstream nodes draw directly from its supply and its sources instead, and the resulting
self-loops cancel out. Elimination is exact, subtraction-free, and applied at most once per node.
Both solvers therefore terminate on every graph, and add links only around the cycles that need it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from wattmart.functions import alias_expressions
from wattmart.operators.hourly_graphs import (
    MAX_ROWS_PER_TASK,
    NEIGHBOR_KEY,
    NODE_KEY,
    solve_by_hour,
    with_node_indices,
)
from wattmart.storage.editions import IterationStateStore
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir

UNTRACED_TOLERANCE = 1e-14

# A node is slow if more than this share of its untraced fraction remains after a round of sweeps.
SLOW_NODE_THRESHOLD = 0.25
SWEEPS_PER_ROUND = 6


def _eliminate_nodes_locally(
    links: pd.DataFrame, supply: np.ndarray, own: np.ndarray, priority: np.ndarray
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Eliminate the nodes that have a positive ``priority`` and no higher-priority neighbour."""
    num_nodes = len(supply)
    dst = links["near"].to_numpy()
    src = links["far"].to_numpy()
    is_eliminated = priority > 0
    is_eliminated[np.where(priority[dst] < priority[src], dst, src)] = False
    available = supply + np.bincount(dst, links["inflow"], num_nodes)

    removed_links = links[is_eliminated[src]].rename(columns={"far": "via"})
    removed_links = removed_links.assign(
        part=removed_links.pop("inflow") / available[removed_links["via"]]
    )
    added_supply = removed_links["part"] * supply[removed_links["via"]]
    supply = supply + np.bincount(removed_links["near"], added_supply, num_nodes)
    weighted_delta = added_supply * (
        own[removed_links["via"]] - own[removed_links["near"]]
    )
    own = own + np.bincount(removed_links["near"], weighted_delta, num_nodes) / supply
    direct_links = removed_links.merge(links.rename(columns={"near": "via"})).query(
        "near != far"
    )
    direct_links = direct_links.assign(
        inflow=direct_links["inflow"] * direct_links["part"]
    )
    grouped_links = pd.concat([links[~is_eliminated[src]], direct_links]).groupby(
        ["near", "far"], as_index=False
    )
    return grouped_links["inflow"].sum(), supply, own


def _mix_locally(nodes: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    links, num_nodes = with_node_indices(nodes, links)[["near", "far", "inflow"]], len(
        nodes
    )
    nodes = nodes.assign(
        total_inflow=np.bincount(links["near"], links["inflow"], num_nodes) * 1.0
    )
    supply = nodes["supply"].to_numpy()
    own = nodes["own"].to_numpy()
    mixed = own
    untraced = np.ones(num_nodes)
    rng = np.random.default_rng(0)
    while (untraced > UNTRACED_TOLERANCE).any():
        dst, src, inflow = (links[name].to_numpy() for name in links)
        weight = inflow / (supply + np.bincount(dst, inflow, num_nodes))[dst]
        previous_untraced = untraced
        for _ in range(SWEEPS_PER_ROUND):
            mixed = own + np.bincount(dst, weight * (mixed[src] - own[dst]), num_nodes)
            untraced = np.bincount(dst, weight * untraced[src], num_nodes)
        slow_nodes = np.unique(
            src[
                (
                    untraced
                    > np.maximum(
                        SLOW_NODE_THRESHOLD * previous_untraced, UNTRACED_TOLERANCE
                    )
                )[src]
            ]
        )
        if len(slow_nodes):
            priority = np.zeros(num_nodes)
            priority[slow_nodes] = np.ceil(
                np.log2(untraced[slow_nodes] / UNTRACED_TOLERANCE)
            )
            priority[slow_nodes] += rng.random(len(slow_nodes))
            links, supply, own = _eliminate_nodes_locally(links, supply, own, priority)
    return nodes.assign(mixed=mixed)


def _sweep(terms: DataFrame, estimates: DataFrame) -> DataFrame:
    """Update the unconverged nodes' estimates with a round of Jacobi sweeps and add ``is_slow``.

    ``terms`` has one ``amount`` per node and neighbour. A node's term for itself is its supply,
    whose value is ``own``.
    """
    agg_exprs = alias_expressions(
        mixed="sum(amount * nvl(own, mixed)) / sum(amount)",
        untraced="sum(amount * nvl2(own, 0, untraced)) / sum(amount)",
        before="max(nvl2(own, before, NULL))",
        available="sum(amount)",
    )
    estimates = estimates.withColumn("before", col("untraced"))
    for _ in range(SWEEPS_PER_ROUND):
        neighbor_estimates = estimates.withColumnRenamed("zone_id", "neighbor_id")
        estimates = (
            terms.join(neighbor_estimates, NEIGHBOR_KEY)
            .groupBy(*NODE_KEY)
            .agg(*agg_exprs)
        )
    is_slow = (
        f"untraced > greatest({SLOW_NODE_THRESHOLD} * before, {UNTRACED_TOLERANCE})"
    )
    return estimates.selectExpr("*", f"{is_slow} AS is_slow")


def _select_slowest_nodes(terms: DataFrame, estimates: DataFrame) -> DataFrame:
    """Select slow nodes with outflows, excluding any that are adjacent to a slower candidate."""
    links = terms.where("own IS NULL").select(*NODE_KEY, "neighbor_id")
    priority_sql = (
        "struct(ceil(log2(untraced)), xxhash64(zone_id, untraced), zone_id) AS slowness"
    )
    slow_nodes = (
        estimates.where("is_slow")
        .join(links.select(*NEIGHBOR_KEY).toDF(*NODE_KEY), NODE_KEY, "left_semi")
        .selectExpr(*NODE_KEY, "available", priority_sql)
    )
    lower_priority_nodes = (
        links.join(slow_nodes, NODE_KEY)
        .join(
            slow_nodes.select(*NODE_KEY, "slowness").toDF(*NEIGHBOR_KEY, "rival"),
            NEIGHBOR_KEY,
        )
        .selectExpr("hour_no", "if(slowness < rival, zone_id, neighbor_id) AS zone_id")
    )
    return slow_nodes.join(lower_priority_nodes, NODE_KEY, "left_anti")


def _substitute_terms(terms: DataFrame, substitutions: DataFrame) -> DataFrame:
    """Replace the given neighbours' terms with fractions (``part``) of a ``value`` or ``source``."""
    substitutions = substitutions.toDF(*NEIGHBOR_KEY, "source", "part", "value")
    is_unchanged = "own IS NOT NULL OR part IS NULL"
    return (
        terms.join(substitutions, NEIGHBOR_KEY, "left")
        # An eliminated node's supply term joins to all of the node's substitutions; keep one row.
        .where("own IS NULL OR part IS NULL OR value IS NOT NULL")
        .selectExpr(
            *NODE_KEY,
            f"if({is_unchanged}, neighbor_id, nvl2(value, zone_id, source)) AS neighbor_id",
            f"if({is_unchanged}, amount, amount * part) AS amount",
            "nvl(own, value) AS own",
        )
        .where("own IS NOT NULL OR neighbor_id != zone_id")
        .groupBy(*NODE_KEY, "neighbor_id")
        .agg(
            *alias_expressions(
                own="sum(amount * own) / sum(amount)", amount="sum(amount)"
            )
        )
    )


def _reduce_terms(
    terms: DataFrame, estimates: DataFrame, eliminate_slow: bool
) -> DataFrame:
    """Return the unconverged nodes' terms, treating inflows from converged nodes as supply.

    If ``eliminate_slow`` is set, the slowest nodes are eliminated first.
    """
    if eliminate_slow:
        eliminated_terms = terms.join(_select_slowest_nodes(terms, estimates), NODE_KEY)
        substitutions = eliminated_terms.selectExpr(
            *NODE_KEY, "neighbor_id", "amount / available", "own"
        )
        terms = _substitute_terms(terms, substitutions)
    converged = estimates.where(col("untraced") <= UNTRACED_TOLERANCE)
    converged_values = converged.selectExpr(
        *NODE_KEY, "zone_id AS source", "1D", "mixed"
    )
    return _substitute_terms(
        terms.join(converged, NODE_KEY, "left_anti"), converged_values
    )


def _mix_distributed(nodes: DataFrame, links: DataFrame) -> DataFrame:
    spark = nodes.sparkSession
    terms_store = IterationStateStore()
    estimates_store = IterationStateStore()
    schema = "hour_no bigint, zone_id bigint, mixed double"
    result_table = Table(spark, resolve_output_dir(spark, None), schema)
    terms = nodes.selectExpr(
        *NODE_KEY, "zone_id AS neighbor_id", "own", "supply AS amount"
    ).union(links.selectExpr(*NODE_KEY, "neighbor_id", "NULL", "inflow"))
    estimates = nodes.selectExpr(*NODE_KEY, "own AS mixed", "1D AS untraced")
    is_active = col("untraced") > UNTRACED_TOLERANCE
    while True:
        estimates = estimates_store.replace(_sweep(terms, estimates))
        result_table.append(estimates.where(~is_active))
        any_active, any_slow = estimates.agg(
            bool_or(is_active), bool_or("is_slow")
        ).first()
        if not any_active:
            break
        terms = terms_store.replace(_reduce_terms(terms, estimates, any_slow))
    inflow_totals = links.groupBy(*NODE_KEY).agg(F.sum("inflow").alias("total_inflow"))
    return (
        nodes.join(inflow_totals, NODE_KEY, "left")
        .fillna(0, ["total_inflow"])
        .join(result_table.read(), NODE_KEY)
    )


def with_mixed_values(
    nodes: DataFrame, links: DataFrame, max_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add each node's ``total_inflow`` and ``mixed`` value.

    Nodes have a positive ``supply`` and its value, ``own``. A link is the positive ``inflow``
    into a zone from a neighbouring zone; links with an endpoint not in ``nodes`` are ignored.
    See ``solve_by_hour`` for details.
    """
    added_schema = "total_inflow double, mixed double"
    return solve_by_hour(
        nodes, links, _mix_locally, _mix_distributed, added_schema, max_rows
    )
