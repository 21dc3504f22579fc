"""Distributed connected components implemented with DataFrame joins."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from wattmart.storage.editions import IterationStateStore


def _relink_to_smallest(
    links: DataFrame, endpoint_sql: str, minima: IterationStateStore
) -> DataFrame:
    """Relink the endpoints selected by ``endpoint_sql`` to the minimum of a node and its neighbours.

    To handle skew from high-degree nodes, minima are partially aggregated before the shuffle and
    then joined back to the edges. Spark can split that skewed join only if the minima are
    materialized as a table rather than computed by an aggregate below the join.
    """
    min_neighbors = links.groupBy("node").agg(
        least(F.min("other"), "node").alias("smallest")
    )
    return (
        links.join(minima.replace(min_neighbors), "node")
        .select(expr(endpoint_sql).alias("node"), col("smallest").alias("other"))
        .filter("node != other")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = links.selectExpr("posexplode(array(node, other)) AS (side, node)")
    node_checks = endpoints.groupBy("node").agg(
        expr("min(side) = 0 AND count(*) > 1 AS breaks_star")
    )
    return not node_checks.filter("breaks_star").count()


def _large_star(links: DataFrame, minima: IterationStateStore) -> DataFrame:
    symmetric_links = links.unionByName(
        links.selectExpr("other AS node", "node AS other")
    )
    return _relink_to_smallest(symmetric_links, "if(other > node, other, NULL)", minima)


def _small_star(links: DataFrame, minima: IterationStateStore) -> DataFrame:
    return _relink_to_smallest(links, "explode(array(node, other))", minima)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same sortable type. Edge direction, duplicates,
    self-loops and edges with a null endpoint are ignored. The large-star and small-star steps of
    Kiveris et al. (2014) alternate until the graph converges to a star forest, which takes a
    logarithmic number of iterations in practice.
    """
    links = edges.toDF("one", "another").filter("one != another")
    links = links.selectExpr(
        "greatest(one, another) AS node", "least(one, another) AS other"
    )
    link_store = IterationStateStore()
    minima = IterationStateStore()
    steps = cycle([_large_star, _small_star])
    links = link_store.replace(links.distinct())
    while not _is_star_forest(links):
        links = link_store.replace(next(steps)(links, minima))
    return links.withColumnRenamed("other", "root")
