"""Tests for connected components."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from tests.support import create_df, collect_sorted_tuples
from wattmart.llm.components import find_connected_components


def test_handles_chains_stars_self_loops_and_null_or_duplicate_edges(spark):
    chain_nodes = Random(3).sample(range(100, 160), 60)
    star_edges = [(999, leaf) for leaf in range(200, 300)]
    edges = [
        *pairwise(chain_nodes),
        *star_edges,
        *star_edges,
        (1, 1),
        (2, None),
        (None, None),
        (4, 3),
        (3, 4),
    ]
    assert collect_sorted_tuples(
        find_connected_components(create_df(spark, "a int, b int", edges))
    ) == [
        (4, 3),
        *((node, 100) for node in range(101, 160)),
        *((node, 200) for node in (*range(201, 300), 999)),
    ]


def test_empty_graph_returns_no_rows(spark):
    assert (
        find_connected_components(create_df(spark, "a string, b string", [])).collect()
        == []
    )
