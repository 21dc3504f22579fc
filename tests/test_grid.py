"""Tests comparing the in-task and join-based hourly graph solvers with brute-force results."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import create_df, run_sql_to_pandas, collect_sorted_tuples
from wattmart.operators import mixing
from wattmart.operators.components import with_components
from wattmart.operators.mixing import with_mixed_values
from wattmart.plans.borders.grid import price_coupled_regions, renewable_flow_tracing

NODE_SCHEMA = "hour_no bigint, zone_id bigint"
EDGE_SCHEMA = f"{NODE_SCHEMA}, neighbor_id bigint"


def compute_expected_components(zones, edges) -> dict[int, int]:
    labels = {zone: zone for zone in zones}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def solve_expected_mix(
    nodes: dict[int, tuple], inflows: dict[tuple, float]
) -> dict[int, float]:
    zone_index = {zone: index for index, zone in enumerate(nodes)}
    supply, local_values = np.array(list(nodes.values())).T
    coefficients = np.diag(supply)
    for (zone, neighbor), amount in inflows.items():
        coefficients[zone_index[zone], [zone_index[zone], zone_index[neighbor]]] += (
            amount,
            -amount,
        )
    return dict(zip(nodes, np.linalg.solve(coefficients, supply * local_values)))


def run_flow_mixing(
    spark, nodes: dict[int, tuple], inflows: dict[tuple, float], **options
) -> dict[int, float]:
    mixed_df = with_mixed_values(
        create_df(
            spark,
            f"{NODE_SCHEMA}, supply double, own double",
            [(0, z, *nodes[z]) for z in nodes],
        ),
        create_df(
            spark,
            f"{EDGE_SCHEMA}, inflow double",
            [(0, *edge, inflows[edge]) for edge in inflows],
        ),
        **options,
    )
    return dict(collect_sorted_tuples(mixed_df, "zone_id", "mixed"))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_regions_are_connected_components_of_equal_price_zones(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    prices = run_sql_to_pandas("current_prices", input_dir)
    borders = pd.read_parquet(f"{input_dir}/zone_borders.parquet")
    borders = borders[borders.isin(set(prices.zone_id)).all(axis=1)].to_numpy()
    expected = []
    for hour, rows in prices.groupby("interval_start_utc"):
        zone_prices = dict(zip(rows.zone_id, rows.price_eur_mwh))
        edges = [
            (a, b)
            for a, b in borders
            if a in zone_prices and zone_prices[a] == zone_prices.get(b)
        ]
        regions = compute_expected_components(zone_prices, edges)
        sizes = Counter(regions.values())
        expected += [
            (zone, hour, zone_prices[zone], regions[zone], sizes[regions[zone]])
            for zone in zone_prices
        ]
    assert max(row[-1] for row in expected) > 2
    assert collect_sorted_tuples(price_coupled_regions(spark, input_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("max_rows", [1000, 10], ids=["in_task", "by_joins"])
def test_connected_components_handle_long_chains_and_star_graphs(spark, max_rows):
    zones = Random(0).sample(range(-20, 50), 70)
    chain = zip(zones[:39], zones[1:40])
    star = ((zone, zones[40]) for zone in zones[40:65])
    graphs = {0: (zones, [*chain, *star]), 1: ([1, 2, 3], [(2, 3), (3, 2)])}
    nodes_df = create_df(
        spark,
        NODE_SCHEMA,
        [(hour, zone) for hour in graphs for zone in graphs[hour][0]],
    )
    dangling_edges = [(0, zones[0], 99), (0, zones[-1], 99)]
    edges = [
        (hour, *edge) for hour in graphs for edge in graphs[hour][1]
    ] + dangling_edges
    expected = []
    for hour, graph in graphs.items():
        labels = compute_expected_components(*graph)
        sizes = Counter(labels.values())
        expected += [
            (hour, zone, label, sizes[label]) for zone, label in labels.items()
        ]
    assert collect_sorted_tuples(
        with_components(nodes_df, create_df(spark, EDGE_SCHEMA, edges), max_rows)
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_traced_shares_solve_hourly_linear_systems(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    totals = run_sql_to_pandas("generation_totals", input_dir).dropna(
        subset="total_renewable_mwh"
    )
    positive_totals = totals.query("total_generation_mwh > 0")
    hourly_means = positive_totals.groupby(["interval_start_utc", "zone_id"]).mean()
    imports = defaultdict(dict)
    for row in run_sql_to_pandas("flow_history_compaction", input_dir).itertuples():
        if row.total_imports_mwh > 0 and row.zone_id != row.neighbor_id:
            imports[row.hour_utc][row.zone_id, row.neighbor_id] = row.total_imports_mwh

    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(renewable_flow_tracing(spark, input_dir))
    }
    assert len(actual) == len(hourly_means)
    for hour, rows in hourly_means.groupby(level=0):
        supply = rows.total_generation_mwh.droplevel(0)
        nodes = dict(
            zip(
                supply.index,
                zip(supply, 100 * rows.total_renewable_mwh.values / supply),
            )
        )
        inflows = {
            edge: mwh for edge, mwh in imports[hour].items() if nodes.keys() >= {*edge}
        }
        for zone, traced_share in solve_expected_mix(nodes, inflows).items():
            imported_mwh = sum(
                mwh for (importer, _), mwh in inflows.items() if importer == zone
            )
            assert actual[zone, hour] == approx(
                (imported_mwh, nodes[zone][1], traced_share), 1e-9, 1e-9
            )


@pytest.mark.parametrize("max_rows", [1000, 1], ids=["in_task", "by_joins"])
def test_mixing_handles_cycles_and_ignores_unknown_zones(spark, max_rows):
    nodes = {1: (900.0, 100.0), 2: (500.0, 0.0), 3: (800.0, 40.0), 4: (10.0, 7.0)}
    inflows = {(1, 2): 10.0, (2, 3): 20.0, (3, 1): 5.0, (2, 1): 8.0, (3, 4): 30.0}
    actual = run_flow_mixing(
        spark, nodes, inflows | {(1, 99): 50.0, (99, 1): 50.0}, max_rows=max_rows
    )
    assert actual == approx(solve_expected_mix(nodes, inflows), rel=1e-11)


@pytest.mark.parametrize("max_rows", [1000, 1], ids=["in_task", "by_joins"])
def test_mixing_is_accurate_when_cyclic_flows_far_exceed_supply(spark, max_rows):
    nodes = {
        1: (0.01, 100.0),
        2: (0.03, 0.0),
        3: (0.02, 50.0),
        4: (5.0, 20.0),
        5: (1.0, 90.0),
    }
    inflows = {
        (1, 2): 1e4,
        (2, 3): 2e4,
        (3, 1): 1e4,
        (2, 1): 5e3,
        (4, 1): 3.0,
        (1, 5): 0.01,
    }
    nodes |= {6: (50.0, 100.0), 7: (50.0, 0.0)}
    inflows |= {(6, 7): 1000.0, (7, 6): 1000.0}
    actual = run_flow_mixing(spark, nodes, inflows, max_rows=max_rows)
    assert actual == approx(solve_expected_mix(nodes, inflows), rel=1e-8)
    assert (actual[6], actual[7]) == approx((2100 / 41, 2000 / 41), rel=1e-13)


def test_mixing_solves_large_cyclic_graph(spark):
    rng = Random(1)
    nodes = {
        zone: (10 ** rng.uniform(-2, 2), rng.uniform(0, 100)) for zone in range(300)
    }
    inflows = {
        tuple(rng.sample(range(300), 2)): 10 ** rng.uniform(0, 4) for _ in range(900)
    }
    assert run_flow_mixing(spark, nodes, inflows) == approx(
        solve_expected_mix(nodes, inflows), rel=1e-8
    )


def test_converged_nodes_are_excluded_from_later_joins(spark, monkeypatch):
    row_counts, original_sweep = [], mixing._sweep
    monkeypatch.setattr(
        mixing,
        "_sweep",
        lambda t, e: row_counts.append(t.count()) or original_sweep(t, e),
    )
    nodes = {zone: (10.0, float(zone)) for zone in range(9)}
    inflows = {(zone + 1, zone): 1.0 for zone in range(8)}
    assert run_flow_mixing(spark, nodes, inflows, max_rows=1) == approx(
        solve_expected_mix(nodes, inflows)
    )
    assert row_counts == [9 + 8, 3 + 2]
