"""Test jobs on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pytest import approx

from tests.deliveries import (
    MORNING,
    make_acknowledgement_xml,
    document,
    make_period_xml,
    make_flow_reading,
    response,
)
from tests.support import HOUR, at, collect_sorted_tuples, write_inputs
from wattmart.cli import discover_jobs

START = at("2021-03-05")

ZONES = [
    {
        "zone_id": 1,
        "zone_code": "A",
        "zone_name": "Alder",
        "latitude": 1.0,
        "longitude": 2.0,
    },
    {
        "zone_id": 2,
        "zone_code": "B",
        "zone_name": "Birch",
        "latitude": 3.0,
        "longitude": 4.0,
    },
    {"zone_id": 3, "zone_code": "C", "zone_name": "Cedar"},
]

# Two runs plan the same four requests. In run 1, one succeeds on retry, one is only acknowledged,
# one fails twice and one is never sent. Run 2 only requests a day outside its plan.
INGESTION_TABLES = {
    "market_zones": ZONES,
    "zone_borders": [
        {"zone_id": 1, "neighbor_id": neighbor_id} for neighbor_id in (2, 3)
    ],
    "load_runs": [
        {"run_id": run_id, "zone_id": 1, "started_at": MORNING} for run_id in (1, 2)
    ],
    "flow_responses": [
        response(1, None, http_status=None),
        response(2, document(make_period_xml(START, [1, 2, 3])), attempt=2),
        response(3, make_acknowledgement_xml("None"), direction="B_to_HOME"),
        response(4, "<cut", neighbor_id=3, direction="HOME_to_C"),
        response(
            5, None, neighbor_id=3, direction="HOME_to_C", attempt=2, http_status=503
        ),
        response(6, document(), run_id=2, request_day=MORNING.date()),
    ],
}


def flow(
    zone_id: int, neighbor_id: int, hour: int, exports, imports, loaded_at=MORNING
) -> dict:
    flow_key = {
        "zone_id": zone_id,
        "neighbor_id": neighbor_id,
        "hour_utc": START + hour * HOUR,
    }
    flow_totals = {"total_exports_mwh": exports, "total_imports_mwh": imports}
    return {**flow_key, **flow_totals, "loaded_at": loaded_at}


def make_market_tables(*records: tuple) -> dict[str, list[dict]]:
    """Build generation and price tables from (zone, hour, solar, lignite, price) tuples."""
    value_columns = ("photovoltaics_mwh", "lignite_mwh", "price_eur_mwh")
    rows = [
        {
            "zone_id": zone_id,
            "interval_start_utc": START + hour * HOUR,
            **dict(zip(value_columns, values)),
        }
        for zone_id, hour, *values in records
    ]
    return {"generation_hours": rows, "price_hours": rows}


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., list[tuple]]:
    return lambda job_name, **tables: collect_sorted_tuples(
        discover_jobs()[job_name](spark, write_inputs(tmp_path, tables))
    )


def test_run_audit_compares_planned_and_actual_requests(run):
    assert run("flow_run_audit", **INGESTION_TABLES) == [
        (1, 1, 4, 1, 1, 1, 1, 5, 3, "partial"),
        (2, 1, 4, 0, 0, 0, 4, 0, 0, "empty"),
    ]


def test_refetch_worklist_contains_only_failed_or_unsent_requests(run):
    assert run("flow_refetch_worklist", **INGESTION_TABLES) == [
        (1, 3, START.date(), "C_to_HOME", 2, 0, None, None),
        (1, 3, START.date(), "HOME_to_C", 2, 2, MORNING, 503),
    ]


def test_retries_and_failures_are_counted_by_day(run):
    assert run("flow_retry_summary", **INGESTION_TABLES) == [
        (1, START.date(), 3, 1, 1, 1, 1, 1, 1),
        (1, MORNING.date(), 1, 1, 0, 0, 0, 0, 0),
    ]


def test_map_markers_include_reporting_zone_and_neighbors_with_coordinates(run):
    assert run(
        "flow_map_markers", **INGESTION_TABLES, flow_hours=[flow(1, 3, 0, 1.0, 1.0)]
    ) == [
        (1, 1, 1.0, 2.0, True, 14, "A"),
        (1, 2, 3.0, 4.0, False, 8, "Birch"),
    ]


def test_capture_price_uses_only_hours_with_source_generation(run):
    tables = make_market_tables(
        (1, 0, 30.0, 1.0, -10.0), (1, 1, 10.0, 1.0, 70.0), (1, 2, None, 1.0, 900.0)
    )
    assert run("capture_price_by_source", **tables) == [
        approx((1, 2021, 3, "photovoltaics", 2, 40.0, 0.4, 10.0, 30.0, 1 / 3))
    ]


def test_subtotals_count_distinct_zones(run):
    tables = make_market_tables(
        (1, 0, 90.0, 10.0, -10.0), (1, 1, 10.0, 190.0, 70.0), (2, 0, 50.0, 0.0, 30.0)
    )
    subtotals = {row[:4]: row[4:] for row in run("dashboard_subtotals", **tables)}
    assert len(subtotals) == 8 + 2 * 8
    assert subtotals["ALL", "ALL", "ALL", "ALL"] == (3, 2, 1, 30.0, 350.0, 150.0, 14.5)
    assert subtotals["2021", "ALL", "4 — High (75–100%)", "Unknown"] == (
        2,
        2,
        1,
        10,
        150,
        140,
        0.5,
    )


def test_data_test_failures_are_reported_by_zone(run):
    tables = make_market_tables(
        (1, 0, 1.0, 1.0, 5.0), *[(2, 0, 1.0, 1.0, 5.0)] * 2, (3, 0, 0.0, 0.0, 5.0)
    )
    assert run("warehouse_failures_by_zone", **tables) == [
        ("daily_mart", 3, "avg_renewable_share_pct", "not_null", 1),
        ("hourly_mart", 2, "interval_start_utc", "unique", 1),
        ("hourly_mart", 3, "renewable_share_pct", "not_null", 1),
        ("staged_fact", 2, "interval_start_utc", "unique", 1),
        ("staged_fact", 3, "renewable_share_pct", "not_null", 1),
    ]
