"""End-to-end tests from synthetic deliveries to the marts and flow map, and audited warehouse releases."""

from __future__ import annotations

import pytest

from tests.deliveries import (
    HOME_PRICE_HEADER,
    MORNING,
    document,
    make_export_file_row,
    export_line,
    make_export_csv,
    make_period_xml,
    response,
)
from tests.support import (
    DAY,
    assert_same_rows,
    at,
    list_data_files,
    stopped_at,
    collect_sorted_tuples,
    write_inputs,
)
from wattmart.operators.expectations import Expectations
from wattmart.plans.chains import delivery_refresh
from wattmart.plans.chains.flow_map import flow_map_end_to_end
from wattmart.plans.exports.cleaning import generation_export_clean, price_export_clean
from wattmart.plans.reports.analyst import monthly_trend
from wattmart.plans.warehouse import build, data_tests, release
from wattmart.plans.warehouse.fact import market_fact_build

MARCH = at("2021-03-05")
APRIL = at("2021-04-05")
JULY = at("2021-07-05")


def make_hourly_row(timestamp, loaded_at=MORNING, **values) -> dict:
    return {
        "zone_id": 1,
        "interval_start_utc": timestamp,
        "loaded_at": loaded_at,
        **values,
    }


def make_price_export(file_id: int, timestamp, price: object, **overrides) -> dict:
    return make_export_file_row(
        file_id,
        make_export_csv([HOME_PRICE_HEADER], [export_line(timestamp, price)]),
        **overrides,
    )


HISTORY = {
    "generation_hours": [
        make_hourly_row(ts, biomass_mwh=5.0) for ts in (MARCH, APRIL, JULY)
    ],
    "price_hours": [
        make_hourly_row(ts, price_eur_mwh=40.0) for ts in (MARCH, APRIL, JULY)
    ],
}
GENERATION_MIX_CSV = make_export_csv(
    ["Biomass [MWh]", "Lignite [MWh]"], [export_line(MARCH, "0.0153", "1.9847")]
)
DELIVERIES = {
    "generation_files": [make_export_file_row(1, GENERATION_MIX_CSV)],
    "price_files": [make_price_export(1, MARCH, -10)],
    "load_runs": [{"run_id": 1, "started_at": MORNING}],
    "flow_responses": [response(1, document(make_period_xml(MARCH, [7])))],
}


def test_revised_exports_update_marts_and_rewrite_only_affected_partitions(
    spark, tmp_path
):
    def run_refresh(tables: dict) -> list[tuple]:
        input_dir = write_inputs(tmp_path / "in", HISTORY | tables)
        daily_df = delivery_refresh.delivery_refresh_end_to_end(
            spark, input_dir, str(tmp_path)
        )
        return [row[2:] for row in collect_sorted_tuples(daily_df)]

    unchanged_row = (1, 40.0, 1, 5.0, 100.0, 40.0, 0, 1, None)
    with stopped_at(delivery_refresh.marts, "summarise_merit_order"):
        run_refresh(DELIVERIES)
    summer_files = {
        f
        for f in list_data_files(tmp_path)
        if f.parent.name in ("month=7", "season=Summer")
    }
    older_export = make_price_export(2, APRIL, 70, received_at=MORNING - DAY)
    assert run_refresh(
        {"price_files": [older_export, make_price_export(3, JULY, "-999.00")]}
    ) == [
        (1, 40.0, 1, 2.0, 0.76, -10.0, 1, 0, 7.0),
        (1, 40.0, 1, 5.0, 100.0, 70.0, 0, 1, None),
        unchanged_row,
    ]
    assert len(summer_files) == 4 and summer_files <= list_data_files(tmp_path)

    flow_map_end_to_end(spark, f"{tmp_path}/in", str(tmp_path))
    merged_paths = (
        f"{tmp_path}/{name}"
        for name in ("generation_history", "price_history", "flows_csv")
    )
    market_fact_build(spark, "unused", f"{tmp_path}/full", *merged_paths)
    refreshed_tables = build.open_warehouse(spark, str(tmp_path))
    for name, rebuilt_df in build.build_warehouse(spark, f"{tmp_path}/full").items():
        assert_same_rows(refreshed_tables[name], rebuilt_df)


def test_fact_build_uses_latest_delivery_from_cleaned_tables(spark, tmp_path):
    revision = make_price_export(2, MARCH, 30, received_at=MORNING + DAY)
    tables = DELIVERIES | {"price_files": [revision, *DELIVERIES["price_files"]]}
    input_dir = write_inputs(tmp_path / "in", tables)
    for clean_export in (generation_export_clean, price_export_clean):
        clean_export(spark, input_dir, str(tmp_path))
    cleaned_paths = f"{tmp_path}/clean/generation", f"{tmp_path}/clean/prices"
    fact_df = market_fact_build(spark, input_dir, str(tmp_path), *cleaned_paths)
    assert collect_sorted_tuples(fact_df, "renewable_share_pct", "price_eur_mwh") == [
        (0.76, 30.0)
    ]


def test_flow_map_shows_loaded_flows_and_is_not_overwritten_by_empty_input(
    spark, tmp_path
):
    zones = [
        {"zone_id": k, "zone_name": f"Z{k}", "latitude": 1, "longitude": 2}
        for k in (1, 2)
    ]
    input_dir = write_inputs(tmp_path / "in", DELIVERIES | {"market_zones": zones})
    arcs_df = flow_map_end_to_end(spark, input_dir, str(tmp_path))
    assert collect_sorted_tuples(arcs_df, "label", "status", "last_hour_utc") == [
        ("Z2: 7 MWh", None, MARCH)
    ]

    files_before = list_data_files(tmp_path / "flow_map")
    empty_folder = tmp_path / "nothing"
    empty_folder.mkdir()
    assert flow_map_end_to_end(
        spark, input_dir, str(tmp_path), str(empty_folder)
    ).isEmpty()
    assert list_data_files(tmp_path / "flow_map") == files_before
    with pytest.raises(FileNotFoundError):
        flow_map_end_to_end(spark, input_dir, str(tmp_path), f"{tmp_path}/absent")


def test_build_is_published_only_after_passing_data_tests(spark, tmp_path, monkeypatch):
    def run_release(price: float) -> list[tuple]:
        prices = [
            *[make_hourly_row(MARCH, price_eur_mwh=price)] * 2,
            make_hourly_row(APRIL, price_eur_mwh=9.0, loaded_at=MORNING - DAY),
            make_hourly_row(APRIL, price_eur_mwh=-500.0),
            make_hourly_row(None, price_eur_mwh=1.0),
        ]
        input_dir = write_inputs(tmp_path / "in", HISTORY | {"price_hours": prices})
        return collect_sorted_tuples(
            release.warehouse_audited_release(spark, input_dir, str(tmp_path))
        )

    def read_published_prices() -> list[tuple]:
        return collect_sorted_tuples(
            monthly_trend(spark, str(tmp_path), warehouse=True), "avg_price_eur_mwh"
        )

    assert run_release(40.0) == [
        ("generation_hours", 1, "released", 1, 5.0),
        ("generation_hours", 1, "unmatched", 2, None),
        ("price_hours", 1, "invalid", 1, None),
        ("price_hours", 1, "no_time", 1, None),
        ("price_hours", 1, "released", 1, 40.0),
        ("price_hours", 1, "superseded", 2, None),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        release.ReleaseValidationFailed, match="net_flow"
    ):
        patch.setitem(
            data_tests.EXPECTATIONS, "hourly_mart", Expectations(["net_flow_mwh"])
        )
        run_release(50.0)
    assert read_published_prices() == [(40.0,)]
    run_release(60.0)
    assert read_published_prices() == [(60.0,)]
