"""Warehouse tests: layout, failure recovery, incremental refresh, daily run and initial load."""

from __future__ import annotations

import re
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    at,
    list_data_files,
    get_physical_plan,
    run_sql_to_arrow,
    stopped_at,
    collect_sorted_tuples,
    write_input,
    write_inputs,
)
from wattmart.cli import main
from wattmart.plans.chains import daily_run, initial_load
from wattmart.plans.reports import analyst
from wattmart.plans.warehouse import build, fact, refresh
from wattmart.plans.warehouse.catalog import warehouse_catalog
from wattmart.sources.tables import TIMESTAMP_RESOLUTION


@pytest.fixture(scope="module")
def warehouse(spark, odd_dir, tmp_path_factory) -> Path:
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    build.warehouse_build(spark, odd_dir, str(warehouse_dir))
    return warehouse_dir


def history(loaded_at_by_hour: dict[str, str]) -> dict[str, list[dict]]:
    """Build valid generation and price rows for one zone from hours and their load timestamps."""
    rows = [
        {"zone_id": 1, "interval_start_utc": at(hour), "loaded_at": at(loaded_at)}
        for hour, loaded_at in loaded_at_by_hour.items()
    ]
    return {
        "generation_hours": [{**row, "biomass_mwh": 5.0} for row in rows],
        "price_hours": [{**row, "price_eur_mwh": 40.0} for row in rows],
    }


@pytest.mark.parametrize(
    ("mart", "order"),
    [
        ("hourly_mart", ["interval_start_utc"]),
        ("daily_mart", ["date"]),
        ("merit_order_mart", ["renewable_share_bucket", "is_peak_hour"]),
    ],
)
def test_mart_rows_are_sorted_by_zone_and_key_within_partitions(warehouse, mart, order):
    partition_dirs = {
        file.parent for file in list_data_files(warehouse / "marts" / mart)
    }
    assert partition_dirs
    for partition_dir in partition_dirs:
        file_pdfs = [
            pd.read_parquet(file, partitioning=None)
            for file in list_data_files(partition_dir)
        ]
        partition_pdf = pd.concat(sorted(file_pdfs, key=lambda pdf: pdf.zone_id[0]))
        assert partition_pdf.set_index(
            ["zone_id", *order]
        ).index.is_monotonic_increasing


def test_catalog_describes_every_model_and_column(spark, odd_dir, warehouse):
    catalog_pdf = warehouse_catalog(spark, str(warehouse), warehouse=True).toPandas()
    reference_queries = {name: f"{name}_build" for name in catalog_pdf.model} | {
        "enriched_fact": "hourly_mart_build"
    }
    for name, columns in catalog_pdf[catalog_pdf.model != "staged_fact"].groupby(
        "model"
    ):
        expected = run_sql_to_arrow(reference_queries[name], odd_dir)
        assert sorted(columns.column_name) == sorted(expected.column_names)
        assert set(columns.row_count) == {expected.num_rows}
    assert catalog_pdf.model.nunique() == catalog_pdf.model_description.nunique() == 6
    assert not catalog_pdf.duplicated(["model", "column_description"]).any()
    assert (
        catalog_pdf[catalog_pdf.column_name.str.endswith("mwh")]
        .column_description.str.contains("MWh")
        .all()
    )

    entries = {
        row[:2]: (*row[2:4], list(row[4]))
        for row in catalog_pdf.itertuples(index=False)
    }
    assert entries["staged_fact", "year"] == ("bigint", "market_fact", [])
    assert entries["staged_fact", "season"][2] == ["accepted_values", "not_null"]
    assert entries["daily_mart", "date"] == (
        "date",
        "hourly_mart",
        ["not_null", "unique"],
    )
    comments = dict(
        collect_sorted_tuples(
            spark.sql("DESCRIBE staging_staged_fact"), "col_name", "comment"
        )
    )
    parquet_metadata = (
        spark.read.parquet(f"{warehouse}/marts/hourly_mart")
        .schema["price_eur_mwh"]
        .metadata
    )
    assert (
        comments["price_eur_mwh"]
        == parquet_metadata["comment"]
        == "Day-ahead price, in euros per MWh"
    )


def test_seasonal_report_uses_calendar_order_and_peak_report_sorts_by_name(
    spark, warehouse
):
    seasons = ["Winter", "Spring", "Summer", "Autumn"]
    report = analyst.seasonal_patterns(spark, str(warehouse), warehouse=True).collect()
    sort_keys = [(row.zone_id, seasons.index(row.season)) for row in report]
    assert sort_keys == sorted(sort_keys) and report != sorted(
        report, key=lambda row: row[:2]
    )
    report = analyst.peak_vs_off_peak(spark, str(warehouse), warehouse=True).collect()
    assert report == sorted(
        report, key=lambda row: (row.zone_id, row.season, row.is_peak_hour)
    )


def test_fact_build_logs_hours_with_missing_flows(spark, tmp_path, caplog):
    tables = history({f"2021-03-0{day}": "2021-03-09" for day in (5, 6, 7)})
    flow_totals = {"total_exports_mwh": 0.0, "total_imports_mwh": 0.0}
    tables["flow_hours"] = [{"zone_id": 1, "hour_utc": at("2021-03-05"), **flow_totals}]
    with caplog.at_level("INFO", "wattmart"):
        fact.market_fact_build(spark, write_inputs(tmp_path, tables))
    assert re.search(r"Stored 3 fact rows .* 2 \(66\.7%\) have an unknown", caplog.text)


def test_models_are_registered_as_layer_prefixed_views(spark, warehouse):
    session = spark.newSession()
    build.open_warehouse(session, str(warehouse))
    views = ("staging_staged_fact", "intermediate_enriched_fact", "marts_hourly_mart")
    for view in views:
        january_df = session.sql(
            f"SELECT price_eur_mwh FROM {view} WHERE year = 2021 AND month = 1"
        )
        assert re.search(
            r"PartitionFilters: \[.*year.*month", get_physical_plan(january_df)
        )
        assert not january_df.isEmpty()


@pytest.mark.parametrize("job", [analyst.merit_order_by_bucket, analyst.monthly_trend])
def test_reports_read_stored_marts_and_return_sorted_rows(
    spark, odd_dir, warehouse, job
):
    report_df = job(spark, str(warehouse), warehouse=True)
    assert_same_rows(report_df, run_sql_to_arrow(job.__name__, odd_dir))
    assert report_df.collect() == collect_sorted_tuples(report_df)


def test_model_failure_skips_only_downstream_models(
    spark, odd_dir, warehouse, tmp_path
):
    shutil.copytree(warehouse / "market_fact", tmp_path / "market_fact")

    def build_with_broken_model(name: str) -> build.BuildFailed:
        models = {model.name: model for model in build.MODELS}
        models[name] = replace(
            models[name], derive=lambda df: df.select("no_such_column")
        )
        with pytest.raises(build.BuildFailed) as exc_info:
            build.build_warehouse(spark, str(tmp_path), list(models.values()))
        assert list(exc_info.value.failed) == [name]
        return exc_info.value

    assert build_with_broken_model("hourly_mart").skipped == [
        "daily_mart",
        "merit_order_mart",
    ]
    assert build_with_broken_model("daily_mart").skipped == []
    assert list_data_files(tmp_path / "marts" / "merit_order_mart")
    rebuilt_df = build.warehouse_build(spark, str(tmp_path), warehouse=True)
    assert_same_rows(rebuilt_df, run_sql_to_arrow("warehouse_build", odd_dir))


def test_exit_code_reflects_data_test_results(warehouse, tmp_path):
    files_before = list_data_files(warehouse)
    assert main(["warehouse_tests", str(warehouse), "--warehouse"]) == 1
    assert list_data_files(warehouse) == files_before
    valid_input_dir = write_inputs(tmp_path, history({"2021-03-05": "2021-03-06"}))
    assert main(["warehouse_tests", valid_input_dir]) == 0


def test_refresh_rewrites_only_affected_months_and_recovers_from_failure(
    spark, tmp_path
):
    tables = history({"2020-11-05": "2020-11-06", "2020-12-05": "2020-12-06"})
    input_dir = write_inputs(tmp_path / "in", tables)
    output_dir = str(tmp_path)
    assert refresh.refresh_fact(spark, input_dir, output_dir) == [202011, 202012]
    november_files = list_data_files(
        tmp_path / "market_fact" / "year=2020" / "month=11"
    )

    flow_totals = {"total_exports_mwh": 3.0, "total_imports_mwh": 1.0}
    late_row = {
        "zone_id": 1,
        "hour_utc": at("2020-12-05"),
        "loaded_at": at("2020-12-06") + 40 * DAY,
    }
    write_inputs(tmp_path / "in", {**tables, "flow_hours": [late_row | flow_totals]})
    with stopped_at(refresh.Progress, "record"):
        refresh.refresh_fact(spark, input_dir, output_dir)
    assert refresh.refresh_fact(spark, input_dir, output_dir) == [202012]
    assert refresh.refresh_fact(spark, input_dir, output_dir) == []
    assert refresh.get_loaded_months(spark, output_dir)[202012] == (
        at("2020-12-06"),
        late_row["loaded_at"] + TIMESTAMP_RESOLUTION,
    )
    fact_df = fact.fact_table(spark, output_dir).read()
    assert collect_sorted_tuples(fact_df, "month", "net_flow_mwh") == [
        (11, None),
        (12, 2.0),
    ]
    assert november_files and november_files <= list_data_files(tmp_path)


def test_refresh_ingests_equal_or_older_timestamps_and_keeps_pre_failure_counts(
    spark, tmp_path
):
    def write_delivery(filename: str, loaded_at_by_hour: dict[str, str]) -> None:
        for name, rows in {"flow_hours": [], **history(loaded_at_by_hour)}.items():
            write_input(tmp_path / f"{name}.parquet" / filename, name, rows)

    def run_refresh() -> list[tuple]:
        report_df = refresh.fact_incremental_refresh(
            spark, str(tmp_path), str(tmp_path)
        )
        return collect_sorted_tuples(
            report_df, "month", "touched", "rows_before", "rows_after"
        )

    first_delivery = {
        "2020-10-05": "2020-12-06",
        "2020-11-05": "2020-12-06",
        "2020-12-05": "2021-01-06",
    }
    write_delivery("a", first_delivery)
    assert run_refresh() == [(10, False, 1, 1), (11, False, 1, 1), (12, True, 0, 1)]
    write_delivery("a", {**first_delivery, "2020-11-06": "2020-11-07"})
    write_delivery("b", {"2020-12-06": "2021-01-06", "2020-12-07": "2020-12-08"})
    with stopped_at(refresh.Progress, "record"):
        run_refresh()
    assert run_refresh() == [(10, False, 1, 1), (11, True, 1, 2), (12, True, 1, 3)]


def test_daily_run_resumes_from_failed_stage(spark, tmp_path):
    started_stages = []

    def make_stage(name: str) -> daily_run.Stage:
        def run_stage(*_) -> int:
            started_stages.append(name)
            if started_stages == ["a", "b"]:
                raise OSError("disk full")
            return len(started_stages)

        return run_stage

    stages = {name: make_stage(name) for name in "abc"}
    with pytest.raises(OSError):
        daily_run.run_stages(spark, "", str(tmp_path), stages)
    for _ in range(2):
        daily_run.run_stages(spark, "", str(tmp_path), stages)
    assert started_stages == [*"ab", *"bc", *"abc"]
    journal_df = (
        daily_run.stage_journal(spark, str(tmp_path)).read().where("run_no = 1")
    )
    assert collect_sorted_tuples(
        journal_df, "stage", "outcome", "row_count", "error"
    ) == [
        ("a", "succeeded", 1, None),
        ("b", "failed", None, "OSError: disk full"),
        ("b", "succeeded", 3, None),
        ("c", "succeeded", 4, None),
    ]


def test_interrupted_initial_load_completes_on_rerun(spark, odd_dir, tmp_path):
    with stopped_at(initial_load, "build_warehouse"):
        initial_load.initial_load_end_to_end(spark, odd_dir, str(tmp_path))
    result_df = initial_load.initial_load_end_to_end(spark, odd_dir, str(tmp_path))
    assert_same_rows(result_df, run_sql_to_arrow("initial_load_end_to_end", odd_dir))
    assert spark.read.parquet(f"{tmp_path}/reports/data_tests").count() == 21
    for name in ("generation_lines", "price_lines", "flow_responses"):
        assert not spark.read.parquet(f"{tmp_path}/quarantine/{name}").isEmpty()
