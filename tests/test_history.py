"""Tests for merging deliveries into history tables: out-of-order loads, idempotency and recovery."""

from __future__ import annotations

from random import Random

import pytest

from tests.deliveries import (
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
    HOUR,
    assert_same_rows,
    at,
    list_data_files,
    get_physical_plan,
    stopped_at,
    table,
    collect_sorted_tuples,
    write_inputs,
)
from wattmart.plans.history import exports, flows, prices
from wattmart.plans.history.journal import LoadJournal, filter_by_ids
from wattmart.session import settings
from wattmart.sources.tables import read_table
from wattmart.storage.parquet import Table

START = at("2021-03-05")

RUNS = [
    {"run_id": 1, "started_at": MORNING + HOUR},
    {"run_id": 2, "started_at": MORNING},
]
RESPONSES = [
    response(1, document(make_period_xml(START + HOUR, [10])), run_id=1),
    response(2, document(make_period_xml(START + 22 * HOUR, [20, 21, 22])), run_id=2),
    response(3, document(make_period_xml(START, [30])), run_id=3),
]

# Expected history after all loads, as (neighbor_id, hour_utc, total_exports_mwh, source_run_id).
LOADED_FLOWS = [
    (2, START - DAY, 1.0, None),
    (2, START - DAY, 1.0, None),
    (2, START + HOUR, 10.0, 1),
    (2, START + DAY, 22.0, 2),
    (3, START, 1.0, None),
]


class FlowHistoryFixture:
    """A small seeded flow history table with helpers to load runs and read the result."""

    def __init__(self, spark, folder: str) -> None:
        self.spark, self.folder = spark, folder
        seed_rows = [
            {
                "zone_id": 1,
                "neighbor_id": neighbor,
                "hour_utc": hour,
                "total_exports_mwh": 1.0,
            }
            for neighbor, hour in (
                (2, START - DAY),
                (2, START - DAY),
                (2, START),
                (3, START),
            )
        ]
        flows.seed_history(table(spark, "flow_hours", seed_rows), folder)

    def load(self, responses: list[dict]) -> None:
        runs_df = table(self.spark, "load_runs", RUNS)
        flows.apply_runs(
            runs_df, table(self.spark, "flow_responses", responses), self.folder
        )

    def rows(self) -> list[tuple]:
        history_df = flows.flow_history_table(self.spark, self.folder).read()
        return collect_sorted_tuples(
            history_df, "neighbor_id", "hour_utc", "total_exports_mwh", "source_run_id"
        )


@pytest.fixture
def history(spark, tmp_path) -> FlowHistoryFixture:
    return FlowHistoryFixture(spark, str(tmp_path))


def test_late_arriving_run_replaces_only_data_not_covered_by_newer_run(history):
    unaffected_files = list_data_files(f"{history.folder}/flow_history/day=2021-03-04")
    history.load(RESPONSES[:1])
    history.load(RESPONSES)
    assert history.rows() == LOADED_FLOWS
    assert unaffected_files <= list_data_files(history.folder)

    files_before_rerun = list_data_files(history.folder)
    history.load(RESPONSES)
    assert list_data_files(history.folder) == files_before_rerun


@pytest.mark.parametrize(
    "stop",
    [(Table, "_swap_in"), (LoadJournal, "record")],
    ids=["before_swap", "before_journal"],
)
def test_interrupted_load_recovers_without_data_loss_or_duplicates(history, stop):
    with stopped_at(*stop):
        history.load(RESPONSES)
    history.load(RESPONSES)
    assert history.rows() == LOADED_FLOWS
    applied_df = flows.run_journal(history.spark, history.folder).applied()
    assert collect_sorted_tuples(applied_df, "run_id") == [(1,), (2,)]


def test_load_appends_to_existing_quarantine(history):
    invalid_responses = [
        response(1, "<cut"),
        response(2, None, run_id=2, http_status=503),
    ]
    history.load(invalid_responses[:1])
    history.load(invalid_responses)
    quarantine_df = history.spark.read.parquet(
        f"{history.folder}/quarantine/flow_loads"
    )
    assert collect_sorted_tuples(quarantine_df, "load_no", "outcome") == [
        (1, "malformed"),
        (2, "http_error"),
    ]


def test_pending_id_range_filter_is_pushed_down_to_scan(spark, odd_dir):
    pending_df = spark.range(5, 8).toDF("run_id")
    plan = get_physical_plan(
        filter_by_ids(
            read_table(spark, odd_dir, "flow_responses"), pending_df, "run_id"
        )
    )
    assert "GreaterThanOrEqual(run_id,5), LessThanOrEqual(run_id,7)" in plan


def test_new_export_does_not_rewrite_other_day_partitions(spark, tmp_path):
    files = [
        make_export_file_row(
            day,
            make_export_csv(["Biomass [MWh]"], [export_line(START + day * DAY, day)]),
        )
        for day in range(2)
    ]
    file_snapshots = []
    for count in (1, 2):
        input_dir = write_inputs(tmp_path / "in", {"generation_files": files[:count]})
        assert (
            exports.generation_history_upsert(spark, input_dir, str(tmp_path)).count()
            == count
        )
        file_snapshots.append(list_data_files(tmp_path / "generation_history"))
    assert file_snapshots[0] < file_snapshots[1]


def test_compaction_raises_if_duplicates_remain(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        flows, "current_flows", lambda df: df.selectExpr("*", "1 source_rows")
    )
    with pytest.raises(RuntimeError, match="more than once"):
        flows.flow_history_compaction(spark, odd_dir)


def test_upsert_handles_out_of_order_exports_and_interruption(spark, tmp_path):
    def make_delivery(
        file_id: int, offset_days: int, values_by_hour: dict[int, object]
    ) -> dict:
        lines = [
            export_line(START + hour * HOUR, value)
            for hour, value in values_by_hour.items()
        ]
        csv_text = make_export_csv(["Biomass [MWh]"], lines)
        return make_export_file_row(
            file_id, csv_text, received_at=MORNING + offset_days * DAY
        )

    def run_upsert(*files: dict) -> list[tuple]:
        tables = {"generation_hours": seed_rows, "generation_files": files}
        input_dir = write_inputs(tmp_path / "in", tables)
        history_df = exports.generation_history_upsert(spark, input_dir, str(tmp_path))
        return collect_sorted_tuples(
            history_df,
            "interval_start_utc",
            "biomass_mwh",
            "source_file_id",
            "change_kind",
        )

    seed_rows = [
        {"zone_id": 1, "interval_start_utc": hour, "biomass_mwh": 1.0}
        for hour in (None, START - DAY, START, START, START + HOUR)
    ]
    newer = make_delivery(1, 1, {0: "-", 24: 10})
    older = make_delivery(2, 0, {0: 20, 24: 20, 25: 20})
    run_upsert(newer)
    unaffected_files = list_data_files(
        tmp_path / "generation_history" / "day=2021-03-04"
    )
    with stopped_at(Table, "_swap_in"):
        run_upsert(older)
    assert run_upsert(older) == [
        (None, 1.0, None, "kept"),
        (START - DAY, 1.0, None, "kept"),
        (START, None, 1, "replaced"),
        (START + HOUR, 1.0, None, "kept"),
        (START + DAY, 10.0, 1, "added"),
        (START + DAY + HOUR, 20.0, 2, "added"),
    ]
    assert unaffected_files <= list_data_files(tmp_path)


def test_price_versions_match_when_skewed_keys_are_split_across_tasks(spark):
    rng = Random(0)
    price_rows = [
        {
            "zone_id": zone,
            "interval_start_utc": START,
            "price_eur_mwh": rng.choice((None, 1.0, 1.0, 1.0, -999.0)),
            "loaded_at": MORNING + rng.randrange(count) * HOUR,
        }
        for zone, count in ((1, 3000), (2, 200), (3, 20))
        for _ in range(count)
    ]
    df = table(spark, "price_hours", price_rows)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            prices.price_versions(df, max_rows=100), prices.price_versions(df)
        )
