"""Streaming tests: recovery from mid-batch failures and incremental processing of new rows."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.deliveries import (
    HOME_PRICE_HEADER,
    MORNING,
    make_acknowledgement_xml,
    document,
    make_export_file_row,
    export_line,
    make_export_csv,
    make_period_xml,
    make_flow_reading,
    response,
)
from tests.support import (
    DAY,
    HOUR,
    assert_same_rows,
    at,
    list_data_files,
    run_sql_to_arrow,
    stopped_at,
    collect_sorted_tuples,
    write_input,
    write_inputs,
)
from wattmart.sources import intake
from wattmart.storage.parquet import Table
from wattmart.streaming import feeds, flow_rollup, market_hours, sinks
from wattmart.streaming.daily_prices import stream_daily_price_summary
from wattmart.streaming.flow_documents import stream_flow_xml_ingest
from wattmart.streaming.flow_map import stream_live_flow_map
from wattmart.streaming.flow_outages import stream_flow_feed_outages
from wattmart.streaming.flow_rollup import stream_flow_hourly_rollup
from wattmart.streaming.market_hours import stream_generation_price_join
from wattmart.streaming.price_exports import stream_price_export_upsert

START = at("2021-03-05")

# Where to inject a failure in each job's second batch, after the batch is partially written.
FAILURE_POINTS = {
    stream_flow_hourly_rollup: (Table, "_swap_in"),
    stream_flow_xml_ingest: (Table, "_swap_in"),
    stream_price_export_upsert: (Table, "_swap_in"),
    stream_daily_price_summary: (Table, "_swap_in"),
    stream_flow_feed_outages: (Table, "_swap_in"),
    stream_generation_price_join: (market_hours, "completed_pairs"),
    stream_live_flow_map: (feeds, "run_writers"),
}


@pytest.fixture
def deliver(spark, tmp_path) -> Callable[..., list[tuple]]:
    """Append rows to the input tables, run a job on them as one batch, and return its result."""
    tables: dict[str, list[dict]] = {}

    def run_batch(job, **new_rows: list[dict]) -> list[tuple]:
        for name, rows in new_rows.items():
            tables.setdefault(name, []).extend(rows)
        return collect_sorted_tuples(
            job(spark, write_inputs(tmp_path / "in", tables), str(tmp_path), batches=1)
        )

    return run_batch


@pytest.mark.parametrize("job", FAILURE_POINTS)
def test_interrupted_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, job
):
    with stopped_at(*FAILURE_POINTS[job], call=2):
        job(spark, odd_dir, str(tmp_path), batches=2)
    resumed_df = job(spark, odd_dir, str(tmp_path), batches=1)
    assert_same_rows(resumed_df, run_sql_to_arrow(job.__name__, odd_dir))


def test_follow_mode_ingests_new_files_as_they_arrive(spark, tmp_path):
    def publish_file(name: str, row: dict) -> None:
        # Spark ignores a file while its name starts with an underscore.
        hidden_path = tmp_path / "flow_readings.parquet" / f"_{name}"
        write_input(hidden_path, "flow_readings", [row])
        hidden_path.rename(hidden_path.with_name(name))

    publish_file("first", make_flow_reading(START, 5.0))
    session = spark.newSession()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_live_flow_map, session, str(tmp_path), follow_seconds=1
        )
        while not (session.streams.active or future.done()):
            time.sleep(0.1)
        for query in session.streams.active:
            query.processAllAvailable()
            publish_file("second", make_flow_reading(START, 2.0, direction="B_to_HOME"))
            # The first call may return after a trigger that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_tuples(future.result()) == [
        (1, 2, START, 5.0, START, 2.0, 3.0)
    ]


def test_revision_overwrites_reading_unless_late(spark, deliver, tmp_path):
    job = stream_flow_hourly_rollup
    quarter_past = START + HOUR / 4
    deliver(
        job,
        flow_readings=[
            make_flow_reading(START, 1.0),
            make_flow_reading(quarter_past, 2.0),
        ],
    )
    revisions = [
        make_flow_reading(START, 10.0, delay_hours=48),
        make_flow_reading(quarter_past, 20.0, delay_hours=49),
    ]
    assert deliver(job, flow_readings=revisions) == [(1, 2, START, 12.0, 0.0, 2)]
    late_df = spark.read.parquet(f"{tmp_path}/live/flow_rollup/late_readings")
    assert collect_sorted_tuples(late_df, "flow_mwh") == [(20.0,)]


def test_refetch_also_retracts_hours_outside_request_day(spark, deliver, tmp_path):
    job = stream_flow_xml_ingest
    refetch_fields = {"fetched_at": MORNING + HOUR}
    cross_day_response = response(1, document(make_period_xml(START - HOUR, [1, 2])))
    assert len(deliver(job, flow_responses=[cross_day_response])) == 2
    bodies = {
        2: document(make_period_xml(START, [7])),
        3: make_acknowledgement_xml("None"),
        4: document(),
    }
    refetches = [
        response(response_id, body, **refetch_fields)
        for response_id, body in bodies.items()
    ]
    assert deliver(job, flow_responses=refetches) == [(1, 2, START, 7.0, 0.0, 1)]
    skipped_df = spark.read.parquet(f"{tmp_path}/live/flow_documents/skipped_responses")
    assert collect_sorted_tuples(skipped_df, "response_id", "reason") == [(3, "None")]


def test_daily_summary_is_deleted_when_its_prices_are_retracted(deliver):
    job = stream_daily_price_summary
    hour_key = {"zone_id": 1, "interval_start_utc": START}
    initial_rows = deliver(
        job, price_hours=[{**hour_key, "price_eur_mwh": -5.0, "loaded_at": MORNING}]
    )
    assert initial_rows == [(1, START.date(), 1, 1, -5.0, -5.0, -5.0)]
    assert (
        deliver(job, price_hours=[{**hour_key, "loaded_at": MORNING + 400 * DAY}]) == []
    )


def test_delayed_readings_split_and_close_an_outage(deliver):
    def ingest_and_get_outages(received_hour: int, *hours: int) -> list[tuple]:
        rows = [
            make_flow_reading(START + hour * HOUR, 1.0, received_hour - hour)
            for hour in hours
        ]
        outages = deliver(stream_flow_feed_outages, flow_readings=rows)
        return [((row[3] - START) / HOUR, row[5]) for row in outages]

    assert ingest_and_get_outages(30, 21, 26) == [(21, 300)]
    assert ingest_and_get_outages(31, 23) == [(21, 120), (23, 180)]
    assert ingest_and_get_outages(32, 24, 25, 18) == [(18, 180), (21, 120)]


def test_join_waits_at_most_one_week_for_a_match(spark, deliver, tmp_path):
    def make_row(zone_id: int, hour: int, loaded_hour: int) -> dict:
        timestamps = {
            "interval_start_utc": START + hour * HOUR,
            "loaded_at": START + loaded_hour * HOUR,
        }
        return {
            "zone_id": zone_id,
            "biomass_mwh": 1.0,
            "price_eur_mwh": 1.0,
            **timestamps,
        }

    job = stream_generation_price_join
    recent_row = make_row(3, 200, 167)
    deliver(
        job,
        generation_hours=[make_row(1, 0, 1), make_row(2, 0, 1), recent_row],
        price_hours=[recent_row],
    )
    joined_rows = deliver(job, price_hours=[make_row(1, 0, 168), make_row(2, 0, 169)])
    assert [(row[0], (row[-1] - START) / HOUR) for row in joined_rows] == [
        (1, 168),
        (3, 167),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/live/market_hours/set_aside")
    assert collect_sorted_tuples(quarantined_df, "feed", "zone_id", "reason") == [
        ("price", 2, "late")
    ]


def make_zone_delivery(zone_id: int, hours_earlier: int) -> dict[str, list[dict]]:
    """Build sample rows for one zone in every feed, all with the same arrival timestamp."""
    arrived_at = MORNING - hours_earlier * HOUR
    base_row = {
        "zone_id": zone_id,
        "interval_start_utc": START,
        "loaded_at": arrived_at,
    }
    csv_text = make_export_csv([HOME_PRICE_HEADER], [export_line(START, 5)])
    return {
        "generation_hours": [{**base_row, "biomass_mwh": 1.0}] * 2,
        "price_hours": [{**base_row, "price_eur_mwh": 5.0}],
        "price_files": [
            make_export_file_row(
                zone_id, csv_text, zone_id=zone_id, received_at=arrived_at
            )
        ],
        "flow_responses": [
            response(
                zone_id,
                document(make_period_xml(START, [1])),
                zone_id=zone_id,
                fetched_at=arrived_at,
            )
        ],
        "flow_readings": [
            make_flow_reading(timestamp, 1.0, zone_id=zone_id, received_at=arrived_at)
            for timestamp in (START, START + DAY)
        ],
    }


@pytest.fixture(scope="module")
def caught_up(spark, tmp_path_factory) -> tuple[str, list[dict]]:
    """Return the full input's directory and every stream's result after each of three deliveries.

    No delivery has a newer arrival timestamp than the first. The second adds a new file and the
    third overwrites the first file.
    """
    input_dir = tmp_path_factory.mktemp("deliveries")
    results = []

    def run_job(job):
        return job(
            spark.newSession(), str(input_dir), f"{input_dir}/out", batches=1
        ).toArrow()

    for filename, zone_offsets in (
        ("a", {1: 0}),
        ("b [1]+%", {2: 0, 3: 1}),
        ("a", {1: 0, 4: 0, 5: 2}),
    ):
        for name in make_zone_delivery(0, 0):
            rows = [
                row
                for zone_offset in zone_offsets.items()
                for row in make_zone_delivery(*zone_offset)[name]
            ]
            write_input(input_dir / f"{name}.parquet" / filename, name, rows)
        with ThreadPoolExecutor(len(FAILURE_POINTS)) as pool:
            results.append(dict(zip(FAILURE_POINTS, pool.map(run_job, FAILURE_POINTS))))
    deliveries = [
        make_zone_delivery(*zone_offset)
        for zone_offset in {1: 0, 2: 0, 3: 1, 4: 0, 5: 2}.items()
    ]
    tables = {
        name: [row for delivery in deliveries for row in delivery[name]]
        for name in deliveries[0]
    }
    return write_inputs(input_dir / "whole", tables), results


@pytest.mark.parametrize("job", FAILURE_POINTS)
def test_later_runs_ingest_rows_with_equal_or_older_timestamps(caught_up, job):
    input_dir, results = caught_up
    zone_ids = [set(result[job]["zone_id"].to_pylist()) for result in results]
    assert zone_ids == [{1}, {1, 2, 3}, {1, 2, 3, 4, 5}]
    assert_same_rows(results[-1][job], run_sql_to_arrow(job.__name__, input_dir))


def test_replay_reads_only_new_files_and_keeps_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    files_read = []
    original_read = intake.read_input_files
    monkeypatch.setattr(
        intake,
        "read_input_files",
        lambda *args: files_read.extend(args[3]) or original_read(*args),
    )
    replay = feeds.Replay(spark, str(tmp_path), "flow_readings", str(tmp_path))
    for name in "ab":
        write_input(
            tmp_path / "flow_readings.parquet" / name,
            "flow_readings",
            [make_flow_reading(START, 1)],
        )
        assert len(list(replay.land(1))) == 1
    assert list(replay.land(1)) == []
    assert [file.path[-1] for file in files_read] == ["a", "b"]
    assert spark.read.parquet(f"{tmp_path}/landing/flow_readings/*").count() == 2


def test_revision_reaggregates_only_affected_hour_and_compacts_log(
    spark, deliver, tmp_path, monkeypatch
):
    job = stream_flow_hourly_rollup
    input_counts = []
    original_totals = flow_rollup.hourly_totals
    deliver(
        job,
        flow_readings=[
            make_flow_reading(START + half_hour * HOUR / 2, 1.0)
            for half_hour in range(6)
        ],
    )
    monkeypatch.setattr(sinks, "MAX_LOG_WRITES", 1)
    monkeypatch.setattr(
        flow_rollup,
        "hourly_totals",
        lambda df: input_counts.append(df.count()) or original_totals(df),
    )
    result = deliver(job, flow_readings=[make_flow_reading(START, 5.0, delay_hours=2)])
    assert [row[3] for row in result] == [6.0, 2.0, 2.0] and input_counts == [2]
    log_dir = tmp_path / "live" / "flow_rollup" / "readings"
    assert (
        len(list_data_files(log_dir)) == 1
        and spark.read.parquet(str(log_dir)).count() == 6
    )


def test_far_future_price_joins_without_a_state_store(deliver, tmp_path):
    def make_row(hour: int, loaded_hour: int) -> dict:
        timestamps = {
            "interval_start_utc": START + hour * HOUR,
            "loaded_at": START + loaded_hour * HOUR,
        }
        return {"zone_id": 1, "biomass_mwh": 1.0, "price_eur_mwh": 1.0, **timestamps}

    job = stream_generation_price_join
    assert deliver(job, price_hours=[make_row(49, 0), make_row(90_000, 0)]) == []
    joined_rows = deliver(
        job, generation_hours=[make_row(49, 50), make_row(90_000, 90_001)]
    )
    assert [(row[1] - START) / HOUR for row in joined_rows] == [49, 90_000]
    assert not list(tmp_path.rglob("state"))


def test_rejected_price_lines_are_quarantined_once(spark, deliver, tmp_path):
    csv_text = make_export_csv(
        [HOME_PRICE_HEADER], [export_line(START, 5), "soon;later;7", export_line(START)]
    )
    deliver(stream_price_export_upsert, price_files=[make_export_file_row(1, csv_text)])
    assert deliver(stream_price_export_upsert) == [(1, START, 5.0, 1, 1)]
    rejected_df = spark.read.parquet(f"{tmp_path}/live/price_exports/rejected_lines")
    assert collect_sorted_tuples(rejected_df, "line_no", "reason") == [
        (3, "bad_time"),
        (4, "cell_count"),
    ]
