"""Tests for parsing flow responses. Documents are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame

from tests.deliveries import (
    MORNING,
    make_acknowledgement_xml,
    document,
    make_period_xml,
    response,
)
from tests.support import (
    DAY,
    HOUR,
    at,
    list_data_files,
    table,
    collect_sorted_tuples,
    write_inputs,
)
from wattmart.plans.borders.flow_map import flow_map_arcs
from wattmart.plans.flows import documents, ingest
from wattmart.session import settings

START = at("2021-03-05")


def read(spark, *bodies: str | None) -> DataFrame:
    rows = [response(response_id, body) for response_id, body in enumerate(bodies)]
    return documents.parse_responses(table(spark, "flow_responses", rows))


def test_points_are_parsed_with_any_namespace_prefix_and_nesting_depth(spark):
    body = """<?xml version="1.0" encoding="UTF-16"?>
    <a:Doc xmlns:a="urn:a"><deep><deeper><a:Period>
        <timeInterval><a:start> 2021-03-05T00:00Z
        </a:start></timeInterval>
        <resolution> PT30M </resolution>
        <!-- <Point><position>9</position></Point> -->
        <a:Point id="1"><quantity>\t-1.5e1\n</quantity><position>\n 3 </position></a:Point>
        <Point><quantity><![CDATA[4]]></quantity></Point>
        <Point><position/><quantity>1,000</quantity></Point>
        <Point><position>0</position></Point>
        <Point><position>2.0</position></Point>
        <Point><position>100000</position></Point>
        <other><Point><position>7</position></Point></other>
    </a:Period></deeper></deep></a:Doc>"""
    points_df = documents.points(read(spark, body))
    assert collect_sorted_tuples(
        points_df, "timestamp_utc", "step_minutes", "position", "flow_mwh"
    ) == [
        (START, 30, 1, None),
        (START, 30, 1, 4.0),
        (START + HOUR, 30, 3, -15.0),
    ]


def test_period_without_valid_start_time_is_skipped(spark):
    valid_period = make_period_xml(START, [1])
    invalid_starts = (
        "2021-02-30T00:00Z",
        "2021-03-05T24:00Z",
        "2021-03-05T00:00:00Z",
        "",
    )
    bodies = [
        document(valid_period.replace("2021-03-05T00:00Z", start), valid_period)
        for start in invalid_starts
    ]
    bodies.append(document(valid_period.replace("timeInterval", "span"), valid_period))
    assert (
        collect_sorted_tuples(
            documents.with_point_count(read(spark, *bodies)), "points"
        )
        == [(1,)] * 5
    )


def test_malformed_and_no_data_responses_are_reported_and_yield_no_points(spark):
    valid_xml = document(make_period_xml(START, [1]))
    expected_outcomes = {
        valid_xml[:-1]: ("malformed", None),
        f"{valid_xml}<more/>": ("malformed", None),
        valid_xml.replace("</Point>", "</point>"): ("malformed", None),
        None: ("malformed", None),
        make_acknowledgement_xml(" Größe &lt; 1 "): ("no_data", " Größe < 1 "),
        make_acknowledgement_xml("").replace(
            "<code>999</code>", make_period_xml(START, [1])
        ): ("no_data", "unknown"),
    }
    parsed_df = read(spark, *expected_outcomes, "<html>Maintenance</html>")
    skipped_rows = collect_sorted_tuples(
        documents.skipped_responses(parsed_df), "response_id", "outcome", "reason"
    )
    assert [row[1:] for row in skipped_rows] == list(expected_outcomes.values())
    assert documents.points(parsed_df).isEmpty()


def test_xml_files_take_request_metadata_from_partition_path(spark, tmp_path):
    partition_dir = tmp_path / "zone_id=1" / "neighbor_id=2" / "direction=B_to_HOME"
    partition_dir.mkdir(parents=True)
    (partition_dir / "2021-03-05.xml").write_text(
        document(make_period_xml(START, [5, 6], "PT15M"))
    )
    (partition_dir / "2021-03-06.xml").write_bytes(b"<not-utf-8>\xff</not-utf-8>")
    points_df = documents.flow_xml_points(spark, str(tmp_path), xml_folder=True)
    assert collect_sorted_tuples(points_df.drop("response_id")) == [
        (1, 2, "B_to_HOME", START, 15, 1, 5.0),
        (1, 2, "B_to_HOME", START + HOUR / 4, 15, 2, 6.0),
    ]
    hourly_df = ingest.flow_ingest_days(
        spark, str(tmp_path), day=START.date(), xml_folder=True
    )
    assert collect_sorted_tuples(hourly_df.drop("run_id")) == [(1, 2, START, 0.0, 11.0)]


@pytest.mark.parametrize(
    ("arguments", "amounts"),
    [
        ({"start": START, "end": START + 2 * DAY, "day": START + 2 * DAY}, [0, 1]),
        ({"start": START, "day": START + 2 * DAY}, [2]),
        ({}, [3]),
    ],
    ids=["range", "day", "yesterday"],
)
def test_ingestion_uses_date_range_or_day_and_defaults_to_yesterday(
    spark, tmp_path, arguments, amounts
):
    days = (START, START + DAY, START + 2 * DAY, datetime.now(UTC) - DAY)
    responses = [
        response(index, document(make_period_xml(day, [index])), request_day=day.date())
        for index, day in enumerate(days)
    ]
    input_dir = write_inputs(tmp_path, {"flow_responses": responses})
    date_kwargs = {name: value.date() for name, value in arguments.items()}
    flows_df = ingest.flow_ingest_days(spark, input_dir, **date_kwargs)
    assert collect_sorted_tuples(flows_df, "total_exports_mwh") == [
        (amount,) for amount in amounts
    ]


def test_empty_ingestion_preserves_existing_files(spark, tmp_path, caplog):
    def ingest_body(body: str) -> DataFrame:
        responses_df = table(spark, "flow_responses", [response(1, body)])
        return ingest.ingest_responses(responses_df, str(tmp_path))

    ingest_body(document(make_period_xml(START, [1, 2, "", 4], "PT15M")))
    (csv_file,) = list_data_files(tmp_path / "run_flows_csv")
    assert ingest_body(make_acknowledgement_xml("None")).isEmpty()
    assert "No flows were collected" in caplog.text
    assert csv_file.read_text().splitlines() == [
        "run_id,zone_id,neighbor_id,hour_utc,total_exports_mwh,total_imports_mwh",
        "1,1,2,2021-03-05 00:00:00+00:00,7.0,0.0",
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/flow_responses")
    assert collect_sorted_tuples(quarantine_df, "outcome", "reason") == [
        ("no_data", "None")
    ]


def test_arc_widths_scale_per_zone_and_labels_round_half_even(spark, tmp_path):
    net_flows = {2: 2.5, 3: -0.25, 4: -50.0, 5: 100.0, 99: 1000.0}
    base_row = {
        "zone_id": 1,
        "hour_utc": START,
        "total_imports_mwh": 0.0,
        "loaded_at": MORNING,
    }
    flows = [
        {**base_row, "neighbor_id": zone, "total_exports_mwh": net}
        for zone, net in net_flows.items()
    ]
    coordinates = {"latitude": 50.0, "longitude": 10.0}
    zones = [
        {"zone_id": zone, "zone_name": f"{zone}%", **coordinates}
        for zone in range(1, 5)
    ]
    zone_without_coordinates = {"zone_id": 5, "zone_name": "Unplaced"}
    tables = {"flow_hours": flows, "market_zones": [*zones, zone_without_coordinates]}
    assert collect_sorted_tuples(
        flow_map_arcs(spark, write_inputs(tmp_path, tables)), "label", "line_width"
    ) == [
        ("2%: 2 MWh", 1.0),
        ("3%: 0 MWh", 1.0),
        ("4%: -50 MWh", 5.0),
    ]


def test_empty_flow_map_is_logged_and_not_written(spark, empty_dir, tmp_path, caplog):
    assert flow_map_arcs(spark, empty_dir, str(tmp_path)).isEmpty()
    assert "no arcs" in caplog.text
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("time", ["yesterday", "", "2021-02-30 00:00:00+00:00"])
def test_read_flow_csv_raises_on_malformed_timestamp(spark, tmp_path, ansi, time):
    header = "hour_utc,zone_id,neighbor_id,total_exports_mwh,total_imports_mwh"
    (tmp_path / "flows.csv").write_text(f"{header}\n{time},1,2,3.0,4.0\n")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=f"Malformed time '{re.escape(time)}"):
            ingest.read_flow_csv(spark, str(tmp_path)).select("zone_id").collect()
