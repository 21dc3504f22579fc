"""Tests for single-pass parsing of deliveries during a merge. Malformed inputs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import udf

from tests.deliveries import (
    HOME_PRICE_HEADER,
    document,
    make_export_file_row,
    export_line,
    make_export_csv,
    make_period_xml,
)
from tests.support import HOUR, at, create_df, collect_sorted_tuples, write_inputs
from wattmart.plans.exports import lines
from wattmart.plans.history.exports import GENERATION, PRICES
from wattmart.sources.flow_xml import parse_bodies

START = at("2021-03-05")


@pytest.mark.parametrize(
    ("history", "header"),
    [(GENERATION, "Biomass [MWh]"), (PRICES, HOME_PRICE_HEADER)],
    ids=["mwh", "eur"],
)
def test_merge_splits_each_export_once(spark, tmp_path, monkeypatch, history, header):
    original_split = lines.split_exports
    split_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda text: split_count.add(1) or text).asNondeterministic()

    def split_and_count(files):
        return original_split(files.withColumn("csv_text", counting_udf("csv_text")))

    monkeypatch.setattr(lines, "split_exports", split_and_count)
    csv_lines = [
        export_line(START, 7, 8),
        export_line(START + HOUR, 9),
        "soon;later;1;2",
    ]
    files = [
        make_export_file_row(1, make_export_csv([header, "Elsewhere"], csv_lines)),
        make_export_file_row(2, make_export_csv([], ["cut"])),
    ]
    input_dir = write_inputs(tmp_path / "in", {f"{history.feed}_files": files})
    merged_df = history.update(spark, input_dir, str(tmp_path))
    assert collect_sorted_tuples(
        merged_df, "interval_start_utc", history.measures[0]
    ) == [(START, 7.0)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/{history.feed}_loads")
    assert collect_sorted_tuples(
        quarantine_df, "file_id", "line_no", "reason", "line_text"
    ) == [
        (1, 3, "cell_count", csv_lines[1]),
        (1, 4, "bad_time", csv_lines[2]),
        (2, 2, "cell_count", "cut"),
    ]
    assert split_count.value == len(files)


def test_document_parses_identically_with_single_multiple_or_no_namespaces(spark):
    single_ns_xml = document(make_period_xml(START, [7, 8]))
    multi_ns_xml = single_ns_xml.replace(
        "<Point>", '<Point xmlns="http://example.org/a.b">', 1
    )
    bodies = [
        (single_ns_xml,),
        (multi_ns_xml,),
        (single_ns_xml.replace(' xmlns="urn:example"', ""),),
    ]
    periods = [("2021-03-05T00:00Z", "PT60M", ["1", "2"], ["7", "8"])]
    parsed_rows = parse_bodies(create_df(spark, "body string", bodies)).collect()
    assert [row.document for row in parsed_rows] == [
        ("Publication_MarketDocument", "", periods)
    ] * 3
