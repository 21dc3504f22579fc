"""Tests for cleaning and auditing CSV exports. Files are synthetic, and most are deliberately malformed."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.deliveries import (
    HOME_PRICE_HEADER,
    make_export_file_row,
    export_line,
    make_export_csv,
)
from tests.support import HOUR, at, list_data_files, collect_sorted_tuples, write_inputs
from wattmart.plans.exports import audits, cleaning, local_time

NOON = at("2021-03-05 12:00")


def write_price_inputs(tmp_path, *csv_texts: str | None, **overrides) -> str:
    files = [
        make_export_file_row(file_id, text, **overrides)
        for file_id, text in enumerate(csv_texts, 1)
    ]
    return write_inputs(tmp_path / "in", {"price_files": files})


def test_each_generation_file_in_folder_is_parsed_with_its_own_header(spark, tmp_path):
    energy_sources = ("Lignite", "BIOMASS", "Tidal", "Biomass", "Pumped storage")
    csv_by_zone = {
        7: make_export_csv(
            [f"{name} [MWh]" for name in energy_sources],
            [export_line(NOON, 399, 401, "1,000.5", 9, 50), "cut;short"],
        ),
        8: "\N{BYTE ORDER MARK}"
        + make_export_csv(["Nuclear [MWh]"], [export_line(NOON, "-")]),
    }
    for zone, text in csv_by_zone.items():
        partition_dir = tmp_path / "in" / f"zone_id={zone}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "day.csv").write_text(text, encoding="utf-8", newline="\r\n")

    output_dir = tmp_path / "out"
    cleaning.generation_export_clean(
        spark, f"{tmp_path}/in", str(output_dir), csv_folder=True
    )
    cleaned_df = spark.read.parquet(f"{output_dir}/clean/generation")
    columns = (
        "zone_id",
        "total_generation_mwh",
        "renewable_share_pct",
        "further_columns",
    )
    assert collect_sorted_tuples(cleaned_df, *columns) == [
        (7, 800.0, 50.12, {"tidal_mwh": 1000.5}),
        (8, None, None, {}),
    ]
    parquet_schema = pq.read_schema(list_data_files(output_dir / "clean").pop())
    assert parquet_schema.field("interval_start_utc").type == pa.timestamp("us")

    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/generation_lines")
    assert collect_sorted_tuples(quarantine_df, "zone_id", "line_no", "reason") == [
        (7, 3, "cell_count")
    ]
    report_df = spark.read.parquet(f"{output_dir}/reports/generation_nulls")
    null_counts = dict(collect_sorted_tuples(report_df, "column_name", "null_count"))
    assert (null_counts["lignite_mwh"], null_counts["nuclear_mwh"]) == (1, 2)


def test_only_all_dash_columns_are_dropped_and_reported(spark, tmp_path):
    headers = [HOME_PRICE_HEADER, "Closed", "Blank"]
    lines = [
        export_line(NOON, -999, "-", "-"),
        export_line(NOON, 5, "-", ""),
        "no;time;1;2;3",
    ]
    csv_texts = make_export_csv(headers, lines), make_export_csv(headers, []), None
    prices_df = cleaning.price_export_clean(
        spark, write_price_inputs(tmp_path, *csv_texts), str(tmp_path)
    )
    assert collect_sorted_tuples(
        prices_df, "column_name", "line_no", "price_eur_mwh"
    ) == [
        ("blank", 2, None),
        ("blank", 3, None),
        ("home_zone_eur_mwh", 2, -999.0),
        ("home_zone_eur_mwh", 3, 5.0),
    ]

    def read_output(name: str) -> list[tuple]:
        return collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/{name}"))

    assert read_output("reports/dropped_columns") == [(1, 1, "1.csv", "closed")]
    assert read_output("reports/price_nulls") == [("blank", 2, 2)]
    assert read_output("quarantine/price_lines") == [
        ("price", 1, 4, 1, "bad_time", lines[2])
    ]


def test_rejected_lines_preserve_line_number_and_text(spark, tmp_path):
    valid_line = export_line(NOON)
    csv_texts = (
        f"Start date;End date\r\n\r\n{valid_line}\r\n \n;\n{valid_line}\r",
        f"Start date;Until\n{valid_line}",
    )
    rejected_df = audits.export_rejected_lines(
        spark, write_price_inputs(tmp_path, *csv_texts)
    )
    assert collect_sorted_tuples(
        rejected_df, "file_id", "line_no", "reason", "line_text"
    ) == [
        (1, 4, "cell_count", " "),
        (1, 5, "bad_time", ";"),
        (1, 6, "bad_time", f"{valid_line}\r"),
        (2, 2, "bad_time", valid_line),
    ]


def test_header_check_classifies_each_column(spark, tmp_path):
    csv_texts = ("\N{BYTE ORDER MARK}Start date;START DATE;;End date\r\nx", "")
    findings_df = audits.export_header_check(
        spark, write_price_inputs(tmp_path, *csv_texts)
    )
    assert collect_sorted_tuples(findings_df.drop("feed")) == [
        (1, 0, "home_zone_eur_mwh", None, "missing"),
        (1, 1, "start_date", "Start date", "expected"),
        (1, 2, "start_date", "START DATE", "repeated"),
        (1, 3, "", "", "extra"),
        (1, 4, "end_date", "End date", "expected"),
        (2, 0, "end_date", None, "missing"),
        (2, 0, "home_zone_eur_mwh", None, "missing"),
        (2, 0, "start_date", None, "missing"),
    ]


def test_ambiguous_dst_hour_is_resolved_by_order_of_accepted_lines(spark, tmp_path):
    ambiguous = at("2021-10-31 02:00")
    nonexistent = at("2021-03-28 02:00")
    lines = [
        export_line(ambiguous, "too long"),
        *map(export_line, (ambiguous, nonexistent, ambiguous, NOON)),
    ]
    input_dir = write_price_inputs(
        tmp_path, make_export_csv([], lines), time_zone="Europe/Berlin"
    )
    converted_df = local_time.export_local_time_to_utc(spark, input_dir)
    assert collect_sorted_tuples(
        converted_df, "line_no", "interval_start_utc", "status"
    ) == [
        (3, ambiguous - 2 * HOUR, "ambiguous"),
        (4, None, "nonexistent"),
        (5, ambiguous - HOUR, "ambiguous"),
        (6, NOON - HOUR, "plain"),
    ]


def test_renewable_shares_round_exactly_for_high_precision_values(spark, tmp_path):
    ties = [Decimal(number) / 10_000 for number in range(-99, 1200, 2)]
    amounts = [*ties, Decimal("0.015300000000001"), Decimal("0.015499999999999")]
    lines = [export_line(NOON, amount, 2 - amount, "-") for amount in amounts]
    csv_text = make_export_csv(
        ["Biomass [MWh]", "Lignite [MWh]", "Geothermal [MWh]"], lines
    )
    input_dir = write_inputs(
        tmp_path / "in", {"generation_files": [make_export_file_row(1, csv_text)]}
    )
    cleaned_df = cleaning.generation_export_clean(spark, input_dir, str(tmp_path))
    shares = dict(
        collect_sorted_tuples(cleaned_df, "biomass_mwh", "renewable_share_pct")
    )
    assert shares[0.0153] == 0.76
    assert shares == {float(amount): float(round(50 * amount, 2)) for amount in amounts}
    null_counts = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/reports/generation_nulls")
    )
    assert ("geothermal_mwh", len(lines), len(lines)) in null_counts
