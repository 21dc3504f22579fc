"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql_to_arrow
from wattmart.cli import build_parser, discover_jobs, main


def test_job_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    assert (
        main(
            ["flow_map_border_status", odd_dir, "--save", str(tmp_path), "--show", "50"]
        )
        == 0
    )
    assert "No data" in capsys.readouterr().out
    saved_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(saved_df, run_sql_to_arrow("flow_map_border_status", odd_dir))


def test_parses_options_using_job_parameter_types():
    parse_args = build_parser().parse_args
    options = parse_args(
        ["flow_ingest_days", "in", "--day", "2021-03-05", "--output-dir", "out"]
    )
    assert (options.day, options.start, options.output_dir) == (
        date(2021, 3, 5),
        None,
        "out",
    )
    options = parse_args(
        ["fact_incremental_refresh", "in", "--first-cutoff", "2021-03-05T07:00+01:00"]
    )
    assert options.first_cutoff == datetime(2021, 3, 5, 6)


def test_every_job_has_help_text_and_readme_entry(capsys):
    parser = build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for job_name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "input_dir" in capsys.readouterr().out
        assert f"`{job_name}`" in readme
