"""Tests for the corpus command-line interface."""

from __future__ import annotations

from wattmart.cli import main
from wattmart.llm.__main__ import JOBS
from wattmart.llm.tables import read_documents


def test_job_prints_and_saves_result(spark, sample_dir, tmp_path, capsys):
    assert main(["document_licences", sample_dir, "--save", str(tmp_path)], JOBS) == 0
    assert "family" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == read_documents(spark, sample_dir).count()
    )
