"""Tests that each job matches its independent reference SQL and handles empty input tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql_to_arrow
from wattmart.cli import discover_jobs
from wattmart.sql import sql_files

JOBS_WITH_SQL = [name for name in discover_jobs() if name in sql_files()]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield job futures for the selected tests. These small jobs are latency-bound, so they run concurrently."""

    def run_job(name: str, input_dir: str) -> pa.Table:
        return discover_jobs()[name](spark.newSession(), input_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_result_matches_reference_sql(results, request, name, tables):
    expected = run_sql_to_arrow(name, request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(results, name, tables):
    result = results[name, tables].result()
    if name == "warehouse_tests":
        assert result["passed"].to_pylist() == [True] * 21
    elif name == "warehouse_catalog":
        assert len(set(result["model"].to_pylist())) == 6
        assert set(result["row_count"].to_pylist()) == {0}
    else:
        assert result.num_rows == 0
