"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattmart.sources.schemas import INPUT_SCHEMAS
from wattmart.sql import result_sql
from wattmart.storage.parquet import create_literal_df

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a wall-clock datetime."""
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and tuples."""
    struct = StructType.fromDDL(schema)
    return create_literal_df(
        spark, [dict(zip(struct.names, row, strict=True)) for row in rows], struct
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return create_literal_df(spark, list(rows), INPUT_SCHEMAS[name])


def write_input(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write an input table to one Parquet file, with UTC-aware timestamps where the real tables use them."""
    schema = pa.schema(
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type) and field.name != "interval_start_utc"
            else field
        )
        for field in to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write all input tables to a directory and return its path; omitted tables are empty."""
    for name in INPUT_SCHEMAS:
        write_input(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows([tuple(row) for row in df.select(*columns or "*").collect()])


def run_sql_to_arrow(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL file on the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for view in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{view}.parquet").create_view(view)
        return connection.sql(result_sql(name)).to_arrow_table()


def run_sql_to_pandas(name: str, input_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql_to_arrow`` as a pandas DataFrame."""
    return run_sql_to_arrow(name, input_dir).to_pandas()


def list_data_files(table_dir: Path | str) -> set[Path]:
    """Return the data files under a table directory."""
    return set(Path(table_dir).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each node."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return 1, round(value, 6)
        return (0, 0) if value is None else (1, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match within floating-point tolerance, ignoring row order."""
    arrow_tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_items, expected_items = (
        [(field.name, field.type.id) for field in tbl.schema] for tbl in arrow_tables
    )
    assert (
        actual_items == expected_items
    ), f"found the columns {actual_items}, expected {expected_items}"
    actual_items, expected_items = (
        _sort_rows(list(zip(*tbl.to_pydict().values()))) for tbl in arrow_tables
    )
    for left, right in zip(actual_items, expected_items):
        assert all(map(_is_close, left, right)), f"found {left}, expected {right}"
    assert len(actual_items) == len(
        expected_items
    ), f"found {len(actual_items)} rows, expected {len(expected_items)}"


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Inject a failure on call number ``call`` to ``owner.name`` and assert that the block raises it."""
    original = getattr(owner, name)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedJobFailure("stopped by the test")
        return original(*args, **kwargs)

    # Streaming queries wrap the error in their own exception type, so match on the message.
    with patch.object(owner, name, fail_on_nth_call), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "stopped by the test" in f"{exc_info.value} {exc_info.value.__cause__}"
