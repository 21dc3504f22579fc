"""Declarative column-level data quality tests and null counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from wattmart.functions import alias_expressions, strings_sql


def count_nulls(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``null_count`` and ``row_count`` per key and ``column_name`` in a single scan."""
    value_cols = [name for name in df.columns if name not in keys]
    null_count_exprs = {name: f"count_if({name} IS NULL)" for name in value_cols}
    return (
        df.groupBy(*keys)
        .agg(*alias_expressions(row_count="count(*)", **null_count_exprs))
        .unpivot([*keys, "row_count"], value_cols, "column_name", "null_count")
        .select(*keys, "column_name", "null_count", "row_count")
    )


def build_null_report(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``count_nulls`` rows for columns that contain nulls."""
    return count_nulls(df, keys).filter("null_count > 0")


@dataclass(frozen=True)
class Expectations:
    """Data quality constraints on a table's columns.

    ``not_null`` counts one failure per null row. ``unique`` counts one per non-null value that is
    duplicated within a ``unique_within`` group. ``accepted_values`` counts one per distinct
    non-null value that is not in its list.
    """

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence[str]] = field(default_factory=dict)
    unique_within: Sequence[str] = ("zone_id",)

    def tests_of(self, name: str) -> list[str]:
        """Return the names of a column's tests in alphabetical order."""
        return [
            t
            for t in ("accepted_values", "not_null", "unique")
            if name in getattr(self, t)
        ]

    def check(self, df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Return one row per test with its ``column_name``, ``test``, ``failures`` and ``passed``.

        ``group_cols`` breaks the failures down by a subset of the ``unique_within`` columns. Groups
        that pass a test may then have no row for it. All tests except ``unique`` share one scan.
        """

        def count_failures(
            input_df: DataFrame, failure_exprs: Mapping[tuple[str, str], str]
        ) -> DataFrame:
            structs_sql = ", ".join(
                f"struct('{name}' AS column_name, '{test}' AS test, {count_sql} AS failures)"
                for (name, test), count_sql in failure_exprs.items()
            )
            aggregated = input_df.groupBy(*group_cols).agg(
                *alias_expressions(outcomes=f"array({structs_sql})")
            )
            return aggregated.selectExpr(*group_cols, "inline_outer(outcomes)")

        row_tests = {
            (name, "not_null"): f"count_if({name} IS NULL)" for name in self.not_null
        }
        for name, accepted in self.accepted_values.items():
            invalid_value = f"if({name} IN ({strings_sql(*accepted)}), NULL, {name})"
            row_tests[name, "accepted_values"] = f"count(DISTINCT {invalid_value})"
        results = [count_failures(df, row_tests)] if row_tests else []
        for name in self.unique:
            counts = (
                df.filter(isnotnull(name)).groupBy(*self.unique_within, name).count()
            )
            results.append(
                count_failures(counts, {(name, "unique"): "count_if(count > 1)"})
            )
        return reduce(DataFrame.unionByName, results).selectExpr(
            "*", "failures = 0 AS passed"
        )
