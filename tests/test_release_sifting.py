"""Test that an audited release runs row-level checks only on suspect hours. All data is synthetic."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from tests.deliveries import MORNING
from tests.support import (
    HOUR,
    assert_same_rows,
    get_physical_plan,
    run_sql_to_arrow,
    collect_sorted_tuples,
    write_inputs,
)
from wattmart.operators.sieve import BloomFilter
from wattmart.plans.warehouse import release
from wattmart.storage.parquet import Table


@pytest.mark.parametrize(("words", "most_caught"), [(1, 2000), (1000, 210)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, words, most_caught
):
    df = spark.range(2000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.filter("key IS NULL OR key % 10 = 0")
    matched_df, unmatched_df = BloomFilter(keys_df, words).split(df, ["key"])
    assert set(collect_sorted_tuples(keys_df)) <= set(collect_sorted_tuples(matched_df))
    assert matched_df.count() <= most_caught
    assert collect_sorted_tuples(
        matched_df.union(unmatched_df)
    ) == collect_sorted_tuples(df)


def test_release_deduplicates_only_suspect_hours_and_does_not_shuffle_hourly_mart(
    spark, tmp_path
):
    def make_rows(time_column: str, hours, **values) -> list[dict]:
        common_fields = {"zone_id": 1, "loaded_at": MORNING, **values}
        return [{time_column: MORNING + hour * HOUR, **common_fields} for hour in hours]

    def make_flows(neighbor: int, hours) -> list[dict]:
        amounts = {"total_exports_mwh": 3.0, "total_imports_mwh": 1.0}
        return make_rows("hour_utc", hours, neighbor_id=neighbor, **amounts)

    many_neighbor_flows = [
        flow for neighbor in range(10, 80) for flow in make_flows(neighbor, [3])
    ]
    tables = {
        "generation_hours": make_rows(
            "interval_start_utc", [*range(200), 0], biomass_mwh=5.0
        ),
        "price_hours": make_rows(
            "interval_start_utc", [*range(199), 1], price_eur_mwh=40.0
        ),
        "flow_hours": [
            *make_flows(2, [*range(201), 2]),
            *make_flows(3, range(200)),
            *many_neighbor_flows,
        ],
    }
    input_dir = write_inputs(tmp_path / "in", tables)
    with (
        patch.object(release, "newest", wraps=release.newest) as dedup_spy,
        patch.object(
            Table, "_write", autospec=True, side_effect=Table._write
        ) as write_spy,
    ):
        audit_df = release.warehouse_audited_release(spark, input_dir, str(tmp_path))
    assert_same_rows(audit_df, run_sql_to_arrow("warehouse_audited_release", input_dir))
    assert sorted(call.args[0].count() for call in dedup_spy.call_args_list) == [
        5,
        6,
        82,
    ]
    written_dfs = {
        call.args[0].path.split("/")[-1]: call.args[1]
        for call in write_spy.call_args_list
    }
    assert "Exchange" not in get_physical_plan(written_dfs["hourly_mart"])
