"""Test the time series, rank, version and expectation operators against plain Python references."""

from __future__ import annotations

from datetime import datetime
from itertools import groupby, pairwise, permutations
from random import Random

import pytest
from pyspark.sql import DataFrame

from tests.support import HOUR, create_df, collect_sorted_tuples
from wattmart.operators.expectations import Expectations, build_null_report
from wattmart.operators.hourly_series import (
    BLOCK_HOURS,
    forward_fill,
    find_gaps,
    find_consecutive_runs,
)
from wattmart.operators.ranks import compute_descending_rank_ranges
from wattmart.operators.versions import newest, upsert_groups
from wattmart.plans.prices.spikes import find_spikes
from wattmart.session import settings

_RANDOM = Random(0)
_BLOCK_BOUNDARY_HOURS = [
    block * BLOCK_HOURS + offset
    for block in (-1, 0, 1, 220)
    for offset in range(-70, 70)
]

# Epoch hours by series key: sampled around block boundaries (1, 2), a run spanning blocks (3) and a single hour (4).
SERIES = {
    1: [hour for hour in _BLOCK_BOUNDARY_HOURS if _RANDOM.random() < 0.8],
    2: [hour for hour in _BLOCK_BOUNDARY_HOURS if _RANDOM.random() < 0.1],
    3: [*range(BLOCK_HOURS - 3, 3 * BLOCK_HOURS), 3 * BLOCK_HOURS + 1, 4 * BLOCK_HOURS],
    4: [63],
}


def time(epoch_hour: int) -> datetime:
    return datetime(1970, 1, 1) + epoch_hour * HOUR


@pytest.fixture(scope="module")
def series(spark) -> DataFrame:
    rows = [(key, time(hour), hour) for key in SERIES for hour in SERIES[key]]
    return create_df(spark, "key int, at timestamp_ntz, value bigint", rows)


def test_consecutive_runs_merge_across_blocks(series):
    expected = []
    for key, hours in SERIES.items():
        for _, indexed_hours in groupby(
            enumerate(hours), lambda pair: pair[1] - pair[0]
        ):
            run = [hour for _, hour in indexed_hours]
            expected.append((key, time(run[0]), time(run[-1] + 1), len(run), sum(run)))
    assert (
        collect_sorted_tuples(
            find_consecutive_runs(series, ["key"], "at", {"value": "sum"})
        )
        == expected
    )


def test_finds_gaps_of_any_length_despite_duplicates(series):
    expected = [
        (key, time(prev_hour + 1), time(next_hour), next_hour - prev_hour - 1)
        for key, hours in SERIES.items()
        for prev_hour, next_hour in pairwise(hours)
        if next_hour - prev_hour > 1
    ]
    assert (
        collect_sorted_tuples(find_gaps(series.union(series), ["key"], "at"))
        == expected
    )


def test_forward_fill_crosses_blocks_up_to_limit(series):
    filled = {
        (key, time(hour + age)): (hour, age)
        for key, hours in SERIES.items()
        for hour in hours
        for age in range(6)
    }
    expected = sorted((*row_key, *values) for row_key, values in filled.items())
    assert collect_sorted_tuples(forward_fill(series, ["key"], "at", 5)) == expected


def test_spike_baseline_spans_blocks_and_threshold_is_exact(spark):
    # Each baseline has a mean of 10.1 and a sample standard deviation of 0.1.
    baseline = [10.0, 10.2] * 12 + [10.1]
    prices_by_zone = {
        1: [*baseline, 10.4],
        2: [*baseline, 10.41],
        3: [*baseline, 9.79],
        4: [*baseline[2:], 99.0],
        5: [10.1] * 25 + [99.0],
    }
    rows = [
        (zone, time(hour), price)
        for zone, prices in prices_by_zone.items()
        for hour, price in enumerate(prices, 220 * BLOCK_HOURS - 20)
    ]
    schema = "zone_id bigint, interval_start_utc timestamp_ntz, price_eur_mwh double"
    spikes = collect_sorted_tuples(
        find_spikes(create_df(spark, schema, rows)),
        "zone_id",
        "baseline_hours",
        "z_score",
    )
    assert spikes == [(2, 25, pytest.approx(3.1)), (3, 25, pytest.approx(-3.1))]


def test_ranks_are_exact_when_group_spans_many_partitions(spark):
    groups = {
        1: [_RANDOM.randrange(900) for _ in range(3000)] + [5] * 1500,
        2: [7, 7],
        3: [1],
    }
    df = create_df(
        spark, "key int, value int", [(key, x) for key in groups for x in groups[key]]
    )
    expected = [
        (
            key,
            value,
            sum(x > value for x in group) + 1,
            sum(x >= value for x in group),
            len(group),
        )
        for key, group in groups.items()
        for value in sorted(set(group))
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_tuples(compute_descending_rank_ranges(df, ["key"], "value"))
            == expected
        )


def test_deduplication_keeps_entire_latest_row_and_ranks_nulls_last(spark):
    rows = [
        (1, 1, 9.0, "old"),
        (1, 2, None, "new"),
        (2, 1, None, "null"),
        (2, 1, -5.0, "value"),
    ]
    versions_df = create_df(
        spark, "key int, load int, price double, note string", rows * 2
    )
    assert collect_sorted_tuples(
        newest(versions_df, ["key"], ["load", "price"], ["note"])
    ) == [rows[1], rows[3]]


def test_upsert_groups_is_order_independent_and_idempotent(spark):
    schema = "key int, version int, value string"
    seed_rows = [(1, None, "seed"), (2, None, "seed"), (2, None, "seed")]
    older = [(1, 1, "a"), (1, 1, "b"), (3, 1, "a")]
    newer = [(1, 2, "c"), (1, 2, "c")]
    for first, second in permutations([older, newer]):
        target_rows = seed_rows
        for batch in (first, second, second):
            input_dfs = create_df(spark, schema, target_rows), create_df(
                spark, schema, batch
            )
            target_rows = collect_sorted_tuples(
                upsert_groups(*input_dfs, ["key"], ["version"])
            )
        assert target_rows == [*newer, *seed_rows[1:], (3, 1, "a")]


def test_expectations_count_null_rows_duplicate_keys_and_invalid_values(spark):
    rows = [(1, 1, "Low")] * 3 + [(2, 1, "low"), (2, None, "low"), (2, None, None)]
    df = create_df(spark, "zone_id int, hour int, band string", rows)
    expectations = Expectations(
        ["zone_id", "hour"], ["hour"], {"band": ["Low", "High"]}
    )
    assert collect_sorted_tuples(expectations.check(df)) == [
        ("band", "accepted_values", 1, False),
        ("hour", "not_null", 2, False),
        ("hour", "unique", 1, False),
        ("zone_id", "not_null", 0, True),
    ]
    assert collect_sorted_tuples(build_null_report(df)) == [
        ("band", 1, 6),
        ("hour", 2, 6),
    ]
