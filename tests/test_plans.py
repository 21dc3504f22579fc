"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan
from wattmart.operators.placement import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_across_cores,
)
from wattmart.plans.exports import audits, cleaning, lines, local_time
from wattmart.plans.flows.documents import flow_xml_points
from wattmart.plans.history.flows import read_current_flows
from wattmart.plans.reports.analyst import cheapest_hours
from wattmart.plans.reports.market import winter_price_premium
from wattmart.plans.reports.scatter import scatter_stratified_sample
from wattmart.plans.warehouse.fact import market_fact
from wattmart.session import settings
from wattmart.sources.schemas import FLOW_AMOUNTS, RENEWABLE_SOURCES
from wattmart.sources.tables import read_table
from wattmart.streaming.market_hours import completed_pairs

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": 50,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50KB",
}


def test_report_prunes_tables_and_columns_and_pushes_down_price_filter(spark, odd_dir):
    plan = get_physical_plan(winter_price_premium(spark, odd_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "zone_id:bigint,interval_start_utc:timestamp_ntz",
        "zone_id:bigint,interval_start_utc:timestamp_ntz,price_eur_mwh:double",
    ]
    assert "GreaterThan(price_eur_mwh,-500.0)" in plan


@pytest.mark.parametrize(
    ("step", "shuffles"),
    [
        (cleaning.clean_generation, 0),
        (cleaning.clean_prices, 0),
        (lines.rejected_lines, 0),
        (local_time.convert_to_utc, 0),
        (audits.audit_cells, 1),
    ],
)
def test_exports_are_split_once_and_only_counts_are_shuffled(
    spark, odd_dir, step, shuffles
):
    files_df = read_table(spark, odd_dir, "price_files").selectExpr(
        "*", "'price' AS feed"
    )
    plan = get_physical_plan(step(lines.split_exports(files_df)))
    assert plan.count("Calculated resolutions") == 1
    assert plan.count("[ap]m") == len(lines.TIME_COLUMNS)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_documents_are_parsed_and_cast_once(spark, odd_dir):
    plan = get_physical_plan(flow_xml_points(spark, odd_dir))
    assert len(re.findall(r"\(\d+\) MapInArrow", plan)) == plan.count("PT30M") == 1


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, odd_dir):
    assert "partial_max(struct(" in get_physical_plan(
        read_current_flows(spark, odd_dir)
    )


@pytest.mark.parametrize("job", [cheapest_hours, scatter_stratified_sample])
def test_rank_limits_apply_before_shuffle(spark, odd_dir, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(job(spark, odd_dir))
    )


@pytest.mark.parametrize(("hot", "split_joins"), [("generation", 1), ("prices", 2)])
def test_fact_joins_split_skewed_partitions(spark, hot, split_joins):
    def make_hourly_df(feed: str, time_column: str, *measures: str):
        zone_expr = "if(id % 3 = 0, 0, id)" if feed == hot else "id"
        return spark.range(0, 60_000, 1, 8).selectExpr(
            f"{zone_expr} AS zone_id",
            f"TIMESTAMP_NTZ '2021-03-05' + {zone_expr} % 24 * INTERVAL 1 HOUR AS {time_column}",
            *(f"sqrt(id) AS {measure}" for measure in measures),
        )

    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        fact_df = market_fact(
            make_hourly_df("generation", "interval_start_utc", *RENEWABLE_SOURCES),
            make_hourly_df("prices", "interval_start_utc", "price_eur_mwh"),
            make_hourly_df("flows", "hour_utc", *FLOW_AMOUNTS),
        )
        assert fact_df.toArrow().num_rows == 60_000
        assert (
            len(
                re.findall(
                    r"\(\d+\) SortMergeJoin\(skew=true\)", get_physical_plan(fact_df)
                )
            )
            == split_joins
        )


def test_streaming_join_splits_skewed_partitions(spark):
    log_df = spark.range(0, 120_000, 1, 8).selectExpr(
        "if(id % 6 = 0, 0, id DIV 2) AS zone_id",
        "TIMESTAMP_NTZ '2021-03-05' + zone_id % 24 * INTERVAL 1 HOUR AS interval_start_utc",
        "if(id % 2 = 0, 'generation', 'price') AS feed",
        *("sqrt(id) AS total_generation_mwh", "sqrt(id) AS price_eur_mwh"),
        *("interval_start_utc AS loaded_at", "1 - id % 2 AS batch_id"),
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        pairs_df = completed_pairs(log_df, batch_id=1)
        assert pairs_df.toArrow().num_rows == 60_000
        assert "SortMergeJoin(skew=true)" in get_physical_plan(pairs_df)


def test_broadcasts_only_when_row_count_is_within_limit(spark):
    with settings(spark, NO_BROADCAST_CONF):
        for row_count in (MAX_BROADCAST_ROWS, MAX_BROADCAST_ROWS + 1):
            joined_df = spark.range(9).join(
                broadcast_if_small(spark.range(5), row_count), "id"
            )
            assert ("Broadcast" in get_physical_plan(joined_df)) == (
                row_count == MAX_BROADCAST_ROWS
            )


def test_repartitions_only_scans_with_few_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_across_cores(spark.range(0, 99, 1, 1)).rdd.getNumPartitions()
        == cores
    )
    assert "Exchange" not in get_physical_plan(
        repartition_across_cores(spark.range(0, 99, 1, 2 * cores))
    )
