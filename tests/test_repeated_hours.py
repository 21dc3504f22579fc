"""Test that duplicate detection avoids comparing measures for unique hours. All data is synthetic."""

from __future__ import annotations

from pyspark.sql.functions import lit

from tests.support import collect_sorted_tuples
from wattmart.plans.quality.completeness import find_duplicate_hours
from wattmart.sources.schemas import GENERATION_MEASURES


def test_unique_hours_are_not_grouped_by_measures(spark, monkeypatch):
    generation_df = spark.range(5000).selectExpr(
        "greatest(id, 2) AS zone_id",
        "TIMESTAMP_NTZ '2021-03-05' AS interval_start_utc",
        *(f"double(id % 2) AS {name}" for name in GENERATION_MEASURES),
    )
    prices_df = generation_df.select(
        "zone_id", "interval_start_utc", lit(9.0).alias("price_eur_mwh")
    )
    original_group_by = type(generation_df).groupBy
    compared_dfs = []

    def group_by_spy(df, *keys):
        if {"biomass_mwh", "price_eur_mwh"} & set(map(str, keys)):
            compared_dfs.append(df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(generation_df), "groupBy", group_by_spy)
    assert collect_sorted_tuples(
        find_duplicate_hours(generation_df, prices_df).drop("interval_start_utc")
    ) == [(2, 3, 2, 3, 1, 9)]
    assert [df.count() for df in compared_dfs] == [3, 3]
