"""Cross-border flow analyses: price spreads, trade value and duration curves.

All three expect deduplicated inputs: current flows and prices, with one row per key and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    month,
    sequence,
    signum,
    when,
    year,
)

from wattmart.functions.exact import exact_sum
from wattmart.operators.hourly_series import forward_fill
from wattmart.operators.ranks import compute_descending_rank_ranges
from wattmart.plans.flows.rollups import net_flow
from wattmart.plans.borders.neighbors import filter_reporting_neighbors
from wattmart.plans.history.flows import current_flows, read_current_flows
from wattmart.plans.history.prices import current_prices, read_current_prices
from wattmart.sources.schemas import BORDER, FLOW_AMOUNTS, ZONE_HOUR
from wattmart.sources.tables import read_tables


def _year_and_month() -> list[Column]:
    return [year("hour_utc").alias("year"), month("hour_utc").alias("month")]


def _select_prices_for_join(
    prices: DataFrame, zone_col: str, price_col: str
) -> DataFrame:
    return prices.select(*ZONE_HOUR, "price_eur_mwh").toDF(
        zone_col, "hour_utc", price_col
    )


def compute_price_spreads(flows: DataFrame, prices: DataFrame) -> DataFrame:
    """Aggregate price spreads, counter-flows and congestion income per border and month.

    The spread is the neighbour's price minus the zone's. The join keys include the hour, which
    distributes a hub zone's rows across tasks and avoids skew.
    """
    net = net_flow()
    spread = col("neighbor_price") - col("zone_price")
    return (
        flows.filter(net.isNotNull())
        .join(
            _select_prices_for_join(prices, "neighbor_id", "neighbor_price"),
            ["hour_utc", "neighbor_id"],
        )
        .join(
            _select_prices_for_join(prices, "zone_id", "zone_price"),
            ["hour_utc", "zone_id"],
        )
        .groupBy(*BORDER, *_year_and_month())
        .agg(
            count("*").alias("hour_count"),
            count_if(spread == 0).alias("equal_price_hours"),
            count_if(signum(net) * spread < 0).alias("counter_flow_hours"),
            avg(spread).alias("avg_spread_eur_mwh"),
            avg(F.abs(spread)).alias("avg_abs_spread_eur_mwh"),
            (F.sum(net * spread) / 1000).alias("congestion_income_keur"),
        )
    )


def value_at_partner_price(
    flows: DataFrame, prices: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Compute monthly trade value per neighbour, using its latest price as of each hour.

    Flows are pre-aggregated by neighbour and hour so that hub zones don't skew the join with
    prices.
    """
    join_keys = ["hour_utc", "neighbor_id"]
    hourly_trade = flows.groupBy(join_keys).agg(
        count("*").alias("rows"),
        *(exact_sum(name).alias(name) for name in FLOW_AMOUNTS),
    )
    filled_prices = forward_fill(
        _select_prices_for_join(prices, "neighbor_id", "price"),
        ["neighbor_id"],
        "hour_utc",
        max_age_hours,
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    def sum_value_keur(amount_col: str) -> Column:
        return F.sum(col(amount_col) * col("price")) / 1000

    price_age = col("age_hours")
    return (
        hourly_trade.join(filled_prices, join_keys, "left")
        .groupBy("neighbor_id", *_year_and_month())
        .agg(
            count_rows_where(price_age == 0).alias("same_hour_rows"),
            count_rows_where(price_age > 0).alias("carried_rows"),
            count_rows_where(price_age.isNull()).alias("unpriced_rows"),
            sum_value_keur("total_exports_mwh").alias("export_value_keur"),
            sum_value_keur("total_imports_mwh").alias("import_value_keur"),
        )
    )


def compute_duration_curves(flows: DataFrame) -> DataFrame:
    """Compute the net flow reached or exceeded in 0, 1, ... 100% of each neighbour's rows."""
    net_flows = flows.select("neighbor_id", net_flow().alias("net_flow_mwh")).dropna()
    # Percentage p maps to rank ceil(p * row_count / 100); these bound p for a value's rank range.
    pct_bounds = {
        "lowest": expr(
            "if(first_place = 1, 0, (first_place - 1) * 100 DIV row_count + 1)"
        ),
        "highest": expr("last_place * 100 DIV row_count"),
    }
    return (
        compute_descending_rank_ranges(net_flows, ["neighbor_id"], "net_flow_mwh")
        .withColumns({name: bound.cast("int") for name, bound in pct_bounds.items()})
        .filter("lowest <= highest")
        .withColumn("duration_pct", explode(sequence("lowest", "highest")))
        .select("neighbor_id", "duration_pct", "row_count", "net_flow_mwh")
    )


def border_price_spreads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report price convergence, counter-flows and congestion income for each border."""
    flows, prices = read_tables(spark, input_dir, "flow_hours", "price_hours")
    return compute_price_spreads(
        current_flows(filter_reporting_neighbors(flows, prices)), current_prices(prices)
    )


def trade_value_at_partner_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Value all trade with each neighbour at its latest price, forward-filling short gaps."""
    flows = read_current_flows(spark, input_dir)
    prices = read_current_prices(spark, input_dir)
    return value_at_partner_price(flows, prices)


def neighbor_flow_duration_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the exact duration curve of the hourly net flow towards each neighbour."""
    return compute_duration_curves(read_current_flows(spark, input_dir))


JOBS = (
    border_price_spreads,
    trade_value_at_partner_price,
    neighbor_flow_duration_curve,
)
