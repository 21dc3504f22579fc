"""Cluster days by the shape of their 24 hourly prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, lit, sqrt, zip_with

from wattmart.functions import alias_expressions
from wattmart.functions.clock import to_calendar_date
from wattmart.functions.exact import to_thousandths_sql
from wattmart.operators.k_means import fit_centroids, with_nearest_centroid
from wattmart.plans.history.prices import read_current_prices
from wattmart.storage.files import join_path
from wattmart.storage.parquet import create_literal_df, store
from wattmart.storage.workspace import checkpoint_df, resolve_output_dir

HOURS = 24

# Shapes use fixed-point integers at this scale, so days with the same shape are exactly equal.
UNITS_PER_EURO = HOURS * 1000


def compute_daily_shapes(prices: DataFrame) -> DataFrame:
    """Compute the mean price and mean-centred shape (``point``) of zone-days with all 24 prices."""
    price_sql = to_thousandths_sql("price_eur_mwh")
    hourly_prices_sql = f"sort_array(collect_list(struct(hour(interval_start_utc), {price_sql} AS price)))"
    return (
        prices.groupBy("zone_id", to_calendar_date("interval_start_utc").alias("date"))
        .agg(*alias_expressions(hours=hourly_prices_sql, total=f"sum({price_sql})"))
        .filter(f"size(hours) = {HOURS}")
        .selectExpr(
            "zone_id",
            "date",
            f"total / {UNITS_PER_EURO} AS avg_price_eur_mwh",
            f"transform(hours.price, price -> {HOURS} * price - total) AS point",
        )
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return each day's cluster and distance to its mean shape, plus a summary of the clusters.

    ``cluster_id`` is assigned in descending order of cluster size, starting at 0.
    """
    shapes = checkpoint_df(shapes)
    centroids = fit_centroids(shapes, ["zone_id", "date"], num_clusters)
    assignments = with_nearest_centroid(shapes, centroids, "prediction")

    hourly_means = (f"avg(point[{hour}]) / {UNITS_PER_EURO}" for hour in range(HOURS))
    mean_shape = f"array({', '.join(hourly_means)})"
    cluster_stats = assignments.groupBy("prediction").agg(
        *alias_expressions(day_count="count(*)", mean_shape=mean_shape)
    )
    clusters_by_size = sorted(
        cluster_stats.collect(), key=lambda row: (-row.day_count, row.prediction)
    )
    clusters = create_literal_df(
        shapes.sparkSession,
        [
            {"cluster_id": cluster_id, **row.asDict()}
            for cluster_id, row in enumerate(clusters_by_size)
        ],
        "prediction int, cluster_id int, day_count bigint, mean_shape array<double>",
    )

    diffs = zip_with(
        "point", "mean_shape", lambda units, mean: units / UNITS_PER_EURO - mean
    )
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    days = assignments.join(clusters, "prediction").select(
        "zone_id", "date", "avg_price_eur_mwh", "cluster_id", distance.alias("distance")
    )
    return days, clusters.drop("prediction")


def daily_price_shape_clusters(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the days of all zones into four typical price shapes, and save those shapes."""
    days, clusters = cluster_shapes(
        compute_daily_shapes(read_current_prices(spark, input_dir))
    )
    store(
        clusters.coalesce(1),
        join_path(resolve_output_dir(spark, output_dir), "models", "price_shapes"),
    )
    return days


JOBS = (daily_price_shape_clusters,)
