"""Build all warehouse models from the stored fact table.

Marts are Parquet tables. Every model and the source fact table are also registered as temporary
views named ``<layer>_<model>``, so analysts can query the warehouse in SQL without a
metastore.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wattmart.functions.labels import negative_price_hours
from wattmart.plans.warehouse import marts
from wattmart.plans.warehouse.descriptions import annotate_schema
from wattmart.plans.warehouse.fact import fact_table, market_fact_build
from wattmart.session import run_concurrently
from wattmart.storage.editions import SnapshotStore
from wattmart.storage.files import join_path
from wattmart.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)

SOURCE = "market_fact"


@dataclass(frozen=True)
class Model:
    """A warehouse model's layer, materialization, upstream model (``reads``) and transformation.

    ``prearranged`` means the model has the fact table's rows and preserves their clustering.
    """

    name: str
    layer: str
    stored_as: str
    reads: str
    derive: Callable[[DataFrame], DataFrame] = lambda df: df
    prearranged: bool = False

    @property
    def view(self) -> str:
        """The name of the model's temporary view."""
        return f"{self.layer}_{self.name}"


# In dependency order.
MODELS = (
    Model("staged_fact", "staging", "view", SOURCE, marts.stage),
    Model("enriched_fact", "intermediate", "view", "staged_fact", marts.enrich),
    Model("hourly_mart", "marts", "table", "enriched_fact", prearranged=True),
    Model("daily_mart", "marts", "table", "hourly_mart", marts.summarise_days),
    Model(
        "merit_order_mart", "marts", "table", "hourly_mart", marts.summarise_merit_order
    ),
)


class BuildFailed(RuntimeError):
    """Build error listing the ``failed`` models and their ``skipped`` downstream models."""

    def __init__(self, failed: Mapping[str, Exception], skipped: Sequence[str]) -> None:
        super().__init__(
            f"failed: {', '.join(failed)}; skipped: {', '.join(skipped) or 'none'}"
        )
        self.failed, self.skipped = failed, skipped


def _register_source(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    fact_df = fact_table(spark, warehouse_dir).read()
    fact_df.createOrReplaceTempView(f"source_{SOURCE}")
    return {SOURCE: fact_df}


def _materialize_model(
    model: Model, parent_df: DataFrame, warehouse_dir: str
) -> DataFrame:
    if model.stored_as == "table":
        df = marts.mart_table(parent_df.sparkSession, warehouse_dir, model.name).read()
    else:
        df = model.derive(parent_df)
        df = df.to(annotate_schema(model.name, df.schema))
    df.createOrReplaceTempView(model.view)
    return df


def releases(spark: SparkSession, warehouse_dir: str) -> SnapshotStore:
    """Return the snapshot store of audited builds. Each snapshot is a complete warehouse."""
    return SnapshotStore(
        spark, join_path(warehouse_dir, "releases"), marker="_RELEASED"
    )


def resolve_published_dir(spark: SparkSession, warehouse_dir: str) -> str:
    """Return the latest release's directory, or ``warehouse_dir`` if there is no release."""
    snapshots = releases(spark, warehouse_dir)
    return (
        snapshots.folder(version) if (version := snapshots.current()) else warehouse_dir
    )


def open_warehouse(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """Register an existing warehouse's models as views and return them by name, without writing."""
    warehouse_dir = resolve_published_dir(spark, warehouse_dir)
    model_dfs = _register_source(spark, warehouse_dir)
    for model in MODELS:
        model_dfs[model.name] = _materialize_model(
            model, model_dfs[model.reads], warehouse_dir
        )
    return model_dfs


def build_warehouse(
    spark: SparkSession, warehouse_dir: str, models: Sequence[Model] = MODELS
) -> dict[str, DataFrame]:
    """Build the models from the stored fact table and return them by name.

    Models with the same parent are built concurrently. A failure skips only its downstream
    models; ``BuildFailed`` is raised at the end.
    """
    model_dfs = _register_source(spark, warehouse_dir)
    failed: dict[str, Exception] = {}
    skipped: list[str] = []

    def build_model(model: Model, parent_df: DataFrame) -> None:
        try:
            if model.stored_as == "table":
                table = marts.mart_table(
                    spark, warehouse_dir, model.name, model.prearranged
                )
                table.overwrite(model.derive(parent_df))
            model_dfs[model.name] = _materialize_model(model, parent_df, warehouse_dir)
            log.info("Built %s as a %s in %s", model.name, model.stored_as, model.layer)
        except Exception as error:
            log.exception("Building %s failed", model.name)
            failed[model.name] = error

    for parent, siblings in groupby(models, key=lambda model: model.reads):
        if parent in model_dfs:
            run_concurrently(
                spark,
                *(partial(build_model, model, model_dfs[parent]) for model in siblings),
            )
        else:
            names = [model.name for model in siblings]
            log.warning("Skipped %s, because %s wasn't built", ", ".join(names), parent)
            skipped.extend(names)
    if failed:
        raise BuildFailed(failed, skipped) from next(iter(failed.values()))
    return model_dfs


def describe_models(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, hours and negative-price hours by model and zone.

    The hour and negative-price hour counts match across all models.
    """

    def summarise_model(model: Model) -> DataFrame:
        df = model_dfs[model.name]
        if "hour_count" in df.columns:
            hour_count = F.sum("hour_count")
            negative_hours = F.sum("negative_price_hours")
        else:
            hour_count = count("*")
            negative_hours = negative_price_hours()
        return df.groupBy(lit(model.name).alias("model"), "zone_id").agg(
            lit(model.layer).alias("layer"),
            lit(model.stored_as).alias("stored_as"),
            count("*").alias("row_count"),
            hour_count.alias("hour_count"),
            negative_hours.alias("negative_price_hours"),
        )

    return reduce(DataFrame.unionByName, map(summarise_model, MODELS))


def build_from_history(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> dict[str, DataFrame]:
    """Write the fact table from the history tables, then build its downstream models."""
    warehouse_dir = resolve_output_dir(spark, output_dir)
    market_fact_build(spark, input_dir, warehouse_dir)
    return build_warehouse(spark, warehouse_dir)


def warehouse_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: bool = False,
) -> DataFrame:
    """Build the fact table and all five warehouse models, and report counts from the built models.

    If ``warehouse`` is true, the input is an existing warehouse and its fact table is reused.
    """
    if warehouse:
        return describe_models(build_warehouse(spark, input_dir))
    return describe_models(build_from_history(spark, input_dir, output_dir))


JOBS = (warehouse_build,)
