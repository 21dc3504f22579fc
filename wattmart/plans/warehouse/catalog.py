"""Data catalog of all models and columns, generated from the warehouse's schema metadata."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from wattmart.operators.expectations import Expectations
from wattmart.plans.warehouse import build
from wattmart.plans.warehouse.data_tests import EXPECTATIONS
from wattmart.plans.warehouse.descriptions import COLUMN_KEY, MODEL_KEY
from wattmart.plans.warehouse.fact import fact_table
from wattmart.plans.warehouse.marts import mart_table
from wattmart.storage.parquet import create_literal_df
from wattmart.storage.workspace import resolve_output_dir

_COLUMNS_SCHEMA = """
    model string, column_name string, data_type string, built_from string, tests array<string>,
    model_description string, column_description string
"""


def _read_built_schemas(
    spark: SparkSession, warehouse_dir: str
) -> dict[str, StructType]:
    schemas = {build.SOURCE: fact_table(spark, warehouse_dir).stored_schema()}
    for model in build.MODELS:
        if model.stored_as == "table":
            schemas[model.name] = mart_table(
                spark, warehouse_dir, model.name
            ).stored_schema()
        else:
            schemas[model.name] = spark.table(model.view).schema
    return schemas


def warehouse_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse: bool = False,
) -> DataFrame:
    """Build the warehouse and list every column with its type, source, tests and description.

    If ``warehouse`` is true, the input is an existing warehouse and is not rebuilt.
    """
    if warehouse:
        warehouse_dir = build.resolve_published_dir(spark, input_dir)
        model_dfs = build.open_warehouse(spark, warehouse_dir)
    else:
        warehouse_dir = resolve_output_dir(spark, output_dir)
        model_dfs = build.build_from_history(spark, input_dir, warehouse_dir)
    parents = {model.name: model.reads for model in build.MODELS}
    column_records = [
        {
            "model": name,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "built_from": parents.get(name),
            "tests": EXPECTATIONS.get(name, Expectations()).tests_of(field.name),
            "model_description": field.metadata[MODEL_KEY],
            "column_description": field.metadata[COLUMN_KEY],
        }
        for name, schema in _read_built_schemas(spark, warehouse_dir).items()
        for field in schema
    ]
    row_count_dfs = (
        df.agg(lit(name).alias("model"), count("*").alias("row_count"))
        for name, df in model_dfs.items()
    )
    columns_df = create_literal_df(spark, column_records, _COLUMNS_SCHEMA)
    catalog_df = columns_df.join(reduce(DataFrame.union, row_count_dfs), "model")
    return catalog_df.select(
        *columns_df.columns[:5], "row_count", *columns_df.columns[5:]
    )


JOBS = (warehouse_catalog,)
