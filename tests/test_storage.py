"""Tests for Parquet tables, CSV reads and the shared checkpoint directory, including crash recovery."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit, udf
from pyspark.sql import DataFrame

from tests.support import list_data_files, create_df, stopped_at, collect_sorted_tuples
from wattmart.session import settings, run_concurrently
from wattmart.storage.csv import read_csv
from wattmart.storage.parquet import SchemaMismatchError, Table
from wattmart.storage.workspace import (
    checkpoint_df,
    resolve_output_dir,
    get_checkpoint_dir,
)

SCHEMA = "value int, month int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(spark, f"{tmp_path}/table", SCHEMA, partition_by=["month"])
    seeded_table.overwrite(create_df(spark, SCHEMA, [(10, 1), (20, 2), (30, 3)]))
    return seeded_table


def increment_partition_values(table: Table, month: int) -> DataFrame:
    return table.read_partitions([(str(month),)]).selectExpr(
        "value + 1 AS value", "month"
    )


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(create_df(spark, SCHEMA, [(5, 2)]))
    assert collect_sorted_tuples(table.read()) == [(5, 2)]


def test_replace_partitions_preserves_files_in_other_partitions(spark, table):
    files_before = list_data_files(f"{table.path}/month=1")
    table.replace_partitions(
        create_df(spark, SCHEMA, [(21, 2), (40, 4)]), covering=[("2",), ("3",)]
    )
    assert collect_sorted_tuples(table.read()) == [(10, 1), (21, 2), (40, 4)]
    assert list_data_files(f"{table.path}/month=1") == files_before


def test_read_raises_after_failed_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.overwrite(spark.range(4))
    with pytest.raises(Exception, match="broken"):
        table.overwrite(
            spark.range(4).selectExpr("if(id = 3, raise_error('broken'), id) AS id")
        )
    with pytest.raises(FileNotFoundError):
        table.read()


def test_rewrite_can_read_the_partitions_it_replaces(table):
    table.rewrite_partitions(
        increment_partition_values(table, 2), covering=[("2",), ("3",)]
    )
    assert collect_sorted_tuples(table.read()) == [(10, 1), (21, 2)]
    assert not list_data_files(f"{table.path}.staged")


def test_rewrite_interrupted_after_delete_is_recovered_exactly_once(spark, table):
    with stopped_at(Table, "_swap_in"):
        table.rewrite_partitions(increment_partition_values(table, 2))
    table.replace_partitions(table.no_rows(), covering=[("2",)])

    table.recover()
    assert collect_sorted_tuples(table.read()) == [(10, 1), (21, 2), (30, 3)]
    table.rewrite_partitions(increment_partition_values(table, 2))
    table.recover()
    assert collect_sorted_tuples(table.read()) == [(10, 1), (22, 2), (30, 3)]


def test_ordered_table_splits_hot_key_duplicates_across_files(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), SCHEMA, ["month"], sort_by=["value"], ordered=True
    )
    # Derive the value from id, because Spark would skip the shuffle for literals.
    duplicates_df = spark.range(1, 400_001, 1, 4).selectExpr(
        "int(id > 0) AS value", "1 AS month"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB"}):
        table.overwrite(duplicates_df)
    assert len(list_data_files(tmp_path)) > 1
    assert table.read().count() == 400_000


def test_ordered_table_evaluates_input_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value, "int")
    df = spark.range(0, 2000, 1, 4).select(
        counting_udf("id").alias("value"), lit(1).alias("month")
    )
    Table(
        spark, str(tmp_path), SCHEMA, ["month"], sort_by=["value"], ordered=True
    ).overwrite(df)
    assert call_count.value == 2000


def test_schema_check_reports_each_mismatch(spark, table):
    table.check_schema()
    error_pattern = (
        "value: expected double, found int; day: .* found none; month: expected no such"
    )
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        Table(spark, table.path, "value double, day date").check_schema()


def test_missing_csv_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, f"{tmp_path}/absent", SCHEMA)


@pytest.mark.parametrize(
    "text", ["value,month\n1,x\n", "value,month\n1\n", "month,value\n1,2\n"]
)
def test_malformed_csv_raises_instead_of_returning_nulls(spark, tmp_path, text):
    (tmp_path / "flows.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_checkpoints_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_data_files(checkpoint_dir)
    df = checkpoint_df(spark.range(3))
    assert list_data_files(checkpoint_dir) - files_before and df.count() == 3
    assert Path(resolve_output_dir(spark, None)).parent == Path(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_settings_are_restored_after_a_failure(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.files.maxRecordsPerFile": 7,
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(ZeroDivisionError), settings(spark, overrides):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
    assert [spark.conf.get(key, None) for key in overrides] == original_values
