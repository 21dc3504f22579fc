"""Write-audit-publish: build the warehouse from cleaned rows and publish it only if tests pass."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from wattmart.functions import alias_expressions
from wattmart.functions.exact import exact_sum
from wattmart.functions.labels import is_valid_price
from wattmart.operators.sieve import BloomFilter
from wattmart.operators.versions import newest
from wattmart.plans.warehouse.build import build_warehouse, releases
from wattmart.plans.warehouse.data_tests import check_models
from wattmart.plans.warehouse.fact import HISTORY_TABLES, market_fact, store_fact
from wattmart.plans.warehouse.generation import with_totals
from wattmart.session import run_concurrently
from wattmart.sources.schemas import BORDER_HOUR, ZONE_HOUR
from wattmart.sources.tables import read_table
from wattmart.storage.files import join_path
from wattmart.storage.parquet import store, materialize_sparse
from wattmart.storage.workspace import resolve_output_dir

log = logging.getLogger(__name__)

RELEASED = "released"

# Each table's key (hour column last) and the hourly mart column used for its control total.
TABLE_KEYS = {
    "generation_hours": ZONE_HOUR,
    "price_hours": ZONE_HOUR,
    "flow_hours": BORDER_HOUR,
}
CONTROL_COLUMNS = {
    "generation_hours": "total_generation_mwh",
    "price_hours": "price_eur_mwh",
    "flow_hours": "net_flow_mwh",
}

# A row's position in the input, used to distinguish duplicates and trace quarantined rows.
_LINEAGE_COLUMNS = ["source_file", "source_row"]


class ReleaseValidationFailed(RuntimeError):
    """Raised when a data test fails. Readers continue to see the previous release."""


def _read_with_lineage(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    lineage_exprs = (
        "_metadata.file_path AS source_file",
        "_metadata.row_index AS source_row",
    )
    return read_table(spark, input_dir, name).selectExpr("*", *lineage_exprs)


def _hour_key(name: str) -> list[str]:
    return ["zone_id", TABLE_KEYS[name][-1]]


def _with_validity(rows: DataFrame, name: str) -> DataFrame:
    """Add an ``is_valid`` flag. For generation, also add the totals the flag is based on."""
    is_valid = lit(True)
    if name == "generation_hours":
        rows = with_totals(rows)
        is_valid = isnotnull("renewable_share_pct")
    elif name == "price_hours":
        is_valid = is_valid_price().eqNullSafe(True)
    return rows.withColumn("is_valid", is_valid)


def _find_suspect_hours(history: dict[str, DataFrame]) -> DataFrame:
    """Return the zone-hours that may contain rows to quarantine.

    All others have exactly one generation row and one price, both valid, and no duplicate
    neighbour. Each flow hashes its neighbour to one bit of a bitmask, so a bit count equal to the
    flow count proves uniqueness. Extra bitmasks remove most false positives from hash collisions.
    """
    bitmasks = {
        f"bits_{seed}": f"shiftleft(1L, hash({seed}, neighbor_id) & 63)"
        for seed in range(4)
    }

    def select_check_columns(name: str) -> DataFrame:
        df = _with_validity(history[name], name)
        if name == "flow_hours":
            columns = alias_expressions(flows="1", **bitmasks)
        else:
            # Count an invalid row twice so it fails the same check as a duplicate.
            columns = alias_expressions(**{name: "if(is_valid, 1, 2)"})
        return df.select(
            "zone_id", col(TABLE_KEYS[name][-1]).alias("hour_utc"), *columns
        )

    bit_counts = ", ".join(f"bit_count(bit_or({name}))" for name in bitmasks)
    is_clean = f"""sum(generation_hours) <=> 1 AND sum(price_hours) <=> 1
        AND count(flows) = greatest(0, {bit_counts})"""
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            map(select_check_columns, history),
        )
        .groupBy("zone_id", "hour_utc")
        .agg(*alias_expressions(is_sound=is_clean))
        .filter("NOT is_sound OR zone_id IS NULL OR hour_utc IS NULL")
        .drop("is_sound")
    )


def split_suspect_rows(
    history: dict[str, DataFrame],
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split each table into suspect rows that need row-level checks and clean rows to release.

    A row's outcome depends only on its zone-hour, and all rows of a zone-hour stay together.
    """
    spark = history["price_hours"].sparkSession
    bloom_filter = BloomFilter(_find_suspect_hours(history))
    suspect_dfs, clean_dfs = zip(
        *(bloom_filter.split(df, _hour_key(name)) for name, df in history.items())
    )
    writes = (partial(store, df, resolve_output_dir(spark, None)) for df in suspect_dfs)
    clean_tables = {
        name: _with_validity(df, name) for name, df in zip(history, clean_dfs)
    }
    return dict(zip(history, run_concurrently(spark, *writes))), clean_tables


def _get_latest_records(rows: DataFrame, name: str) -> DataFrame:
    """Return the most recently loaded row for each key, with an ``is_valid`` flag."""
    measures = [column for column, dtype in rows.dtypes if dtype == "double"]
    timestamped_df = rows.filter(isnotnull(TABLE_KEYS[name][-1]))
    latest_df = newest(
        timestamped_df, TABLE_KEYS[name], ["loaded_at", *measures, *_LINEAGE_COLUMNS]
    )
    return store(
        _with_validity(latest_df, name), resolve_output_dir(rows.sparkSession, None)
    )


def classify_latest_records(history: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each table's latest records with ``outcome``: 'invalid', 'unmatched' or 'released'."""
    spark = history["price_hours"].sparkSession
    latest_dfs = run_concurrently(
        spark, *(partial(_get_latest_records, df, name) for name, df in history.items())
    )
    latest_records = dict(zip(history, latest_dfs))
    generation_keys, price_keys = (
        latest_records[name].filter("is_valid").select(*ZONE_HOUR)
        for name in HISTORY_TABLES[:2]
    )
    matched_keys = generation_keys.join(price_keys, list(ZONE_HOUR)).withColumn(
        "is_matched", lit(True)
    )
    matched_keys = store(matched_keys, resolve_output_dir(spark, None))
    outcome = f"if(is_valid, if(is_matched, '{RELEASED}', 'unmatched'), 'invalid')"

    def classify_table(name: str) -> DataFrame:
        join_keys = _hour_key(name)
        joined_df = latest_records[name].join(
            matched_keys.toDF(*join_keys, "is_matched"), join_keys, "left"
        )
        return joined_df.withColumn("outcome", expr(outcome))

    return {name: classify_table(name) for name in history}


def _union_released_rows(clean_df: DataFrame, winners: DataFrame) -> DataFrame:
    return clean_df.union(
        winners.filter(col("outcome") == RELEASED).select(clean_df.columns)
    )


def _quarantine(
    rows: DataFrame, winners: DataFrame, name: str, folder: str
) -> DataFrame:
    """Write rejected rows to quarantine with their outcome, and return them."""
    outcome = expr(
        f"if({TABLE_KEYS[name][-1]} IS NULL, 'no_time', nvl(outcome, 'superseded'))"
    )
    classified_df = rows.join(
        winners.select(*_LINEAGE_COLUMNS, "outcome"), _LINEAGE_COLUMNS, "left"
    )
    rejected_df = classified_df.withColumn("outcome", outcome).filter(
        col("outcome") != RELEASED
    )
    return materialize_sparse(rejected_df, join_path(folder, "quarantine", name))


def _count_rows_by_outcome(
    name: str, quarantined: DataFrame, released: DataFrame
) -> DataFrame:
    """Count all rows of a table by zone and outcome."""
    return (
        quarantined.select("zone_id", "outcome")
        .union(released.select("zone_id", lit(RELEASED)))
        .groupBy(lit(name).alias("table_name"), "zone_id", "outcome")
        .agg(count("*").alias("row_count"))
    )


def _compute_control_totals(hourly: DataFrame) -> DataFrame:
    sums = (exact_sum(column).alias(name) for name, column in CONTROL_COLUMNS.items())
    totals = hourly.groupBy("zone_id", lit(RELEASED).alias("outcome")).agg(*sums)
    return totals.unpivot(["zone_id", "outcome"], None, "table_name", "control_total")


def warehouse_audited_release(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the warehouse from deduplicated, valid rows and publish it if all data tests pass.

    Each attempt writes to ``releases/<number>``, including its quarantine and test report. A commit
    marker then publishes all marts atomically. If a test fails or the run is interrupted, readers
    stay on the previous release. Returns a reconciliation of all input rows by table, zone and
    outcome.
    """
    release_store = releases(spark, resolve_output_dir(spark, output_dir))
    version = release_store.current() + 1
    release_dir = release_store.folder(version)
    history = {
        name: _read_with_lineage(spark, input_dir, name) for name in HISTORY_TABLES
    }
    suspect_tables, clean_tables = split_suspect_rows(history)
    latest_records = classify_latest_records(suspect_tables)
    released = [
        _union_released_rows(clean_tables[name], latest_records[name])
        for name in history
    ]
    _, *quarantined = run_concurrently(
        spark,
        partial(store_fact, market_fact(*released), release_dir),
        *(
            partial(
                _quarantine,
                suspect_tables[name],
                latest_records[name],
                name,
                release_dir,
            )
            for name in history
        ),
    )
    models = build_warehouse(spark, release_dir)
    test_results = materialize_sparse(
        check_models(models), join_path(release_dir, "reports", "data_tests")
    )
    if failures := test_results.filter("NOT passed").collect():
        test_names = ", ".join(
            f"{row.test} on {row.model}.{row.column_name}" for row in failures
        )
        raise ReleaseValidationFailed(
            f"{release_dir} isn't released, since these tests failed: {test_names}"
        )
    release_store.publish(version)
    log.info("Released %s", release_dir)
    counts = map(_count_rows_by_outcome, history, quarantined, released)
    counts_df = reduce(DataFrame.union, counts)
    totals_df = _compute_control_totals(models["hourly_mart"])
    return counts_df.join(totals_df, ["table_name", "zone_id", "outcome"], "left")


JOBS = (warehouse_audited_release,)
