"""Convert raw generation and price exports into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from wattmart.functions import alias_expressions, strings_sql
from wattmart.functions.parsing import parse_export_number_sql
from wattmart.operators.expectations import build_null_report
from wattmart.operators.placement import with_columns_evaluated_once
from wattmart.plans.exports import lines
from wattmart.plans.warehouse.generation import TOTALS, with_decimal_totals
from wattmart.session import run_concurrently
from wattmart.sources.schemas import GENERATION_MEASURES, double_columns_ddl
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table, store, materialize_sparse
from wattmart.storage.workspace import cached, resolve_output_dir

# Sort key for deduplicating overlapping deliveries: the row with the highest key is kept.
DELIVERY_ORDER = ("received_at", "file_id", "line_no")

CLEAN_GENERATION_SCHEMA = f"""
    file_id bigint, line_no int, zone_id bigint, interval_start_utc timestamp_ntz,
    {double_columns_ddl(*GENERATION_MEASURES, *TOTALS)},
    further_columns map<string, double>, received_at timestamp_ntz
"""
CLEAN_PRICES_SCHEMA = """
    file_id bigint, line_no int, column_name string, zone_id bigint,
    interval_start_utc timestamp_ntz, price_eur_mwh double, received_at timestamp_ntz
"""


def _select_lines_to_clean(
    exports: DataFrame, with_rejected: bool
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the lines to clean and the names of their passthrough columns."""
    if with_rejected:
        return lines.get_validated_lines(exports), (
            *DELIVERY_ORDER,
            *lines.REJECTION_COLUMNS,
        )
    return lines.get_accepted_lines(exports), DELIVERY_ORDER


def clean_generation(exports: DataFrame, with_rejected: bool = False) -> DataFrame:
    """Parse split generation exports into one typed row per accepted line, with totals and share.

    Sources missing from a file are null. Unrecognised columns are kept as numbers in the
    ``further_columns`` map, so the table's schema doesn't depend on the input. No time zone
    conversion is applied. ``with_rejected`` adds a row with a null timestamp per rejected line.
    """
    is_extra_sql = f"c -> c.column_name NOT IN ({strings_sql(*GENERATION_MEASURES)})"
    indexed_exports = with_columns_evaluated_once(
        exports,
        indexes=expr(f"array({', '.join(map(lines.index_sql, GENERATION_MEASURES))})"),
        further=expr(f"filter(value_columns, {is_extra_sql})"),
    )

    def parse_cell_sql(index: str) -> str:
        return parse_export_number_sql(f"get(cells, {index})")

    extra_values_sql = f"transform(further, c -> {parse_cell_sql('c.column_index')})"
    lines_df, passthrough_cols = _select_lines_to_clean(indexed_exports, with_rejected)
    typed_df = lines_df.selectExpr(
        *passthrough_cols,
        "zone_id",
        "start_time AS interval_start_utc",
        *(
            f"{parse_cell_sql(f'indexes[{i}]')} AS {name}"
            for i, name in enumerate(GENERATION_MEASURES)
        ),
        f"map_from_arrays(further.column_name, {extra_values_sql}) AS further_columns",
    )
    return with_decimal_totals(typed_df)


def clean_prices(exports: DataFrame, with_rejected: bool = False) -> DataFrame:
    """Unpivot split price exports into one typed row per accepted line and price column.

    Columns containing only dashes are dropped per file. Other non-numeric cells become nulls,
    and placeholder prices are left unchanged. No time zone conversion is applied.
    ``with_rejected`` adds a row with a null timestamp and column name per rejected line.
    """
    lines_df, passthrough_cols = _select_lines_to_clean(
        lines.with_dash_flags(exports), with_rejected
    )
    cells = lines_df.selectExpr(
        "*", "inline_outer(nvl2(start_time, flagged_columns, NULL))"
    )
    return cells.filter("start_time IS NULL OR NOT all_dashes").selectExpr(
        *passthrough_cols,
        "column_name",
        "zone_id",
        "start_time AS interval_start_utc",
        f"{parse_export_number_sql('get(cells, column_index)')} AS price_eur_mwh",
    )


def filter_home_prices(prices: DataFrame) -> DataFrame:
    """Filter cleaned prices to the delivering zone's own price column."""
    return prices.filter(col("column_name") == lines.HOME_PRICE_COLUMN).drop(
        "column_name"
    )


def _validate_and_store(df: DataFrame, path: str, schema: str) -> DataFrame:
    table = Table(df.sparkSession, path, schema)
    table.overwrite(df)
    table.check_schema()
    return table.read()


def _count_nulls_by_column(cells: DataFrame, value_col: str) -> DataFrame:
    counts = alias_expressions(
        null_count=f"count_if({value_col} IS NULL)", row_count="count(*)"
    )
    return cells.groupBy("column_name").agg(*counts).filter("null_count > 0")


def _store_generation(exports: DataFrame, output_dir: str) -> DataFrame:
    path = join_path(output_dir, "clean", "generation")
    stored_df = _validate_and_store(
        clean_generation(exports), path, CLEAN_GENERATION_SCHEMA
    )
    extra_cells = stored_df.select(
        explode("further_columns").alias("column_name", "value")
    )
    measures = stored_df.select(*GENERATION_MEASURES, *TOTALS)
    null_report = build_null_report(measures).unionByName(
        _count_nulls_by_column(extra_cells, "value")
    )
    store(null_report, join_path(output_dir, "reports", "generation_nulls"))
    return stored_df


def _store_prices(exports: DataFrame, output_dir: str) -> DataFrame:
    path = join_path(output_dir, "clean", "prices")
    stored_df = _validate_and_store(clean_prices(exports), path, CLEAN_PRICES_SCHEMA)
    null_report = _count_nulls_by_column(stored_df, "price_eur_mwh")
    store(null_report, join_path(output_dir, "reports", "price_nulls"))
    return stored_df


def _store_price_rejects(exports: DataFrame, output_dir: str) -> None:
    """Write the rejected lines and the dropped-columns report, scanning the files only once."""
    only_rejected = expr("filter(lines, line -> line.start_time IS NULL)")
    with cached(
        lines.with_dash_flags(exports).withColumn("lines", only_rejected)
    ) as rejects_df:
        lines.quarantine(rejects_df, output_dir, "price_lines")
        dropped_columns = (
            rejects_df.filter("first_line_no IS NOT NULL")
            .selectExpr("file_id", "zone_id", "file_name", "inline(flagged_columns)")
            .filter("all_dashes")
            .drop("column_index", "all_dashes")
        )
        materialize_sparse(
            dropped_columns, join_path(output_dir, "reports", "dropped_columns")
        )


def store_clean_generation(files: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean/generation`` with its quarantine and null report; return the stored rows.

    Writing the quarantine splits the files a second time. That pass parses no numbers and
    avoids caching all the uncompressed text on the executors.
    """
    exports = lines.split_exports(files)
    stored_df, _ = run_concurrently(
        files.sparkSession,
        lambda: _store_generation(exports, output_dir),
        lambda: lines.quarantine(exports, output_dir, "generation_lines"),
    )
    return stored_df


def store_clean_prices(files: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean/prices`` with its quarantine and reports; return the stored rows."""
    exports = lines.split_exports(files)
    stored_df, _ = run_concurrently(
        files.sparkSession,
        lambda: _store_prices(exports, output_dir),
        lambda: _store_price_rejects(exports, output_dir),
    )
    return stored_df


def generation_export_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_folder: bool = False,
) -> DataFrame:
    """Convert raw generation exports into a typed table with totals and renewable share.

    With ``csv_folder``, the input is a folder of ``zone_id=<id>/*.csv`` files.
    """
    files = lines.read_exports(spark, input_dir, lines.GENERATION_FEED, csv_folder)
    stored_df = store_clean_generation(files, resolve_output_dir(spark, output_dir))
    return stored_df.drop("further_columns", "received_at")


def price_export_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_folder: bool = False,
) -> DataFrame:
    """Convert raw price exports, whose columns vary by file, into one typed row per price.

    With ``csv_folder``, the input is a folder of ``zone_id=<id>/*.csv`` files.
    """
    files = lines.read_exports(spark, input_dir, lines.PRICE_FEED, csv_folder)
    return store_clean_prices(files, resolve_output_dir(spark, output_dir)).drop(
        "received_at"
    )


JOBS = (generation_export_clean, price_export_clean)
