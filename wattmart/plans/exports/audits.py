"""Data quality reports for the headers, lines and cells of delivered exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattmart.functions import alias_expressions, strings_sql
from wattmart.functions.parsing import MISSING_CELL, parse_export_number_sql
from wattmart.plans.exports import lines
from wattmart.sources.schemas import SOURCES
from wattmart.storage.workspace import resolve_output_dir

EXPECTED_COLUMNS = {
    lines.GENERATION_FEED: (*lines.TIME_COLUMNS, *SOURCES),
    lines.PRICE_FEED: (*lines.TIME_COLUMNS, lines.HOME_PRICE_COLUMN),
}


def check_headers(files: DataFrame) -> DataFrame:
    """Classify header columns as 'expected', 'extra' or 'repeated', and list 'missing' ones."""
    feed_cases_sql = " ".join(
        f"WHEN '{feed}' THEN array({strings_sql(*names)})"
        for feed, names in EXPECTED_COLUMNS.items()
    )
    present_sql = """transform(names, (name, i) -> struct(
        i + 1 AS column_no,
        name AS column_name,
        raw_headers[i] AS raw_header,
        CASE
            WHEN array_position(names, name) <= i THEN 'repeated'
            WHEN array_contains(expected, name) THEN 'expected'
            ELSE 'extra'
        END AS status
    ))"""
    missing_sql = """transform(array_except(expected, names), name -> struct(
        0 AS column_no, name AS column_name, string(NULL) AS raw_header, 'missing' AS status
    ))"""
    headers = lines.with_header(files).selectExpr(
        "feed",
        "file_id",
        "split(header, ';') AS raw_headers",
        "coalesce(column_names, array()) AS names",
        f"CASE feed {feed_cases_sql} END AS expected",
    )
    return headers.selectExpr(
        "feed", "file_id", f"inline(concat({present_sql}, {missing_sql}))"
    )


def audit_cells(exports: DataFrame) -> DataFrame:
    """Count numeric, dash, empty and unparseable cells per feed, zone and column."""
    metrics = alias_expressions(
        file_count="count_if(is_first_line)",
        all_dash_files="count_if(is_first_line AND all_dashes)",
        number_cells="count(number)",
        dash_cells=f"count_if(cell = '{MISSING_CELL}')",
        empty_cells="count_if(cell = '')",
        unreadable_cells=f"count_if(number IS NULL AND cell NOT IN ('{MISSING_CELL}', ''))",
        min_value="min(number)",
        max_value="max(number)",
    )
    cells = lines.get_accepted_cells(exports).selectExpr(
        "*", f"{parse_export_number_sql('cell')} AS number"
    )
    return cells.groupBy("feed", "zone_id", "column_name").agg(*metrics)


def export_header_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalise every export's headers and report missing, extra and duplicate columns."""
    return check_headers(lines.read_all_exports(spark, input_dir))


def export_rejected_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine export lines with the wrong number of cells or unparseable timestamps."""
    exports = lines.split_exports(lines.read_all_exports(spark, input_dir))
    return lines.quarantine(exports, resolve_output_dir(spark, output_dir))


def export_cell_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile raw cell values to explain the nulls in cleaned exports."""
    return audit_cells(lines.split_exports(lines.read_all_exports(spark, input_dir)))


JOBS = (export_header_check, export_rejected_lines, export_cell_audit)
