"""Split delivered CSV exports into columns, lines and cells.

Headers vary by file, which rules out Spark's CSV reader. Each file is loaded as a single row,
so file-level logic uses array functions within that row and parsing needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, size

from wattmart.functions import strings_sql
from wattmart.functions.parsing import (
    MISSING_CELL,
    normalise_headers_sql,
    parse_export_time_sql,
)
from wattmart.operators.placement import (
    with_columns_evaluated_once,
    repartition_across_cores,
)
from wattmart.sources.folders import read_export_folder
from wattmart.sources.tables import read_table
from wattmart.storage.files import join_path
from wattmart.storage.parquet import materialize_sparse

GENERATION_FEED = "generation"
PRICE_FEED = "price"

# Normalised column names for every export's start and end timestamps, and a zone's own price.
TIME_COLUMNS = ("start_date", "end_date")
HOME_PRICE_COLUMN = "home_zone_eur_mwh"

# Columns stored for a quarantined line, in addition to its source identifiers.
REJECTION_COLUMNS = ("feed", "reason", "line_text")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_exports(
    spark: SparkSession, input_dir: str, feed: str, folder: bool = False
) -> DataFrame:
    """Read a feed's files from its table, or from CSVs in ``input_dir`` if ``folder`` is set."""
    if folder:
        files = read_export_folder(spark, input_dir)
    else:
        files = read_table(spark, input_dir, f"{feed}_files")
    return repartition_across_cores(files).withColumn("feed", lit(feed))


def read_all_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and union the files of both feeds, tagged with a ``feed`` column."""
    generation = read_exports(spark, input_dir, GENERATION_FEED)
    return generation.unionByName(read_exports(spark, input_dir, PRICE_FEED))


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` line and ``column_names``; both are null for an empty file.

    CRLF line endings are normalised to LF.
    """
    header_sql = (
        rf"trim(LEADING '{_BYTE_ORDER_MARK}' FROM substring_index(csv_text, '\n', 1))"
    )
    normalised_df = files.withColumn(
        "csv_text", expr(r"replace(csv_text, '\r\n', '\n')")
    )
    header_df = normalised_df.withColumn(
        "header", expr(f"if(csv_text = '', NULL, {header_sql})")
    )
    return with_columns_evaluated_once(
        header_df, column_names=expr(normalise_headers_sql("header"))
    )


def index_sql(name: str) -> str:
    """Return SQL for the zero-based index of the first column called ``name``, or -1 if absent."""
    return f"int(array_position(column_names, {strings_sql(name)}) - 1)"


def split_exports(files: DataFrame) -> DataFrame:
    """Replace each file's text with its ``value_columns`` and the ``lines`` after the header.

    Each line has a ``line_no`` and ``cells``. A line is accepted (``start_time`` is not null) if
    its cell count matches the header and both timestamps parse. Empty lines are skipped. For
    duplicate column names, the first occurrence is used.
    """
    all_lines_sql = r"""transform(
        split(csv_text, '\n'),
        (text, i) -> struct(i + 1 AS line_no, split(text, ';') AS cells)
    )"""
    start, end = (
        parse_export_time_sql(f"get(line.cells, {name}_index)") for name in TIME_COLUMNS
    )
    data_lines_sql = f"""transform(
        filter({all_lines_sql}, line -> line.line_no > 1 AND line.cells != array('')),
        line -> struct(
            line.line_no AS line_no,
            line.cells AS cells,
            if(size(line.cells) = width AND {end} IS NOT NULL, {start}, NULL) AS start_time
        )
    )"""
    value_columns_sql = f"""filter(
        transform(column_names, (name, i) -> struct(name AS column_name, i AS column_index)),
        c -> array_position(column_names, c.column_name) = c.column_index + 1
            AND c.column_name NOT IN ({strings_sql(*TIME_COLUMNS)})
    )"""
    layout_df = with_columns_evaluated_once(
        with_header(files),
        width=size("column_names"),
        value_columns=expr(value_columns_sql),
        **{f"{name}_index": expr(index_sql(name)) for name in TIME_COLUMNS},
    )
    return with_columns_evaluated_once(layout_df, lines=expr(data_lines_sql)).drop(
        "csv_text", "header"
    )


def _explode_lines(exports: DataFrame) -> DataFrame:
    return exports.selectExpr("* EXCEPT (lines)", "inline(lines)")


def get_accepted_lines(exports: DataFrame) -> DataFrame:
    """Explode split exports into one row per accepted line."""
    return _explode_lines(exports).filter("start_time IS NOT NULL")


def get_validated_lines(exports: DataFrame) -> DataFrame:
    """Explode split exports into lines; only rejected ones have a ``reason`` and ``line_text``."""
    return _explode_lines(exports).selectExpr(
        "*",
        "nvl2(start_time, NULL, if(size(cells) = width, 'bad_time', 'cell_count')) AS reason",
        "nvl2(start_time, NULL, array_join(cells, ';')) AS line_text",
    )


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Filter to rejected lines and select the quarantine columns."""
    rejected_df = validated_df.filter("reason IS NOT NULL")
    return rejected_df.select(
        "feed", "file_id", "line_no", "zone_id", "reason", "line_text"
    )


def rejected_lines(exports: DataFrame) -> DataFrame:
    """Return the rejected lines of split exports, with the reason 'cell_count' or 'bad_time'."""
    return select_rejected_lines(get_validated_lines(exports))


def with_dash_flags(exports: DataFrame) -> DataFrame:
    """Add ``first_line_no`` (the first accepted line's number) and ``flagged_columns``.

    ``flagged_columns`` lists the value columns with an ``all_dashes`` flag, which is true if
    every accepted line has a dash in that column.
    """
    first_line_no_sql = (
        "array_min(transform(lines, line -> nvl2(line.start_time, line.line_no, NULL)))"
    )
    flagged_columns_sql = f"""transform(value_columns, c -> struct(
        c.column_name AS column_name,
        c.column_index AS column_index,
        forall(
            lines,
            line -> line.start_time IS NULL OR get(line.cells, c.column_index) = '{MISSING_CELL}'
        ) AS all_dashes
    ))"""
    return with_columns_evaluated_once(
        exports,
        first_line_no=expr(first_line_no_sql),
        flagged_columns=expr(flagged_columns_sql),
    )


def get_accepted_cells(exports: DataFrame) -> DataFrame:
    """Return one row per accepted line and value column, with the raw text in ``cell``.

    ``all_dashes`` is true if the column contains only dashes in that file, and
    ``is_first_line`` marks one row per file and column.
    """
    cells = get_accepted_lines(with_dash_flags(exports)).selectExpr(
        "*", "inline(flagged_columns)"
    )
    return cells.selectExpr(
        "*",
        "get(cells, column_index) AS cell",
        "line_no = first_line_no AS is_first_line",
    )


def quarantine(
    exports: DataFrame, output_dir: str, name: str = "export_lines"
) -> DataFrame:
    """Write the rejected lines of split exports to ``quarantine/<name>`` and return them."""
    return materialize_sparse(
        rejected_lines(exports), join_path(output_dir, "quarantine", name)
    )
