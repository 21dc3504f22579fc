"""Parse flow responses into readings and classify the responses that contain no data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wattmart.functions.parsing import (
    parse_document_number_sql,
    parse_document_time_sql,
    full_match_sql,
)
from wattmart.operators.placement import repartition_across_cores
from wattmart.sources.flow_xml import parse_bodies
from wattmart.sources.folders import read_document_folder
from wattmart.sources.schemas import BORDER
from wattmart.sources.tables import read_table
from wattmart.storage.files import join_path
from wattmart.storage.parquet import materialize_sparse

# XML root element of a response indicating that no data is available.
ACKNOWLEDGEMENT = "Acknowledgement_MarketDocument"

# Response outcomes that resolve a request. All other outcomes are failures.
OUTCOME_DATA = "data"
OUTCOME_NO_DATA = "no_data"

# A point's position is an integer from 1 to 99999.
POSITION_PATTERN = r"\s*\+?0*[1-9]\d{0,4}\s*"


def read_responses(
    spark: SparkSession, input_dir: str, xml_folder: bool = False
) -> DataFrame:
    """Read the responses table, or the XML files in ``input_dir`` if ``xml_folder`` is set."""
    if xml_folder:
        return read_document_folder(spark, input_dir)
    return read_table(spark, input_dir, "flow_responses")


def _typed_periods_sql(periods_sql: str) -> str:
    """Build SQL that parses raw periods into timestamps and numbers.

    Periods with an unparseable start are dropped. Unparseable positions and quantities become null.
    """
    whitespace = r"\s*"
    step_minutes_sql = f"""CASE
        WHEN {full_match_sql("raw.resolution", whitespace)} OR contains(raw.resolution, '60') THEN 60
        WHEN {full_match_sql("raw.resolution", f"{whitespace}PT30M{whitespace}")} THEN 30
        ELSE 15
    END"""
    position_sql = f"""CASE
        WHEN {full_match_sql("text", POSITION_PATTERN)} THEN int(text)
        WHEN {full_match_sql("text", whitespace)} THEN 1
    END"""
    typed_sql = f"""transform({periods_sql}, raw -> struct(
        {parse_document_time_sql("raw.start")} AS start,
        {step_minutes_sql} AS step_minutes,
        transform(raw.positions, text -> {position_sql}) AS positions,
        transform(raw.quantities, text -> {parse_document_number_sql("text")}) AS quantities
    ))"""
    return f"filter({typed_sql}, period -> period.start IS NOT NULL)"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response body with parsed ``outcome``, ``reason`` and ``periods`` columns.

    The outcome is 'timeout', 'http_error', 'malformed', 'no_data' or 'data'. Only 'no_data' has
    a reason and only 'data' has periods. Periods take 12 bytes per reading, so the result is
    cheap to cache.
    """
    responses = repartition_across_cores(responses)
    valid_body = expr("if(http_status = 200, try_validate_utf8(body), NULL)")
    outcome_sql = f"""CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status != 200 THEN 'http_error'
        WHEN document IS NULL THEN 'malformed'
        WHEN document.root = '{ACKNOWLEDGEMENT}' THEN '{OUTCOME_NO_DATA}'
        ELSE '{OUTCOME_DATA}'
    END"""
    reason_sql = "if(document.first_text = '', 'unknown', document.first_text)"
    return (
        parse_bodies(responses.withColumn("body", valid_body))
        .withColumn("outcome", expr(outcome_sql))
        .selectExpr(
            "* EXCEPT (document)",
            f"if(outcome = '{OUTCOME_NO_DATA}', {reason_sql}, NULL) AS reason",
            f"if(outcome = '{OUTCOME_DATA}', {_typed_periods_sql('document.periods')}, array()) AS periods",
        )
    )


def points(documents: DataFrame) -> DataFrame:
    """Explode data documents into one row per reading, keeping the response columns.

    ``timestamp_utc`` is derived from the period start, ``step_minutes`` and ``position``.
    Readings with an unparseable start or position are dropped.
    """
    # A non-outer explode makes Spark add an array size filter, which evaluates each period twice.
    return (
        documents.selectExpr("* EXCEPT (periods)", "inline_outer(periods)")
        .selectExpr("*", "posexplode(positions) AS (point_no, position)")
        .filter("position IS NOT NULL")
        .selectExpr(
            "* EXCEPT (start, positions, quantities, point_no)",
            "start + step_minutes * (position - 1) * INTERVAL 1 MINUTE AS timestamp_utc",
            "quantities[point_no] AS flow_mwh",
        )
    )


def with_point_count(documents: DataFrame) -> DataFrame:
    """Add a ``points`` column with the number of readings in each response."""
    return documents.selectExpr(
        "*", "size(array_compact(flatten(periods.positions))) AS points"
    )


def skipped_responses(documents: DataFrame) -> DataFrame:
    """Return the responses that are not data documents, with any acknowledgement reason."""
    return documents.filter(f"outcome != '{OUTCOME_DATA}'").select(
        "response_id",
        "run_id",
        *BORDER,
        "direction",
        "request_day",
        "attempt",
        "outcome",
        "reason",
    )


def quarantine_responses(documents: DataFrame, output_dir: str) -> DataFrame:
    """Store the skipped responses at ``quarantine/flow_responses`` and return them."""
    path = join_path(output_dir, "quarantine", "flow_responses")
    return materialize_sparse(skipped_responses(documents), path)


def flow_xml_points(
    spark: SparkSession, input_dir: str, xml_folder: bool = False
) -> DataFrame:
    """Parse all XML flow documents into one table of readings at their native resolution.

    If ``xml_folder`` is set, the input is a directory with the partition layout
    ``zone_id=<id>/neighbor_id=<id>/direction=<direction>/*.xml``.
    """
    return points(parse_responses(read_responses(spark, input_dir, xml_folder))).select(
        "response_id",
        *BORDER,
        "direction",
        "timestamp_utc",
        "step_minutes",
        "position",
        "flow_mwh",
    )


def flow_skipped_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report every flow response that contained no data document, with any stated reason."""
    return skipped_responses(parse_responses(read_responses(spark, input_dir)))


JOBS = (flow_xml_points, flow_skipped_responses)
