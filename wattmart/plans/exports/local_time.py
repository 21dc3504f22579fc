"""Convert export timestamps from local time to UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline

from wattmart.functions.clock import (
    earliest_utc_sql,
    valid_time_zone_or_null,
    latest_utc_sql,
)
from wattmart.operators.placement import with_columns_evaluated_once
from wattmart.plans.exports import lines


def convert_to_utc(exports: DataFrame) -> DataFrame:
    """Return the UTC start time and conversion status of each accepted line in split exports.

    A local time in a DST overlap is 'ambiguous': its first occurrence in the file maps to the
    earlier instant and any repeats to the later one. A time in a DST gap is 'nonexistent', and
    an unrecognised time zone gives 'unknown_clock'; in both cases the UTC start is null.
    """
    with_earliest_sql = f"""transform(lines, line -> struct(
        line.line_no AS line_no,
        line.start_time AS local_time,
        {earliest_utc_sql("line.start_time", "clock")} AS earliest
    ))"""
    with_latest_sql = f"""transform({with_earliest_sql}, line -> struct(
        line AS line, {latest_utc_sql("line.local_time", "clock", "line.earliest")} AS latest
    ))"""
    # The AND short-circuits, so the file is searched only for the few lines in a DST overlap.
    resolved_sql = f"""transform({with_latest_sql}, (timed, i) -> struct(
        timed.line AS line,
        timed.latest AS latest,
        timed.line.earliest != timed.latest
            AND array_position(lines.start_time, timed.line.local_time) <= i AS is_repeat
    ))"""
    exports_with_tz = with_columns_evaluated_once(
        exports, clock=valid_time_zone_or_null("coalesce(time_zone, 'UTC')")
    )
    return (
        exports_with_tz.select(
            "feed", "file_id", "zone_id", "clock", inline(expr(resolved_sql))
        )
        .filter("line.local_time IS NOT NULL")
        .selectExpr(
            "feed",
            "file_id",
            "line.line_no",
            "zone_id",
            "line.local_time",
            "if(is_repeat, latest, line.earliest) AS interval_start_utc",
            """CASE
                WHEN clock IS NULL THEN 'unknown_clock'
                WHEN line.earliest IS NULL THEN 'nonexistent'
                WHEN line.earliest != latest THEN 'ambiguous'
                ELSE 'plain'
            END AS status""",
        )
    )


def export_local_time_to_utc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert local export timestamps to UTC, disambiguating the repeated hour when DST ends."""
    return convert_to_utc(lines.split_exports(lines.read_all_exports(spark, input_dir)))


JOBS = (export_local_time_to_utc,)
