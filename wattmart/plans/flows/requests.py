"""Build request manifests for ingestion runs and audit their completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    expr,
    struct,
    when,
)

from wattmart.functions import alias_expressions
from wattmart.functions.clock import to_calendar_date
from wattmart.functions.exact import exact_sum
from wattmart.functions.labels import EXPORT_PREFIX, IMPORT_SUFFIX
from wattmart.plans.flows.documents import (
    OUTCOME_DATA,
    OUTCOME_NO_DATA,
    parse_responses,
    with_point_count,
)
from wattmart.plans.flows.rollups import totals_by_direction
from wattmart.sources.schemas import BORDER, FLOW_AMOUNTS
from wattmart.sources.tables import read_table, read_tables

REQUEST_KEY = (*BORDER, "request_day", "direction")


def resolve_day_range(
    start: Column, end: Column, day: Column, today: Column
) -> tuple[Column, Column]:
    """Resolve a run's date arguments to a half-open date range.

    Use ``start`` and ``end`` if both are set. Otherwise use ``day``, falling back to yesterday.
    """
    is_range = start.isNotNull() & end.isNotNull()
    single_day = coalesce(day, date_sub(today, 1))
    return (
        when(is_range, start).otherwise(single_day),
        when(is_range, end).otherwise(date_add(single_day, 1)),
    )


def resolve_run_ranges(runs: DataFrame) -> DataFrame:
    """Return each run with its date range, ``[from_day, to_day)``."""
    start, end = resolve_day_range(
        runs.range_start,
        runs.range_end,
        runs.single_day,
        to_calendar_date("started_at"),
    )
    return runs.select(
        "run_id", "zone_id", start.alias("from_day"), end.alias("to_day")
    )


def _explode_days(ranges: DataFrame) -> DataFrame:
    """Explode ranges into one row per ``request_day``, or one null day if empty or reversed."""
    offsets_sql = (
        "if(from_day < to_day, sequence(0, datediff(to_day, from_day) - 1), NULL)"
    )
    exploded = ranges.selectExpr("*", f"explode_outer({offsets_sql}) AS day_no")
    return exploded.selectExpr("*", "date_add(from_day, day_no) AS request_day")


def build_request_manifest(
    runs: DataFrame, borders: DataFrame, zones: DataFrame
) -> DataFrame:
    """List each run's planned requests: one per day, registered neighbour and direction."""
    home_zones = zones.selectExpr("zone_id", "area_code AS home_area")
    neighbors = zones.selectExpr("zone_id AS neighbor_id", "zone_code", "area_code")
    registered_borders = (
        borders.distinct().join(neighbors, "neighbor_id").join(home_zones, "zone_id")
    )
    export_label_sql = f"'{EXPORT_PREFIX}' || zone_code"
    import_label_sql = f"zone_code || '{IMPORT_SUFFIX}'"
    return (
        _explode_days(resolve_run_ranges(runs).join(registered_borders, "zone_id"))
        .filter("request_day IS NOT NULL")
        .selectExpr("*", "explode(array(true, false)) AS is_export")
        .selectExpr(
            "run_id",
            "neighbor_id",
            "request_day",
            "is_export",
            "zone_id",
            f"if(is_export, {export_label_sql}, {import_label_sql}) AS direction",
            "if(is_export, home_area, area_code) AS in_domain",
            "if(is_export, area_code, home_area) AS out_domain",
            "replace(string(request_day), '-') || '0000' AS period_start",
            "replace(string(date_add(request_day, 1)), '-') || '0000' AS period_end",
        )
    )


def audit_runs(runs: DataFrame, manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each run's planned requests by their best outcome and assign a run status.

    A run is 'empty' if it has no readings, 'partial' if a request failed or was never sent, and
    'complete' otherwise. Responses that match no planned request are ignored.
    """
    request_aggs = alias_expressions(
        answer=f"""CASE
            WHEN bool_or(outcome = '{OUTCOME_DATA}') THEN 'delivered'
            WHEN bool_or(outcome = '{OUTCOME_NO_DATA}') THEN 'no_data'
            ELSE 'failed'
        END""",
        attempts="count(*)",
        points="sum(points)",
    )
    run_aggs = {
        "planned": "count(*)",
        "delivered": "count_if(answer = 'delivered')",
        "no_data": "count_if(answer = 'no_data')",
        "failed": "count_if(answer = 'failed')",
        "unsent": "count_if(answer IS NULL)",
        "attempts": "sum(attempts)",
        "points": "sum(points)",
    }
    status_sql = """CASE
        WHEN points = 0 THEN 'empty'
        WHEN failed + unsent > 0 THEN 'partial'
        ELSE 'complete'
    END"""
    outcomes = (
        with_point_count(documents).groupBy("run_id", *REQUEST_KEY).agg(*request_aggs)
    )
    requests = manifest.join(outcomes, ["run_id", *REQUEST_KEY], "left")
    return (
        runs.select("run_id", "zone_id")
        .join(
            requests.groupBy("run_id").agg(*alias_expressions(**run_aggs)),
            "run_id",
            "left",
        )
        .fillna(0, list(run_aggs))
        .withColumn("status", expr(status_sql))
    )


def find_unresolved_requests(manifest: DataFrame, documents: DataFrame) -> DataFrame:
    """Return planned requests that received neither data nor an acknowledgement in any run."""
    planned = manifest.groupBy(*REQUEST_KEY).agg(
        count_distinct("run_id").alias("planned_runs")
    )
    outcomes = documents.groupBy(*REQUEST_KEY).agg(
        bool_or(col("outcome").isin(OUTCOME_DATA, OUTCOME_NO_DATA)).alias("is_settled"),
        count("*").alias("attempts"),
        F.max(struct("fetched_at", "response_id", "http_status")).alias("last"),
    )
    return (
        planned.join(outcomes, list(REQUEST_KEY), "left")
        .fillna({"is_settled": False, "attempts": 0})
        .filter(~col("is_settled"))
        .select(
            *REQUEST_KEY,
            "planned_runs",
            "attempts",
            col("last.fetched_at").alias("last_fetched_at"),
            col("last.http_status").alias("last_http_status"),
        )
    )


def summarise_retries(documents: DataFrame) -> DataFrame:
    """Count requests resolved on the first attempt, on a retry or never, per zone and request day.

    Data or an acknowledgement resolves a request. Each run's requests are counted separately.
    """
    failure_outcomes = {
        "timeouts": "timeout",
        "http_errors": "http_error",
        "malformed": "malformed",
    }
    request_aggs = alias_expressions(
        settled_at=f"min(attempt) FILTER (WHERE outcome IN ('{OUTCOME_DATA}', '{OUTCOME_NO_DATA}'))",
        **{
            name: f"count_if(outcome = '{outcome}')"
            for name, outcome in failure_outcomes.items()
        },
    )
    daily_aggs = alias_expressions(
        requests="count(*)",
        settled_at_once="count_if(settled_at <= 1)",
        settled_on_retry="count_if(settled_at > 1)",
        given_up="count_if(settled_at IS NULL)",
        **{name: f"sum({name})" for name in failure_outcomes},
    )
    requests = documents.groupBy("run_id", *REQUEST_KEY).agg(*request_aggs)
    return requests.groupBy("zone_id", "request_day").agg(*daily_aggs)


def compute_range_totals(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Count and sum the readings in each run's zone and date range.

    Pre-aggregating readings by zone and day turns the range join into a small equi-join,
    regardless of how many runs cover a day.
    """
    daily_totals = readings.groupBy(
        "zone_id", to_calendar_date("timestamp_utc").alias("request_day")
    ).agg(count("*").alias("reading_count"), *totals_by_direction())
    return (
        _explode_days(resolve_run_ranges(runs))
        .join(daily_totals, ["zone_id", "request_day"], "left")
        .groupBy("run_id", "zone_id", "from_day", "to_day")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            *(exact_sum(name).alias(name) for name in FLOW_AMOUNTS),
        )
        .fillna(0, ["reading_count", *FLOW_AMOUNTS])
    )


def flow_request_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each load run's date arguments into its requests by day, neighbour and direction."""
    tables = read_tables(spark, input_dir, "load_runs", "zone_borders", "market_zones")
    return build_request_manifest(*tables)


def flow_run_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each ingestion run against its manifest, flagging empty and partial runs."""
    runs, responses = read_tables(spark, input_dir, "load_runs", "flow_responses")
    return audit_runs(
        runs, flow_request_manifest(spark, input_dir), parse_responses(responses)
    )


def flow_refetch_worklist(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the flow requests that no run has resolved, so a restart fetches only those."""
    documents = parse_responses(read_table(spark, input_dir, "flow_responses"))
    return find_unresolved_requests(flow_request_manifest(spark, input_dir), documents)


def flow_retry_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise retry outcomes and failure causes of flow requests per zone and day."""
    return summarise_retries(
        parse_responses(read_table(spark, input_dir, "flow_responses"))
    )


def load_range_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the stored live readings that fall in each run's date range."""
    return compute_range_totals(
        *read_tables(spark, input_dir, "load_runs", "flow_readings")
    )


JOBS = (
    flow_request_manifest,
    flow_run_audit,
    flow_refetch_worklist,
    flow_retry_summary,
    load_range_totals,
)
