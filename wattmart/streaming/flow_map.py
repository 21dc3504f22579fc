"""Latest readings per border, for a live flow map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when
from pyspark.sql.streaming import DataStreamWriter

from wattmart.functions.exact import nan_as_null
from wattmart.functions.labels import is_export
from wattmart.sources.schemas import BORDER
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table
from wattmart.storage.workspace import resolve_output_dir
from wattmart.streaming.feeds import DEFAULT_NUM_BATCHES, run_stream
from wattmart.streaming.sinks import create_foreach_batch_writer

BORDER_STATES_SCHEMA = """
    zone_id bigint, neighbor_id bigint, export_at_utc timestamp_ntz, export_mwh double,
    import_at_utc timestamp_ntz, import_mwh double, net_flow_mwh double
"""


def get_states_table(spark: SparkSession, job_dir: str) -> Table:
    """Return the table that holds the current state of each border."""
    return Table(spark, join_path(job_dir, "borders"), BORDER_STATES_SCHEMA)


def compute_border_states(readings_df: DataFrame) -> DataFrame:
    """Return each border's latest export and import, with the net flow if their timestamps match."""
    reading = struct("timestamp_utc", "received_at", "flow_mwh")
    last_export = col("exported")
    last_import = col("imported")
    net_flow = when(
        last_export.timestamp_utc == last_import.timestamp_utc,
        last_export.flow_mwh - last_import.flow_mwh,
    )
    return (
        readings_df.filter(
            isnotnull("neighbor_id") & isnotnull(nan_as_null("flow_mwh"))
        )
        .groupBy(*BORDER)
        .agg(
            F.max(when(is_export(), reading)).alias("exported"),
            F.max(when(~is_export(), reading)).alias("imported"),
        )
        .select(
            *BORDER,
            last_export.timestamp_utc.alias("export_at_utc"),
            last_export.flow_mwh.alias("export_mwh"),
            last_import.timestamp_utc.alias("import_at_utc"),
            last_import.flow_mwh.alias("import_mwh"),
            net_flow.alias("net_flow_mwh"),
        )
    )


def track_borders(feed: DataFrame, job_dir: str) -> list[DataStreamWriter]:
    """Build a writer that overwrites the border states table on every micro-batch.

    The state store holds one row per border.
    """
    table = get_states_table(feed.sparkSession, job_dir)
    writer = create_foreach_batch_writer(
        compute_border_states(feed),
        job_dir,
        lambda states_df, _: table.overwrite(states_df),
    )
    return [writer.outputMode("complete")]


def stream_live_flow_map(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    follow_seconds: int | None = None,
) -> DataFrame:
    """Maintain each border's latest export, import and net flow for a live flow map."""
    job_dir = join_path(resolve_output_dir(spark, output_dir), "live", "flow_map")
    run_stream(
        spark,
        input_dir,
        ["flow_readings"],
        track_borders,
        job_dir,
        batches,
        follow_seconds,
    )
    return get_states_table(spark, job_dir).read_or_empty()


JOBS = (stream_live_flow_map,)
