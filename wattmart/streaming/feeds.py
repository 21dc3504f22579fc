"""Stream input tables, either by polling for new files or by replaying rows in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattmart.sources import intake
from wattmart.sources.intake import INPUT_FILE_SCHEMA, InputFile
from wattmart.sources.schemas import ARRIVAL_COLUMNS, INPUT_SCHEMAS
from wattmart.sources.tables import TIMESTAMP_RESOLUTION, read_feed_stream, table_path
from wattmart.storage import files
from wattmart.storage.editions import SnapshotStore
from wattmart.storage.files import join_path
from wattmart.storage.parquet import Table, create_literal_df
from wattmart.storage.workspace import checkpoint_df

DEFAULT_NUM_BATCHES = 3

# A ledger entry lists the fully replayed input files and the number of batches written so far.
_LEDGER_SCHEMA = f"{INPUT_FILE_SCHEMA}, slices int"


class Replay:
    """Replays an input table in batches into a landing directory that a stream reads.

    A later replay into the same ``job_dir`` writes only the rows not yet replayed, regardless of
    their timestamps. Usually these come from the files missing from the ledger. After an
    interrupted run, or if a file was rewritten or deleted, already replayed rows are subtracted.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, name: str, job_dir: str
    ) -> None:
        self._spark = spark
        self._input_dir = input_dir
        self._name = name
        self._landing = join_path(job_dir, "landing", name)
        self._slices = SnapshotStore(spark, self._landing)
        self._ledger = SnapshotStore(spark, join_path(job_dir, "ledger", name))

    def feed(self) -> DataFrame:
        """Return a streaming DataFrame over the landing directory."""
        files.make_dirs(self._spark, self._landing)
        return read_feed_stream(self._spark, self._landing, self._name)

    def land(self, batches: int) -> Iterator[int]:
        """Write pending rows in batches of equal arrival time range, yielding each batch number."""
        input_files = intake.list_input_files(self._spark, self._input_dir, self._name)
        ledger_version, landed_batches = self._ledger.current(), self._slices.current()
        ledger_rows = self._entry(ledger_version).read_or_empty().collect()
        replayed_files = {InputFile(*row[:3]) for row in ledger_rows}
        recorded_batches = ledger_rows[0].slices if ledger_rows else 0
        if replayed_files == input_files:
            return
        if not replayed_files <= input_files:
            replayed_files, recorded_batches = set(), 0
        pending_df = self._outstanding(
            input_files - replayed_files,
            range(recorded_batches + 1, landed_batches + 1),
        )

        for batch_df in self._by_arrival(pending_df, batches):
            landed_batches += 1
            Table(
                self._spark, self._slices.folder(landed_batches), pending_df.schema
            ).overwrite(batch_df)
            yield landed_batches
        ledger_rows = [
            {**file._asdict(), "slices": landed_batches} for file in input_files
        ]
        ledger_df = create_literal_df(self._spark, ledger_rows, _LEDGER_SCHEMA)
        self._entry(ledger_version + 1).overwrite(ledger_df.coalesce(1))

    def _outstanding(self, pending_files: set[InputFile], slices: range) -> DataFrame:
        input_df = intake.read_input_files(
            self._spark, self._input_dir, self._name, pending_files
        )
        if not slices:
            return input_df
        reader = self._spark.read.schema(INPUT_SCHEMAS[self._name])
        landed_df = reader.parquet(*map(self._slices.folder, slices))
        return checkpoint_df(input_df.select(landed_df.columns).exceptAll(landed_df))

    def _by_arrival(self, df: DataFrame, batches: int) -> Iterator[DataFrame]:
        arrival_col = ARRIVAL_COLUMNS[self._name]
        min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
        if min_ts is None:
            return
        bounds = {
            min_ts + (max_ts + TIMESTAMP_RESOLUTION - min_ts) * step // batches
            for step in range(batches + 1)
        }
        for start, end in pairwise(
            f"TIMESTAMP_NTZ '{bound}'" for bound in sorted(bounds)
        ):
            yield df.filter(f"{arrival_col} >= {start} AND {arrival_col} < {end}")

    def _entry(self, number: int) -> Table:
        return Table(self._spark, self._ledger.folder(number), _LEDGER_SCHEMA)


def run_writers(writers: Sequence[DataStreamWriter], **trigger: object) -> None:
    """Start the writers and wait for all queries to terminate. If one fails, stop the others."""
    with ExitStack() as stack:
        active_queries = []
        for writer in writers:
            active_queries.append(writer.trigger(**trigger).start())
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]


def _replay_batches(
    replays: Sequence[Replay], writers: Sequence[DataStreamWriter], batches: int
) -> None:
    """Alternate between landing one batch per table and processing all available data."""
    steps = zip_longest(*(replay.land(batches) for replay in replays))
    # Run the writers at least once, since an interrupted run may have left a batch unprocessed.
    next(steps, None)
    run_writers(writers, availableNow=True)
    for _ in steps:
        run_writers(writers, availableNow=True)


def run_stream(
    spark: SparkSession,
    input_dir: str,
    names: Sequence[str],
    connect: Callable[..., Sequence[DataStreamWriter]],
    job_dir: str,
    batches: int,
    follow_seconds: int | None,
) -> None:
    """Run the writers that ``connect`` builds from the named tables' streams and ``job_dir``.

    By default, rows not processed by an earlier run are replayed in the given number of
    ``batches``. If ``follow_seconds`` is set, nothing is replayed: the table directories are polled
    for new files at that interval until the job is stopped. A ``job_dir`` must always be used with
    the same mode.
    """
    if follow_seconds:
        feeds = (
            read_feed_stream(spark, table_path(input_dir, name), name) for name in names
        )
        run_writers(
            connect(*feeds, job_dir), processingTime=f"{follow_seconds} seconds"
        )
    else:
        replays = [Replay(spark, input_dir, name, job_dir) for name in names]
        _replay_batches(
            replays, connect(*(replay.feed() for replay in replays), job_dir), batches
        )
