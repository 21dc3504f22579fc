"""Command-line interface: ``python -m wattmart <job> <input_dir> [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattmart import plans, streaming
from wattmart.plans.warehouse.data_tests import warehouse_tests
from wattmart.session import build_session
from wattmart.storage.parquet import store
from wattmart.storage.workspace import checkpoint_df

Job = Callable[..., DataFrame]

OPTION_HELP = {
    "output_dir": "where to store tables (default: a new folder under spark.checkpoint.dir)",
    "warehouse": "the input is a warehouse built earlier",
    "csv_folder": "the input is a folder of CSV exports",
    "xml_folder": "the input is a folder of XML documents",
    "generation_table": "a cleaned or merged generation table to use instead of the history",
    "price_table": "a cleaned or merged price table to use instead of the history",
    "flows_csv": "a folder of handed-over hourly flows to use instead of the history",
    "start": "first day, as 2021-03-05",
    "end": "the day after the last",
    "day": "a single day",
    "first_cutoff": "a new fact table starts from the rows loaded before this time",
    "holdout_start": "first day that the model is judged on rather than trained on",
    "tokenizer_dir": "folder of the tokenizer files (default: $TOKENIZER_DIR)",
    "batches": "how many slices the outstanding rows are streamed in",
    "follow_seconds": "keep running, and look for new files in the input tables this often",
}


def discover_jobs() -> dict[str, Job]:
    """Collect the ``JOBS`` of every module in ``plans`` and ``streaming``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    )
    return {
        job.__name__: job for module in modules for job in getattr(module, "JOBS", ())
    }


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if param_type is bool:
        kwargs = {"action": "store_true"}
    else:
        converter = {date: date.fromisoformat, datetime: _utc_time}.get(
            param_type, param_type
        )
        kwargs = {"type": converter, "default": parameter.default}
    parser.add_argument(flag, help=OPTION_HELP[parameter.name], **kwargs)


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered`` (default: all discovered jobs)."""
    parser = argparse.ArgumentParser(prog="wattmart", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="folder or URI of the input")
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="also store the result as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=25, metavar="ROWS", help="rows to print"
        )
        subparser.set_defaults(job=job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job and print its first result rows. Return 1 if a data test failed, else 0."""
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wattmart").setLevel(logging.INFO)

    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    has_failures = False
    if job is warehouse_tests:
        result_df = checkpoint_df(result_df)
        has_failures = not result_df.filter("NOT passed").isEmpty()
    if save_path:
        result_df = store(result_df, save_path)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)
    return int(has_failures)
