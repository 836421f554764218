"""Run reports, data-quality checks, streaming jobs and models on hourly bike-share counts.

The CLI does not set a Spark master; session configuration comes from spark-submit or the Spark defaults.
"""

import sys
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from tempfile import TemporaryDirectory

from pyspark.sql import SparkSession

from ridetally.jobs import JOBS
from ridetally.plans.reports.bundle import run_all_reports
from ridetally.plans.reports.definitions import REPORTS
from ridetally.plans.reports.scan import BadLineError
from ridetally.plans.reports.single import run_report
from ridetally.sources.folders import raise_if_exists
from ridetally.sources.workspace import checkpoint_folder, is_local_mode, tidy_run
from ridetally.stores import STORES, compacted_feed
from ridetally.streaming.alerts import SilentStations, SurgeAlerts
from ridetally.streaming.corrected_totals import CorrectedTotals
from ridetally.streaming.feed_tables import DailyTotals, StationState, WeatherMeans
from ridetally.streaming.lines import LineIngest, LiveReport

_REPORTS = {report.name: report for report in REPORTS}
_ALL_REPORTS = "all_reports"
_STREAMS = {
    "count_per_hour": LiveReport,
    "ingest_lines": LineIngest,
    "weather_means": WeatherMeans,
    "daily_totals": DailyTotals,
    "station_state": StationState,
    "corrected_totals": CorrectedTotals,
    "silent_stations": SilentStations,
    "surge_alerts": SurgeAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<27}{job.__doc__}")
        return
    spark = SparkSession.builder.appName(
        f"ridetally {options.command} {options.name}"
    ).getOrCreate()
    try:
        with _local_checkpoint_dir(spark):
            options.action(spark, options)
    except (BadLineError, FileExistsError) as error:
        sys.exit(f"ridetally: {error}")


@contextmanager
def _local_checkpoint_dir(spark: SparkSession) -> Iterator[None]:
    """Use a temporary checkpoint directory in local mode if none is configured."""
    if checkpoint_folder(spark) or not is_local_mode(spark):
        yield
        return
    with TemporaryDirectory(prefix="ridetally-") as temp_dir:
        spark.sparkContext.setCheckpointDir(temp_dir)
        yield


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ridetally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs that `run` knows")
    _add_report_arguments(
        subparsers.add_parser("report", help="turn ride files into a result file")
    )
    _add_run_arguments(
        subparsers.add_parser(
            "run", help="run a job on the standard tables and save its rows as Parquet"
        )
    )
    _add_store_arguments(
        subparsers.add_parser("store", help="write or update a stored table")
    )
    _add_stream_arguments(
        subparsers.add_parser("stream", help="follow landing folders")
    )
    return parser


def _add_report_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=[*_REPORTS, _ALL_REPORTS])
    parser.add_argument("input", help="a text file, a folder or a quoted glob")
    parser.add_argument(
        "output",
        help=f"a folder that does not exist yet, or that of a stopped {_ALL_REPORTS} run",
    )
    parser.add_argument("surplus", nargs="*", default=[], help=SUPPRESS)
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail at a bad line instead of setting it aside",
    )
    parser.set_defaults(action=_handle_report)


def _handle_report(spark: SparkSession, options: Namespace) -> None:
    if options.surplus:
        print("ridetally: ignoring", *options.surplus, file=sys.stderr)
    if options.name == _ALL_REPORTS:
        run_all_reports(spark, options.input, options.output, options.strict)
    else:
        run_report(
            spark, _REPORTS[options.name], options.input, options.output, options.strict
        )


def _add_run_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=JOBS, metavar="name", help="see `list`")
    parser.add_argument("data_dir", help="the folder that holds the standard tables")
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.set_defaults(action=_handle_run)


def _handle_run(spark: SparkSession, options: Namespace) -> None:
    raise_if_exists(spark, options.output)
    with tidy_run(spark):
        JOBS[options.name](spark, options.data_dir).write.parquet(options.output)


def _add_store_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, store in STORES.items():
        subparser = subparsers.add_parser(name, help=store.__doc__)
        subparser.add_argument(
            "data_dir",
            help="the folder that holds the standard tables, or their new rows",
        )
        subparser.add_argument("store_dir", help="the folder of the store")
        if store is compacted_feed:
            subparser.add_argument(
                "--month",
                type=_parse_month,
                help="redo only this month, given as YYYY-MM",
            )
    parser.set_defaults(action=_handle_store)


def _parse_month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _handle_store(spark: SparkSession, options: Namespace) -> None:
    store_kwargs = {"month": options.month} if "month" in options else {}
    with tidy_run(spark):
        STORES[options.name](spark, options.data_dir, options.store_dir, **store_kwargs)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, job_class in _STREAMS.items():
        subparser = subparsers.add_parser(name, help=job_class.__doc__.splitlines()[0])
        for source in job_class.inputs:
            subparser.add_argument(
                source.table, help="the folder in which these rows arrive"
            )
        subparser.add_argument(
            "output", help="the folder for tables and checkpoints; reuse it to resume"
        )
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    parser.set_defaults(action=_handle_stream)


def _handle_stream(spark: SparkSession, options: Namespace) -> None:
    job = _STREAMS[options.name](spark, options.output)
    streams = (
        source.stream(spark, getattr(options, source.table)) for source in job.inputs
    )
    job.run(*streams, every=options.every)
