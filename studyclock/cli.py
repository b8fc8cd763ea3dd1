"""Command-line interface for the hourly refresh, batch jobs, streams and table maintenance."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from studyclock import analytics, audits, jobs, models, plans, streaming
from studyclock.config import Config
from studyclock.jobs.destination import Destination
from studyclock.jobs.load import WorkingTables
from studyclock.jobs.refresh import refresh
from studyclock.session import build_session
from studyclock.sinks.table import VersionedTable
from studyclock.sources import Feeds, Source

JOBS = {
    name: getattr(package, name)
    for package in (jobs, plans, audits, analytics, models)
    for name in package.__all__
}
STREAMS = {name: getattr(streaming, name) for name in streaming.__all__}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("studyclock").setLevel(logging.INFO)
    if options.command == "list":
        return _list_command()
    return options.action(build_session(f"studyclock {options.command}"), options)


def _list_command() -> int:
    for name, job in (JOBS | STREAMS).items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _refresh_command(spark: SparkSession, options: argparse.Namespace) -> int:
    config = options.config
    destination = Destination(
        spark, options.destination, options.sheets, options.database
    )
    clock = options.clock or config.now()
    outcomes = refresh(
        _source(spark, options), destination, clock, config.settings, config.retry
    )
    return int(any(outcome.error is not None for outcome in outcomes))


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    config, job = options.config, JOBS[options.job]
    clock = options.clock or config.now()
    available_kwargs = {
        "settings": config.settings.on(clock.date()),
        "clock": clock,
        "destination": options.destination,
        "database": options.database,
        "retry": config.retry,
        "key": options.key_file
        and options.key_file.read_text(encoding="utf-8").strip(),
    }
    job_kwargs = {
        name: available_kwargs[name]
        for name in inspect.signature(job).parameters
        if name in available_kwargs
    }
    if "key" in job_kwargs and not job_kwargs["key"]:
        raise SystemExit(f"{options.job} needs a --key-file that holds a secret key")
    result_df = job(spark, _source(spark, options), **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _stream_command(spark: SparkSession, options: argparse.Namespace) -> int:
    config = options.config
    job = STREAMS[options.job](
        spark, options.destination, config.source, config.settings
    )
    feeds = Feeds(spark, options.landing, options.files_per_batch)
    job.start(feeds, options.every).awaitTermination()
    return 0


def _folders_command(spark: SparkSession, options: argparse.Namespace) -> int:
    table = VersionedTable(spark, options.table)
    for folder in (
        table.obsolete_folders() if options.obsolete else table.current_folders()
    ):
        print(folder)
    return 0


def _source(spark: SparkSession, options: argparse.Namespace) -> Source:
    return (
        WorkingTables(spark, options.loaded)
        if options.loaded
        else options.config.source
    )


def _load_config(path: str) -> Config:
    try:
        return Config.read(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--config", type=_load_config, required=True, help="a TOML file"
    )
    batch_parser = argparse.ArgumentParser(add_help=False, parents=[config_parser])
    batch_parser.add_argument(
        "--clock", type=datetime.fromisoformat, help="run as if at this time"
    )
    batch_parser.add_argument(
        "--loaded", help="read the tables that load_source_tables stored there"
    )

    parser = argparse.ArgumentParser(prog="studyclock", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job and stream")

    command = subparsers.add_parser(
        "refresh", parents=[batch_parser], help="publish all four reports"
    )
    command.add_argument(
        "--destination", required=True, help="the folder of the reports"
    )
    command.add_argument(
        "--sheets", action="store_true", help="also keep CSV at fixed paths"
    )
    command.add_argument(
        "--database", help="keep a view of each report in this catalog database"
    )
    command.set_defaults(action=_refresh_command)

    command = subparsers.add_parser(
        "run", parents=[batch_parser], help="run one batch job"
    )
    command.add_argument("job", choices=JOBS, metavar="JOB")
    command.add_argument(
        "--destination", help="the folder of the job's tables, if it keeps any"
    )
    command.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )
    command.add_argument(
        "--database", help="the catalog database of a job that keeps views"
    )
    command.add_argument(
        "--key-file", type=Path, help="the secret key of a job that makes tokens"
    )
    command.set_defaults(action=_run_command)

    command = subparsers.add_parser(
        "stream", parents=[config_parser], help="start or resume a stream"
    )
    command.add_argument("job", choices=STREAMS, metavar="STREAM")
    command.add_argument(
        "--landing", required=True, help="where new files of each table appear"
    )
    command.add_argument(
        "--destination", required=True, help="the folder of the stream's tables"
    )
    command.add_argument(
        "--every", help="such as '1 minute'; else it ends when it has caught up"
    )
    command.add_argument("--files-per-batch", type=int, default=Feeds.files_per_batch)
    command.set_defaults(action=_stream_command)

    command = subparsers.add_parser(
        "folders", help="list the folders that hold a table's rows"
    )
    command.add_argument("table", help="the folder of the table")
    command.add_argument(
        "--obsolete", action="store_true", help="list the unused ones instead"
    )
    command.set_defaults(action=_folders_command)
    return parser
