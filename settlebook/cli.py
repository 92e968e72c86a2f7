"""Command-line interface. Commands and options are generated from function signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from time import sleep
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from settlebook import commands
from settlebook.catalog import all_queries, public_functions
from settlebook.instants import UTC
from settlebook.plans.reports import served
from settlebook.session import build_session
from settlebook.sources.folders import Folder, materialize, short_lived_scratch
from settlebook.sources.warehouse import READER_GRACE_PERIOD, Warehouse
from settlebook.streaming.jobs import STREAM_JOBS

log = logging.getLogger("settlebook")

ROWS_SHOWN = 100


def instant(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset."""
    value = datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=UTC)


def hours(text: str) -> timedelta:
    """Parse a duration given in hours."""
    return timedelta(hours=float(text))


OPTION_TYPES = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: instant,
    datetime | None: instant,
    timedelta: hours,
    Folder: str,
    Folder | None: str,
    Warehouse: str,
}
OPTION_HELP = {
    "data_dir": "folder of input tables, or a JDBC address",
    "source": "folder of input tables, or a JDBC address",
    "warehouse": "folder of the stored tables",
    "backups": "folder that holds the backups",
    "feeds": "folder with a landing folder for each input table",
    "job": f"one of {', '.join(STREAM_JOBS)}",
    "day": "a UTC date, such as 2025-01-31",
    **dict.fromkeys(
        ("point", "start", "end"), "an ISO time, UTC unless it names an offset"
    ),
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a command, once or at an interval. Return 0 on success and 1 on failure."""
    options = (parser or _build_main_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    arguments = _resolve_arguments(options, spark)
    warehouse = arguments.get("warehouse")
    init_commands = commands.WAREHOUSE_INIT_COMMANDS
    if (
        warehouse
        and not warehouse.folder.names()
        and options.function not in init_commands
    ):
        log.error("there is no warehouse in %s", warehouse.folder.path)
        return 1
    while True:
        with short_lived_scratch(spark):
            exit_code = _run_command(options, arguments)
        if options.every is None:
            return exit_code
        if warehouse:
            warehouse.reclaim(READER_GRACE_PERIOD)
        sleep(options.every)


def build_parser(
    name: str, description: str, functions: Mapping[str, Callable]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function."""
    parser = argparse.ArgumentParser(name, description=description)
    _add_commands(parser.add_subparsers(required=True, metavar="COMMAND"), functions)
    return parser


def _run_command(options: argparse.Namespace, arguments: Mapping[str, Any]) -> int:
    try:
        _output_result(options.function(**arguments), options.output)
    except Exception:
        log.exception("%s failed", options.function.__name__)
        return 1
    return 0


def _build_main_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "settlebook", description="Payments analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_commands(subparsers, public_functions(commands))
    groups = {
        "report": (
            "Serve a dashboard report from a warehouse.",
            public_functions(served),
        ),
        "query": (
            "Run a self-contained job on a folder of input tables.",
            all_queries(),
        ),
    }
    for name, (summary, functions) in groups.items():
        group_parser = subparsers.add_parser(name, help=summary, description=summary)
        _add_commands(
            group_parser.add_subparsers(required=True, metavar="NAME"), functions
        )
    return parser


def _add_commands(subparsers: Any, functions: Mapping[str, Callable]) -> None:
    for name, function in functions.items():
        summary = inspect.getdoc(function).splitlines()[0]
        help_text = summary.replace("%", "%%")
        parser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=summary
        )
        parser.set_defaults(function=function)
        hints = get_type_hints(function)
        for parameter in inspect.signature(function).parameters.values():
            _add_option(parser, parameter, hints[parameter.name])
        parser.add_argument(
            "--master", help="Spark master; by default that of spark-submit"
        )
        parser.add_argument(
            "--every", type=float, metavar="SECONDS", help="repeat for ever"
        )
        parser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, hint: Any
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    if hint is bool:
        parser.add_argument(flag, action="store_true")
    elif hint in OPTION_TYPES:
        parser.add_argument(
            flag,
            type=OPTION_TYPES[hint],
            required=required,
            default=None if required else parameter.default,
            metavar="HOURS" if hint is timedelta else None,
            help=(
                OPTION_HELP.get(parameter.name) if required else "default: %(default)s"
            ),
        )


def _resolve_arguments(
    options: argparse.Namespace, spark: SparkSession
) -> dict[str, Any]:
    args = {**vars(options), "spark": spark}
    factories = {Folder: Folder, Folder | None: Folder, Warehouse: Warehouse}
    return {
        name: (
            factories[hint](spark, args[name])
            if hint in factories and args[name]
            else args[name]
        )
        for name, hint in get_type_hints(options.function).items()
        if name in args
    }


def _output_result(result: DataFrame | str | None, output: str | None) -> None:
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif output:
        result.write.parquet(output)
    else:
        preview_df = materialize(result.limit(ROWS_SHOWN + 1), "shown")
        preview_df.show(ROWS_SHOWN, truncate=False)
        if preview_df.count() > ROWS_SHOWN:
            print("There are more rows. Pass --output FOLDER to get them all.")
