"""Command-line interface to list and run queries, stream live tables, load files and inspect output tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from loadsift.jobs import files, points
from loadsift.operators.gates import Limits
from loadsift.plans.run_analysis import Options
from loadsift.plans.stages import StagesFailed
from loadsift.queries import catalog
from loadsift.session import get_session
from loadsift.sinks.table import Table
from loadsift.sources.tables import Tables
from loadsift.streaming.alerts import FailureBursts, GeneratorGaps, SlaAlerts
from loadsift.streaming.dashboards import (
    BuildProgress,
    BuildTimeline,
    RequestPoints,
    UserPoints,
)
from loadsift.streaming.files import ErrorCounts, LabelMetrics
from loadsift.streaming.incremental import DEFAULT_INTERVAL

LIVE_TABLES = {
    table.name: table
    for table in (
        RequestPoints,
        UserPoints,
        BuildProgress,
        BuildTimeline,
        SlaAlerts,
        GeneratorGaps,
        FailureBursts,
        ErrorCounts,
        LabelMetrics,
    )
}
LOADERS = {
    "result-records": files.load_result_files,
    "result-reports": files.report_result_files,
    "error-lines": files.load_error_logs,
    "error-summaries": files.summarize_error_logs,
    "error-uploads": files.merge_uploads,
    "points": points.ingest_points,
}

# Converters for parameter types that JSON can't represent directly.
_PARAMETER_CONVERTERS = {
    "channels": lambda names: [pkgutil.resolve_name(name)() for name in names],
    "limits": lambda fields: Limits(**fields),
    "options": lambda fields: Options(**fields),
    "write_time": datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(level=logging.WARNING)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except StagesFailed as exc:
        print(f"{exc}. Run the command again to make them up.", file=sys.stderr)
        return 1
    return 0


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog().items():
        print(f"{name:28}{inspect.getdoc(query)}")


def _run_query(arguments: argparse.Namespace) -> None:
    query = catalog()[arguments.query]
    parameters = dict(arguments.set)
    if arguments.output:
        parameters["output_dir"] = arguments.output
    accepted = list(inspect.signature(query).parameters)[2:]
    if unknown := sorted(parameters.keys() - accepted):
        raise SystemExit(
            f"{arguments.query} takes {', '.join(accepted) or 'no parameters'}, not {', '.join(unknown)}"
        )
    _save_or_show(
        query(get_session(arguments.master), arguments.tables, **parameters), arguments
    )


def _run_streams(arguments: argparse.Namespace) -> None:
    tables = Tables(get_session(arguments.master), arguments.tables)
    for name in arguments.names:
        LIVE_TABLES[name](tables, arguments.output).start(interval=arguments.interval)
    tables.spark.streams.awaitAnyTermination()


def _load_files(arguments: argparse.Namespace) -> None:
    _save_or_show(
        LOADERS[arguments.kind](
            get_session(arguments.master), arguments.folder, arguments.output
        ),
        arguments,
    )


def _show_table(arguments: argparse.Namespace) -> None:
    _save_or_show(
        Table.open(get_session(arguments.master), arguments.table)
        .read()
        .filter(arguments.where),
        arguments,
    )


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate=60)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, raw_value = text.partition("=")
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    return name, (
        _PARAMETER_CONVERTERS[name](value) if name in _PARAMETER_CONVERTERS else value
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="loadsift", description="Load-test analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run = commands.add_parser("run", help="run a query or job")
    run.add_argument(
        "query", choices=catalog(), metavar="QUERY", help="a name from `loadsift list`"
    )
    run.add_argument(
        "--output", help="the folder that a job writes to; use it again to resume"
    )
    run.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter of the query",
    )
    run.set_defaults(command=_run_query)

    follow = commands.add_parser(
        "follow", help="keep live tables current until stopped"
    )
    follow.add_argument(
        "names",
        choices=LIVE_TABLES,
        nargs="+",
        metavar="TABLE",
        help=", ".join(LIVE_TABLES),
    )
    follow.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="the time between batches (%(default)s)",
    )
    follow.set_defaults(command=_run_streams)

    load = commands.add_parser("load", help="process a folder of files")
    load.add_argument("kind", choices=LOADERS)
    load.add_argument(
        "folder", help="JSON points, or files named <build_id>/<lg_id>.<extension>"
    )
    load.set_defaults(command=_load_files)

    show = commands.add_parser("show", help="read a table that a job wrote")
    show.add_argument("table", help="the table's folder")
    show.add_argument(
        "--where",
        default="true",
        metavar="CONDITION",
        help="a SQL condition on its rows",
    )
    show.set_defaults(command=_show_table)

    for command in (run, follow):
        command.add_argument(
            "--tables", required=True, help="the folder of the input tables"
        )
    for command in (follow, load):
        command.add_argument(
            "--output",
            required=True,
            help="the folder to write to; use it again to resume",
        )
    for command in (run, load, show):
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many rows to print",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet instead of printing it",
        )
    for command in (run, follow, load, show):
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit names one"
        )
    return parser
