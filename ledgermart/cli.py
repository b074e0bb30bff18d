"""Command-line interface for running any query, job, stream or model by name."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart import jobs, models, queries, streaming
from ledgermart.plans.published import with_own_history, with_published_marts
from ledgermart.rules import Rules
from ledgermart.session import build_session
from ledgermart.sinks.warehouse import Warehouse
from ledgermart.sources.inputs import Inputs
from ledgermart.streaming.monitoring import feed_status
from ledgermart.streaming.runner import StreamOptions

COMMANDS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (jobs, streaming, models, queries)
    for name in package.__all__
}

# Read-only commands that report on the output directory.
REPORTS: dict[str, Callable[..., DataFrame]] = {"feed_status": feed_status}

EXIT_BLOCKED = 3

_SHARED_PARAMETERS = ("spark", "source", "output", "as_of", "options")
_PARSERS = {datetime: datetime.fromisoformat, date: date.fromisoformat}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in its own Spark session and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ledgermart").setLevel(logging.INFO)
    with build_session(f"ledgermart {args.command}") as spark:
        return run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and options derived from its signature."""
    parser = argparse.ArgumentParser(prog="ledgermart", description=__doc__)
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, function in (COMMANDS | REPORTS).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        _add_options(
            subcommands.add_parser(name, help=summary, description=description),
            function,
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command. Return `EXIT_BLOCKED` if a key check blocked a write, otherwise 0."""
    function = (COMMANDS | REPORTS)[args.command]
    parameters = inspect.signature(function).parameters
    warehouse = Warehouse(spark, args.output)
    arg_values = {**vars(args), "spark": spark, "output": warehouse}
    if "source" in parameters:
        arg_values["source"] = _inputs(spark, args)
    if "options" in parameters:
        arg_values["options"] = StreamOptions(args.interval, args.files_per_batch)
    result_df = function(**{name: arg_values[name] for name in parameters})

    if args.save:
        result_df.write.save(args.save, format=args.format)
    else:
        result_df.show(truncate=False)
    return EXIT_BLOCKED if warehouse.blocked else 0


def _inputs(spark: SparkSession, args: argparse.Namespace) -> Inputs:
    rules = Rules(**{rule.name: getattr(args, rule.name) for rule in fields(Rules)})
    inputs = Inputs(spark, args.input, rules=rules)
    if args.marts_from:
        inputs = with_published_marts(inputs, Warehouse(spark, args.marts_from))
    if args.history_from:
        inputs = with_own_history(inputs, Warehouse(spark, args.history_from))
    return inputs


def _add_options(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    add_arg = parser.add_argument
    parameters = inspect.signature(function).parameters
    if "source" in parameters:
        _add_input_options(parser)
    parser.set_defaults(output=None)
    if "output" in parameters:
        add_arg(
            "--output", required=True, metavar="FOLDER", help="holds the output tables"
        )
    if "as_of" in parameters:
        now = datetime.now(UTC).replace(microsecond=0)
        add_arg(
            "--as-of",
            type=datetime.fromisoformat,
            default=now,
            help="ISO time; default: now",
        )
    if "options" in parameters:
        add_arg(
            "--interval", help="keep running with this trigger, such as '5 minutes'"
        )
        add_arg("--files-per-batch", type=int, help="the most files in one micro-batch")
    for name, parameter in parameters.items():
        if name not in _SHARED_PARAMETERS:
            _add_parameter(add_arg, parameter)
    add_arg("--save", metavar="PATH", help="write the whole result to this new path")
    add_arg(
        "--format", default="parquet", help="the format for --save; default: parquet"
    )


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    add_arg = parser.add_argument
    add_arg("--input", required=True, metavar="FOLDER", help="holds the input tables")
    add_arg(
        "--marts-from",
        metavar="FOLDER",
        help="reuse the marts that are published there",
    )
    add_arg(
        "--history-from",
        metavar="FOLDER",
        help="add the builds and answers stored there",
    )
    group = parser.add_argument_group(
        "thresholds of the marts, as described in ledgermart.rules"
    )
    for rule in inspect.signature(Rules).parameters.values():
        _add_parameter(group.add_argument, rule)


def _add_parameter(
    add_arg: Callable[..., argparse.Action], parameter: inspect.Parameter
) -> None:
    param_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    option = f"--{parameter.name.replace('_', '-')}"
    if param_type is bool:
        add_arg(
            option, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    required = parameter.default is parameter.empty
    add_arg(
        option,
        type=_PARSERS.get(param_type, param_type),
        metavar=param_type.__name__.upper(),
        required=required,
        default=None if required else parameter.default,
        help=None if required else f"default: {parameter.default}",
    )
