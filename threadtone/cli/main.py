"""CLI entry point: parse arguments, run the command and output its result."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

import threadtone
from threadtone.cli.commands import COMMANDS, Command
from threadtone.cli.options import SEARCH_TIME, Context, UsageError
from threadtone.operators.collection import Collection
from threadtone.operators.search import ORDERS, PERIODS
from threadtone.plans.modelling import Assessment
from threadtone.session import build_spark_session
from threadtone.sources.locations import LOCATION_FORMATS


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 1 if any input files were rejected."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(threadtone.__name__).setLevel(logging.INFO)

    jdbc_options = (
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    )
    context = Context(
        spark or build_spark_session(),
        jdbc_options,
        args.interval,
        args.memory,
        args.period,
        args.order,
    )
    try:
        result = _invoke_command(COMMANDS[args.command], args, context)
    except UsageError as error:
        parser.error(str(error))

    match result:
        case StreamingQuery():
            result.awaitTermination()
        case (DataFrame() as df) | Assessment(predictions=df) | Collection(progress=df):
            _output_result(df, args, context)
        case int():
            return min(result, 1)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadtone", description=threadtone.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=LOCATION_FORMATS,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, command: Command) -> None:
    signature = inspect.signature(command.function)
    for name, option in command.options.items():
        default = signature.parameters[name].default
        required = default is inspect.Parameter.empty
        flag = f"--{(option.flag or name).replace('_', '-')}"
        if option.metavar is None:
            parser.add_argument(flag, dest=name, action="store_true", help=option.help)
            continue
        help_text = (
            option.help
            if required or default is None
            else f"{option.help} (default: {default})"
        )
        parser.add_argument(
            flag,
            dest=name,
            type=option.parse,
            required=required,
            metavar=option.metavar,
            help=help_text,
        )
    parser.set_defaults(interval=None, memory=None, period="year", order="relevance")
    if SEARCH_TIME in command.options.values():
        parser.add_argument(
            "--period",
            choices=PERIODS,
            help="how far back to search (default: %(default)s)",
        )
        parser.add_argument(
            "--order",
            choices=ORDERS,
            help="which threads to take first (default: %(default)s)",
        )
    if signature.return_annotation is StreamingQuery:
        parser.add_argument(
            "--interval",
            help="keep running, with a batch every so often, such as '1 minute'",
        )
        parser.add_argument(
            "--memory",
            help="forget rows that arrived longer ago than this, such as '30 days'",
        )
    if signature.return_annotation in (DataFrame, Assessment, Collection):
        parser.add_argument(
            "--save",
            metavar="TABLE",
            help="store the whole result instead of showing its first rows",
        )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON file of JDBC options, such as the login",
    )


def _invoke_command(
    command: Command, args: argparse.Namespace, context: Context
) -> Any:
    kwargs = {
        name: option.open(context, value)
        for name, option in command.options.items()
        if (value := getattr(args, name)) is not None
    }
    if "spark" in inspect.signature(command.function).parameters:
        kwargs["spark"] = context.spark
    return command.function(**kwargs)


def _output_result(df: DataFrame, args: argparse.Namespace, context: Context) -> None:
    if args.save:
        context.table(args.save, None).create(df)
    else:
        df.show(truncate=80)
