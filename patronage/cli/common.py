"""Arguments and exit codes shared by the CLI commands."""

from __future__ import annotations

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from patronage.errors import InvalidParameters, JobFailed
from patronage.operators.mapping import REQUIRED_COLUMNS, TRANSACTION_COLUMNS, ColumnMap
from patronage.operators.windows import DateWindow, LastDays, parse_window
from patronage.sources.readers import Source

log = logging.getLogger(__name__)

EXIT_OK, EXIT_FAILED, EXIT_REJECTED = 0, 1, 2

type Handler = Callable[[Namespace, SparkSession], None]
type ArgumentGroup = Callable[[ArgumentParser], None]


class Commands(Protocol):
    """The return type of ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **kwargs: str) -> ArgumentParser: ...


def add_command(
    subparsers: Commands, name: str, handler: Handler, *groups: ArgumentGroup
) -> ArgumentParser:
    """Register a subcommand with the given argument groups, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(handler=handler)
    for add_group in groups:
        add_group(parser)
    return parser


def key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def settings_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settings",
        default="environments.ini",
        metavar="PATH",
        help="output folders (default: %(default)s)",
    )


def folder_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--folder",
        required=True,
        metavar="PATH",
        help="where the maintained tables or the model lie",
    )


def source_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, metavar="PATH", help="file or folder to read"
    )
    parser.add_argument(
        "--format",
        default="avro",
        help="any format that Spark reads (default: %(default)s)",
    )
    parser.add_argument(
        "--read-option",
        action="append",
        default=[],
        type=key_and_value,
        metavar="KEY=VALUE",
    )


def source_from_args(args: Namespace) -> Source:
    return Source(args.source, args.format, dict(args.read_option))


def columns_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--columns",
        required=True,
        metavar="JSON",
        help=f"object from source column to one of {', '.join(TRANSACTION_COLUMNS)}; "
        f"{', '.join(REQUIRED_COLUMNS)} are required",
    )
    parser.add_argument(
        "--lenient-times",
        action="store_true",
        help="accept every time that Spark can cast, such as seconds since 1970",
    )
    parser.add_argument(
        "--any-case",
        action="store_true",
        help="match source columns whatever their case",
    )


def column_map_from_args(args: Namespace) -> ColumnMap:
    column_map = ColumnMap.from_json(args.columns)
    return replace(column_map, lenient_times=args.lenient_times, any_case=args.any_case)


def date_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("--start-date", metavar="YYYY-MM-DD")
    parser.add_argument(
        "--end-date",
        metavar="YYYY-MM-DD",
        help="the window ends at 00:00 of this day, inclusive",
    )
    parser.set_defaults(days=None)


def window_arguments(parser: ArgumentParser) -> None:
    date_arguments(parser)
    parser.add_argument(
        "--days",
        help="days before the date of the newest transaction; wins over the dates",
    )


def window_from_args(args: Namespace) -> DateWindow | LastDays:
    return parse_window(args.days, args.start_date, args.end_date)


def load_transactions(
    args: Namespace, spark: SparkSession, *, exact_money: bool = False
) -> DataFrame:
    return column_map_from_args(args).apply(
        source_from_args(args).read(spark), exact_money=exact_money
    )


def load_transactions_and_window(
    args: Namespace, spark: SparkSession
) -> tuple[DataFrame, DateWindow]:
    """Return the typed transactions and the resolved date window. The window is validated before the source is read."""
    window = window_from_args(args)
    transactions = load_transactions(args, spark)
    return transactions, window.resolve(transactions)


def execute(args: Namespace, spark: SparkSession) -> int:
    """Run a parsed command, log any error, and return an exit code that tells a scheduler whether to retry."""
    try:
        args.handler(args, spark)
    except InvalidParameters as error:
        log.error("rejected: %s", error)
        return EXIT_REJECTED
    except JobFailed as error:
        log.error("failed: %s", error)
        return EXIT_FAILED
    except Exception:
        log.exception("failed")
        return EXIT_FAILED
    return EXIT_OK
