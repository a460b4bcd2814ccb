"""The ``report`` and ``winback`` commands: run a predefined query against a folder of retail tables."""

from __future__ import annotations

import inspect
from argparse import Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from patronage.cli import common
from patronage.errors import InvalidParameters
from patronage.queries import jobs, learning, reports, steps, streams, upkeep, variants
from patronage.sources.csv_tables import write_csv
from patronage.sources.folders import Folder
from patronage.sources.parquet import write_parquet

# Query registry: every public function defined in these modules, keyed by function name.
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, steps, variants, upkeep, reports, streams, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def add_commands(subparsers: common.Commands) -> None:
    parser = common.add_command(subparsers, "report", report, common.date_arguments)
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder that holds <table>.parquet",
    )
    parser.add_argument(
        "--out",
        metavar="PATH",
        help="publish the result as <PATH>/<NAME> (default: show a preview)",
    )
    parser.add_argument(
        "--csv", action="store_true", help="publish CSV instead of Parquet"
    )
    parser.add_argument(
        "--folder",
        metavar="PATH",
        help="for winback_uplift: the folder of the 'winback' command",
    )

    parser = common.add_command(subparsers, "winback", winback, common.date_arguments)
    parser.add_argument(
        "--data",
        required=True,
        metavar="PATH",
        help="folder that holds <table>.parquet",
    )
    parser.add_argument(
        "--folder",
        required=True,
        metavar="PATH",
        help="gets winback-<end date>/mail and /control",
    )


def winback(arguments: Namespace, spark: SparkSession) -> None:
    """Export a mailing list of lapsing customers and a control group without addresses to a persistent folder."""
    reports.winback_audience_export(
        spark, arguments.data, common.window_from_args(arguments), arguments.folder
    )


def report(arguments: Namespace, spark: SparkSession) -> None:
    """Run a predefined query against a folder of retail tables, using its default date window or the given dates."""
    query, query_kwargs = QUERIES[arguments.name], {}
    if arguments.start_date or arguments.end_date:
        if "window" not in inspect.signature(query).parameters:
            raise InvalidParameters(f"{arguments.name} takes no dates")
        query_kwargs["window"] = common.window_from_args(arguments)
    if query is reports.winback_audience_export:
        raise InvalidParameters(
            "its rows hold the control group's addresses; use the 'winback' command"
        )
    if (query is reports.winback_uplift) != bool(arguments.folder):
        raise InvalidParameters(
            "--folder names the export that winback_uplift measures, and only that"
        )
    if arguments.folder:
        query_kwargs["folder"] = arguments.folder
    output_folder = arguments.out and Folder(spark, arguments.out)
    if output_folder and (output_folder / arguments.name).exists():
        raise InvalidParameters(
            f"{(output_folder / arguments.name).path} already exists"
        )

    result = query(spark, arguments.data, **query_kwargs)
    if not output_folder:
        result.show(truncate=40)
        return
    with output_folder.publishing(arguments.name) as staging:
        write = write_csv if arguments.csv else write_parquet
        write(result, staging.path)
