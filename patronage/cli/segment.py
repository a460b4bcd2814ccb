"""Commands that run the segmentation job, either once or for each row of a request table."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from patronage.cli import common
from patronage.errors import JobFailed
from patronage.plans.job import SAVE_MODES, Job, new_run_id
from patronage.plans.outputs import load_environments, get_environment_outputs
from patronage.plans.requests import run_requests
from patronage.plans.segmentation import Options, Segmentation
from patronage.sources.readers import Source
from patronage.stores.segments import BaselineCutpoints

log = logging.getLogger(__name__)

_SWITCHES = {
    "--whole-last-day": "take in all of the end date, not only 00:00",
    "--exact-money": "add amounts as decimals, not as 32-bit floats",
    "--drop-anonymous": "leave out transactions without an id",
    "--missing-amount-lowest": "give customers without any amount the monetary score 1, not 5",
    "--per-organization": "give each organization its own cut points",
}


def add_commands(subparsers: common.Commands) -> None:
    shared_args = (
        common.settings_argument,
        common.source_arguments,
        common.columns_argument,
        common.window_arguments,
    )
    parser = common.add_command(subparsers, "segment", segment, *shared_args)
    parser.add_argument(
        "env", help="section of the settings file that names the two output folders"
    )
    parser.add_argument(
        "--mode", choices=SAVE_MODES, default="append", help="default: %(default)s"
    )
    parser.add_argument(
        "--run-id", help="the id of an earlier run, to restart it (default: a new run)"
    )
    parser.add_argument(
        "--customer-files",
        type=int,
        metavar="N",
        help="default: as many as the data needs",
    )
    options = parser.add_argument_group("departures from the standard rules")
    for flag, description in _SWITCHES.items():
        options.add_argument(flag, action="store_true", help=description)
    options.add_argument(
        "--latest-lines",
        nargs=2,
        metavar=("LINE", "VERSION"),
        help="count only the latest version of each line",
    )
    options.add_argument(
        "--rank-error", type=float, metavar="SHARE", help="allow approximate cut points"
    )
    options.add_argument(
        "--baseline",
        metavar="PATH",
        help="score against the cut points of 'store baseline'",
    )

    parser = common.add_command(
        subparsers,
        "requests",
        requests,
        common.settings_argument,
        common.source_arguments,
    )
    parser.add_argument(
        "--allow",
        nargs=3,
        action="append",
        required=True,
        metavar=("NAME", "PATH", "FORMAT"),
        help="a source of transactions that requests may name",
    )


def segment(arguments: Namespace, spark: SparkSession) -> None:
    """Score every customer in a source and publish the customer and segment tables."""
    segmentation = Segmentation(
        common.column_map_from_args(arguments),
        common.window_from_args(arguments),
        Options(
            **{
                option.name: getattr(arguments, option.name)
                for option in fields(Options)
            }
        ),
        (
            BaselineCutpoints(spark, arguments.baseline).cutpoints()
            if arguments.baseline
            else None
        ),
    )
    job = Job(
        common.source_from_args(arguments),
        segmentation,
        get_environment_outputs(
            load_environments(spark, arguments.settings), arguments.env
        ),
        mode=arguments.mode,
        customer_files=arguments.customer_files,
        run_id=arguments.run_id or new_run_id(),
    )
    job.run(spark)


def requests(arguments: Namespace, spark: SparkSession) -> None:
    """Run the job for each valid row of a request table and log the rejection reasons for invalid rows."""
    sources = {
        name: Source(path, file_format) for name, path, file_format in arguments.allow
    }
    environments = load_environments(spark, arguments.settings)
    report = run_requests(
        common.source_from_args(arguments).read(spark), sources, environments
    )
    status_counts = dict(
        report.select("request_id", "status")
        .distinct()
        .groupBy("status")
        .count()
        .collect()
    )
    log.info("requests by status: %s", status_counts)
    if "failed" in status_counts:
        raise JobFailed(
            f"{status_counts['failed']} requests failed; run the same table again to deliver them"
        )


def main(argv: Sequence[str], spark: SparkSession) -> int:
    """Run a segmentation command in an existing session and return its exit code."""
    parser = ArgumentParser(prog="patronage")
    add_commands(parser.add_subparsers(required=True))
    return common.execute(parser.parse_args(argv), spark)
