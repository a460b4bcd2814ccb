"""The ``store`` commands: update a persisted table from one input batch or one run."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from patronage.cli import common
from patronage.cli.common import (
    add_command,
    columns_argument,
    date_arguments,
    window_arguments,
)
from patronage.operators.scoring import score_customers
from patronage.operators.windows import parse_date
from patronage.stores.amendments import CorrectedLines
from patronage.stores.purchases import PurchaseStore
from patronage.stores.quarantine import QuarantineStore
from patronage.stores.running_metrics import RunningMetrics
from patronage.stores.segments import (
    BaselineCutpoints,
    CurrentSegments,
    SnapshotHistory,
)


def add_commands(subparsers: common.Commands) -> None:
    tables = subparsers.add_parser(
        "store", help="Bring a maintained table up to date."
    ).add_subparsers(required=True)
    raw_args = (common.folder_argument, common.source_arguments)
    mapped_args = (*raw_args, columns_argument)

    add_command(tables, "screened", screened, *mapped_args).add_argument(
        "--key", required=True, help="the entry's id column"
    )
    add_command(tables, "purchases", purchases, *raw_args)
    add_command(tables, "corrected", corrected, *raw_args).add_argument(
        "--purchases",
        required=True,
        metavar="PATH",
        help="folder of the purchase store",
    )
    add_command(tables, "metrics", metrics, *mapped_args, date_arguments).add_argument(
        "--delivery", required=True, type=int, help="the delivery's number"
    )
    add_command(tables, "baseline", baseline, *mapped_args, window_arguments)
    add_command(tables, "segments", segments, *mapped_args, window_arguments)
    add_command(tables, "snapshots", snapshots, *mapped_args).add_argument(
        "--as-of",
        required=True,
        nargs="+",
        metavar="YYYY-MM-DD",
        help="the snapshots' end dates",
    )


def screened(arguments: Namespace, spark: SparkSession) -> None:
    """Load valid raw records into a typed table and quarantine invalid ones with their validation errors."""
    column_map = common.column_map_from_args(arguments)
    QuarantineStore(spark, arguments.folder, arguments.key).load(
        common.source_from_args(arguments).read(spark), column_map
    )


def purchases(arguments: Namespace, spark: SparkSession) -> None:
    """Upsert a batch into the month-partitioned table of current line items."""
    PurchaseStore(spark, arguments.folder).upsert(
        common.source_from_args(arguments).read(spark)
    )


def corrected(arguments: Namespace, spark: SparkSession) -> None:
    """Apply amendments from a source to the current line items and save the result."""
    line_items = PurchaseStore(spark, arguments.purchases).lines()
    CorrectedLines(spark, arguments.folder).restate(
        line_items, common.source_from_args(arguments).read(spark)
    )


def metrics(arguments: Namespace, spark: SparkSession) -> None:
    """Merge a numbered batch into the stored customer metrics, skipping it if already merged."""
    store = RunningMetrics(spark, arguments.folder, common.window_from_args(arguments))
    store.merge(arguments.delivery, common.load_transactions(arguments, spark))


def baseline(arguments: Namespace, spark: SparkSession) -> None:
    """Save a date window's cut points as the baseline for scoring later periods."""
    BaselineCutpoints(spark, arguments.folder).freeze(
        *common.load_transactions_and_window(arguments, spark)
    )


def segments(arguments: Namespace, spark: SparkSession) -> None:
    """Score the customers in a date window and upsert the results into the current segments table."""
    CurrentSegments(spark, arguments.folder).upsert(
        score_customers(*common.load_transactions_and_window(arguments, spark))
    )


def snapshots(arguments: Namespace, spark: SparkSession) -> None:
    """Create or overwrite a snapshot of customer scores for each as-of date, using a 365-day lookback."""
    end_dates = [parse_date(text, "end date") for text in arguments.as_of]
    SnapshotHistory(spark, arguments.folder).take(
        common.load_transactions(arguments, spark), end_dates
    )
