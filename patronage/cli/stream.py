"""The ``stream`` commands: run streaming jobs over files arriving in a folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from patronage.cli import common
from patronage.cli.common import add_command
from patronage.stores.segments import BaselineCutpoints, CurrentSegments
from patronage.streaming.base import StreamingJob
from patronage.streaming.customers import StreamingMetrics, StreamingSegments
from patronage.streaming.ingest import TypedIngest
from patronage.streaming.lapses import LapseAlerts
from patronage.streaming.refresh import RollingSegmentation
from patronage.streaming.revenue import DailyRevenue


def add_commands(subparsers: common.Commands) -> None:
    jobs = subparsers.add_parser(
        "stream", help="Follow a folder of arriving files."
    ).add_subparsers(required=True)
    shared_args = (
        common.folder_argument,
        common.source_arguments,
        common.columns_argument,
        _add_stream_arguments,
    )

    add_command(jobs, "ingest", ingest, *shared_args).add_argument(
        "--key", required=True, help="the entry's id column"
    )
    add_command(jobs, "metrics", metrics, *shared_args)
    add_command(jobs, "refresh", refresh, *shared_args).add_argument(
        "--days", required=True, type=int
    )
    add_command(
        jobs, "segments", segments, *shared_args, common.date_arguments
    ).add_argument(
        "--baseline", required=True, metavar="PATH", help="folder of 'store baseline'"
    )
    add_command(jobs, "revenue", revenue, *shared_args).add_argument(
        "--segments", required=True, metavar="PATH", help="folder of 'store segments'"
    )
    add_command(jobs, "lapses", lapses, *shared_args)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema",
        required=True,
        metavar="DDL",
        help="the files' columns, as in 'id bigint, ...'",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes' (default: catch up, then stop)",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        metavar="N",
        help="default: %(default)s",
    )


def _read_file_stream(arguments: Namespace, spark: SparkSession) -> DataFrame:
    source = replace(common.source_from_args(arguments), schema=arguments.schema)
    return source.stream(spark, files_per_batch=arguments.files_per_batch)


def _run_streaming_job(
    job: StreamingJob, arguments: Namespace, **mapping_options
) -> None:
    transactions = common.column_map_from_args(arguments).apply(
        _read_file_stream(arguments, job.spark), integer_ids=True, **mapping_options
    )
    job.start(transactions, arguments.every).awaitTermination()


def ingest(arguments: Namespace, spark: SparkSession) -> None:
    """Append each raw record exactly once to either the typed table or the quarantine table."""
    job = TypedIngest(
        spark, arguments.folder, common.column_map_from_args(arguments), arguments.key
    )
    job.start(_read_file_stream(arguments, spark), arguments.every).awaitTermination()


def metrics(arguments: Namespace, spark: SparkSession) -> None:
    """Incrementally update each customer's lifetime metrics."""
    _run_streaming_job(StreamingMetrics(spark, arguments.folder), arguments)


def refresh(arguments: Namespace, spark: SparkSession) -> None:
    """Republish the customer and segment tables for a rolling date window after each micro-batch."""
    dimensions = common.column_map_from_args(arguments).dimensions
    _run_streaming_job(
        RollingSegmentation(spark, arguments.folder, arguments.days, dimensions),
        arguments,
    )


def segments(arguments: Namespace, spark: SparkSession) -> None:
    """Rescore the customers that each batch touches against frozen cut points."""
    window = common.window_from_args(arguments)
    _run_streaming_job(
        StreamingSegments(
            spark,
            arguments.folder,
            window,
            BaselineCutpoints(spark, arguments.baseline).cutpoints(),
        ),
        arguments,
    )


def revenue(arguments: Namespace, spark: SparkSession) -> None:
    """Aggregate daily revenue and buyers per value segment. Input files must have a loaded_at column."""
    job = DailyRevenue(
        spark, arguments.folder, CurrentSegments(spark, arguments.segments).read()
    )
    _run_streaming_job(job, arguments, keep=["loaded_at"], exact_money=True)


def lapses(arguments: Namespace, spark: SparkSession) -> None:
    """Maintain alerts for customers who have been inactive for 90 days."""
    _run_streaming_job(
        LapseAlerts(spark, arguments.folder), arguments, exact_money=True
    )
