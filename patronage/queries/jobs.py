"""Queries that run the job end to end through its CLI and read back the published tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from patronage.cli import segment
from patronage.cli.common import EXIT_OK
from patronage.errors import JobFailed
from patronage.functions.scores import LABELS, METRICS
from patronage.operators.mapping import ColumnMap
from patronage.operators.windows import DateWindow
from patronage.plans.outputs import Outputs
from patronage.plans.requests import run_requests
from patronage.queries.periods import REPORTING_YEAR
from patronage.sources.readers import Source
from patronage.sources.retail import (
    MARKET_PURCHASE_COLUMNS,
    PRODUCT_PURCHASE_COLUMNS,
    PURCHASE_COLUMNS,
    TILL_COLUMNS,
    read_table,
    get_table_source,
)
from patronage.sources.scratch import create_scratch_folder

RECEIPT_COLUMNS = ColumnMap(
    {"receipt_id": "track_id", "tranx_date": "tranx_date", "gross_amount": "amount"}
)
FIRST_HALF = DateWindow(date(2024, 1, 1), date(2024, 6, 30))
SECOND_HALF = DateWindow(date(2024, 7, 1), date(2024, 12, 31))


class Sandbox:
    """An isolated environment with empty output directories for running the ``segment`` command on one source."""

    ENVIRONMENT = "dev"

    def __init__(self, spark: SparkSession, source: Source, columns: ColumnMap):
        self.spark = spark
        self.source = source
        self.columns = columns
        self.folder = create_scratch_folder(spark, "job")
        self.outputs = Outputs.under(self.folder.path)
        self.settings = self.folder / "environments.ini"
        self.settings.write_text(
            f"[{self.ENVIRONMENT}]\n"
            f"customers_dir = {self.outputs.customers_dir}\n"
            f"segments_dir = {self.outputs.segments_dir}\n"
        )

    def run(
        self, window: DateWindow, *extra_args: str, expect: int = EXIT_OK
    ) -> Sandbox:
        cli_options = {
            "--settings": self.settings.path,
            "--source": self.source.path,
            "--format": self.source.format,
            "--columns": self.columns.to_json(),
            "--start-date": window.start,
            "--end-date": window.end,
        }
        argv = [
            "segment",
            self.ENVIRONMENT,
            *(f"{name}={value}" for name, value in cli_options.items()),
            *extra_args,
        ]
        if (exit_code := segment.main(argv, self.spark)) != expect:
            raise JobFailed(
                f"the job ended with status {exit_code} instead of {expect}; the log has the cause"
            )
        return self

    def customers(self) -> DataFrame:
        return self.outputs.read_customers(self.spark, self.columns).drop("run_id")

    def segments(self) -> DataFrame:
        return self.outputs.read_segments(self.spark, self.columns).drop("run_id")


def _create_purchases_sandbox(
    spark: SparkSession, data_dir: str, columns: ColumnMap = PURCHASE_COLUMNS
) -> Sandbox:
    return Sandbox(spark, get_table_source(data_dir, "purchases"), columns)


def segmentation_job_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for the reporting year and return the published customer table."""
    return _create_purchases_sandbox(spark, data_dir).run(REPORTING_YEAR).customers()


def segmentation_job_last_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job for the last 90 days, overriding the given dates, and return the published segment table."""
    ignored_window = DateWindow(date(2023, 1, 1), date(2023, 6, 30))
    return (
        _create_purchases_sandbox(spark, data_dir)
        .run(ignored_window, "--days=90")
        .segments()
    )


def segmentation_job_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with a product dimension and return the published scores per customer and product."""
    return (
        _create_purchases_sandbox(spark, data_dir, PRODUCT_PURCHASE_COLUMNS)
        .run(REPORTING_YEAR)
        .customers()
    )


def segmentation_job_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with country and customer type dimensions and return one row per customer and market."""
    return (
        _create_purchases_sandbox(spark, data_dir, MARKET_PURCHASE_COLUMNS)
        .run(REPORTING_YEAR)
        .customers()
    )


def segmentation_job_by_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job keyed by receipt instead of customer, with no optional columns, and return the segment table."""
    return (
        _create_purchases_sandbox(spark, data_dir, RECEIPT_COLUMNS)
        .run(REPORTING_YEAR)
        .segments()
    )


def segmentation_job_text_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on the all-string till export, including malformed values, and return the customer table."""
    return (
        Sandbox(spark, get_table_source(data_dir, "till_export"), TILL_COLUMNS)
        .run(REPORTING_YEAR)
        .customers()
    )


def segmentation_job_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three runs to the same outputs, the last two identical, and count the copies of each customer row."""
    history = (
        _create_purchases_sandbox(spark, data_dir)
        .run(FIRST_HALF)
        .run(SECOND_HALF)
        .run(SECOND_HALF)
        .customers()
    )
    key_columns = ["end_date", "track_id", "start_date"]
    value_columns = [*METRICS, *LABELS]
    return (
        history.groupBy(*key_columns, *value_columns)
        .agg(count("*").alias("copies"), count_distinct("uid").alias("distinct_uids"))
        .select(*key_columns, "copies", "distinct_uids", *value_columns)
    )


def segmentation_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and run each row of run_requests, returning totals per value segment or the reason there are none."""
    folder = create_scratch_folder(spark, "requests")
    environments = {
        name: Outputs.under((folder / name).path) for name in ("dev", "prod")
    }
    sources = {
        name: get_table_source(data_dir, name) for name in ("purchases", "till_export")
    }
    return run_requests(
        read_table(spark, data_dir, "run_requests"), sources, environments
    )
