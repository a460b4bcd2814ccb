"""Streaming jobs, each started in an empty directory and run until all available source files are processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.operators.scoring import score_customers
from patronage.queries.periods import BASELINE_YEAR, FISCAL_YEAR, REPORTING_YEAR
from patronage.sources.retail import (
    ALL_TILL_COLUMNS,
    BASIC_PURCHASE_COLUMNS,
    PURCHASE_COLUMNS,
    read_transactions,
    read_table_stream,
)
from patronage.sources.scratch import create_scratch_folder
from patronage.sources.tables import Table
from patronage.stores.segments import BaselineCutpoints
from patronage.streaming.customers import StreamingMetrics, StreamingSegments
from patronage.streaming.ingest import TypedIngest
from patronage.streaming.lapses import LapseAlerts
from patronage.streaming.refresh import RollingSegmentation
from patronage.streaming.revenue import DailyRevenue


def _read_purchase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "purchases")


def stream_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate the till export, quarantine invalid entries, and return the typed table."""
    job = TypedIngest(
        spark,
        create_scratch_folder(spark, "ingest").path,
        ALL_TILL_COLUMNS,
        key="entry_no",
    )
    job.catch_up(read_table_stream(spark, data_dir, "till_export"))
    return job.typed()


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each customer's lifetime metrics from the purchase stream."""
    job = StreamingMetrics(spark, create_scratch_folder(spark, "live-metrics").path)
    job.catch_up(
        PURCHASE_COLUMNS.apply(_read_purchase_stream(spark, data_dir), integer_ids=True)
    )
    return job.read()


def stream_segmentation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish both output tables for the last 180 days after each micro-batch and return the final segment table."""
    job = RollingSegmentation(
        spark, create_scratch_folder(spark, "rolling").path, days=180
    )
    job.catch_up(
        PURCHASE_COLUMNS.apply(_read_purchase_stream(spark, data_dir), integer_ids=True)
    )
    _, segments = job.read()
    return segments


def stream_segment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the fiscal year's customers against the stored baseline cut points as their purchases arrive."""
    folder = create_scratch_folder(spark, "live-segments")
    baseline = BaselineCutpoints(spark, (folder / "baseline").path)
    baseline.freeze(read_transactions(spark, data_dir), BASELINE_YEAR)
    job = StreamingSegments(spark, folder.path, FISCAL_YEAR, baseline.cutpoints())
    job.catch_up(
        BASIC_PURCHASE_COLUMNS.apply(
            _read_purchase_stream(spark, data_dir), integer_ids=True
        )
    )
    return job.read()


def stream_segment_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue and buyers per stored baseline segment, with separate totals for late-arriving rows."""
    folder = create_scratch_folder(spark, "daily-revenue")
    scores_table = Table(spark, (folder / "scores").path)
    scores_table.replace(
        score_customers(read_transactions(spark, data_dir), BASELINE_YEAR)
    )
    purchases = _read_purchase_stream(spark, data_dir).filter(
        col("tranx_date") >= REPORTING_YEAR.opens_at
    )
    job = DailyRevenue(spark, folder.path, scores_table.read())
    job.catch_up(
        BASIC_PURCHASE_COLUMNS.apply(
            purchases, keep=["loaded_at"], exact_money=True, integer_ids=True
        )
    )
    return job.read()


def stream_lapse_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert when a customer has been inactive for 90 days, and close it on their next purchase."""
    job = LapseAlerts(spark, create_scratch_folder(spark, "lapses").path)
    job.catch_up(
        BASIC_PURCHASE_COLUMNS.apply(
            _read_purchase_stream(spark, data_dir), exact_money=True, integer_ids=True
        )
    )
    return job.read().withColumnRenamed("track_id", "customer_id")
