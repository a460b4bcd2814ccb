"""Queries for the individual steps of the segmentation pipeline."""

from pyspark.sql import DataFrame, SparkSession

from patronage.analytics.baskets import compute_basket_metrics
from patronage.analytics.coverage import compute_window_coverage
from patronage.functions.scores import LABELS, METRICS, SCORES
from patronage.operators.cutpoints import build_cutpoint_table
from patronage.operators.gaps import with_gaps
from patronage.operators.ids import filter_identified, with_string_id
from patronage.operators.mapping import ColumnMap
from patronage.operators.metrics import TIMESTAMP_COLUMNS, compute_metrics
from patronage.operators.scoring import score
from patronage.operators.summary import summarize_cells
from patronage.operators.windows import DateWindow, LastDays
from patronage.plans.segmentation import build_segment_table
from patronage.queries.periods import REPORTING_YEAR, get_scored_customers
from patronage.sources.retail import (
    ALL_TILL_COLUMNS,
    MARKET_PURCHASE_COLUMNS,
    PRODUCT_PURCHASE_COLUMNS,
    PURCHASE_COLUMNS,
    read_table,
    read_transactions,
)
from patronage.sources.scratch import materialize


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the all-string till export to the standard eight-column schema, converting malformed values to null."""
    return ALL_TILL_COLUMNS.apply(read_table(spark, data_dir, "till_export"))


def window_coverage(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Count included and excluded rows and customers for the given window and for the last 90 days."""
    transactions = read_transactions(spark, data_dir)
    return compute_window_coverage(
        transactions, {"dates": window, "days": LastDays(90).resolve(transactions)}
    )


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase row with the calendar days since the customer's previous purchase."""
    transactions = PURCHASE_COLUMNS.apply(
        read_table(spark, data_dir, "purchases"), keep=["line_id"], integer_ids=True
    )
    gaps = with_gaps(
        transactions.select("line_id", "track_id", "tranx_date"), tie_break=["line_id"]
    )
    return with_string_id(gaps)


def product_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase row with the calendar days since the customer last bought the same product."""
    purchases = read_table(spark, data_dir, "purchases")
    transactions = PRODUCT_PURCHASE_COLUMNS.apply(
        purchases, keep=["line_id"], integer_ids=True
    )
    keys = ["track_id", "product"]
    return with_string_id(
        with_gaps(
            transactions.select("line_id", *keys, "tranx_date"),
            keys,
            tie_break=["line_id"],
        )
    )


def customer_metrics(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value, units and latency."""
    return compute_metrics(read_transactions(spark, data_dir, PURCHASE_COLUMNS), window)


def metric_cutpoints(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute exact quintile cut points for the three RFM metrics."""
    metrics = compute_metrics(read_transactions(spark, data_dir), window, latency=False)
    return build_cutpoint_table(materialize(metrics.select(*METRICS)))


def rfm_scores(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's R, F and M scores, composite scores and value segment."""
    derived_columns = ("rfm_score", "rfm_score_avg", "final_rfm_score", "segments")
    return get_scored_customers(spark, data_dir, window).select(
        "track_id", *METRICS, *SCORES, *derived_columns
    )


def sub_segment_labels(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's RFM score code, value segment and sub-segment label."""
    return get_scored_customers(spark, data_dir, window).select("track_id", *LABELS)


def _build_segment_summary(
    spark: SparkSession, data_dir: str, window: DateWindow, columns: ColumnMap
) -> DataFrame:
    return build_segment_table(
        read_transactions(spark, data_dir, columns), window, columns.dimensions
    )


def segment_summary(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute customer counts, ranges, means and totals per value segment and sub-segment."""
    return _build_segment_summary(spark, data_dir, window, PURCHASE_COLUMNS)


def segment_summary_by_product(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Summarize segments by product, scoring customer-product pairs against shared cut points."""
    return _build_segment_summary(spark, data_dir, window, PRODUCT_PURCHASE_COLUMNS)


def segment_summary_by_market(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Summarize segments by country and customer type."""
    return _build_segment_summary(spark, data_dir, window, MARKET_PURCHASE_COLUMNS)


def _build_cell_summary(
    spark: SparkSession, data_dir: str, window: DateWindow, columns: ColumnMap
) -> DataFrame:
    metrics = compute_metrics(
        read_transactions(spark, data_dir, columns),
        window,
        columns.dimensions,
        latency=False,
    )
    return summarize_cells(score(metrics.drop(*TIMESTAMP_COLUMNS)), columns.dimensions)


def score_cell_summary(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute customer counts and totals for each non-empty cell of the 5 x 5 x 5 score grid."""
    return _build_cell_summary(spark, data_dir, window, PURCHASE_COLUMNS)


def score_cell_summary_by_product(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Summarize the score grid by product, scoring customer-product pairs against shared cut points."""
    return _build_cell_summary(spark, data_dir, window, PRODUCT_PURCHASE_COLUMNS)


def average_basket_size(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's sub-segment, mean value per row and per receipt, and mean units per receipt."""
    purchases = read_table(spark, data_dir, "purchases")
    baskets = compute_basket_metrics(
        PURCHASE_COLUMNS.apply(purchases, keep=["receipt_id"], integer_ids=True), window
    )
    return filter_identified(score(baskets.drop(*TIMESTAMP_COLUMNS))).select(
        "track_id",
        "sub_segments",
        "frequency",
        "receipts",
        "monetary_value",
        "total_orders",
        "avg_basket_value",
        "avg_receipt_value",
        "avg_receipt_units",
    )
