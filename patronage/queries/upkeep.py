"""Tables maintained across runs. Each query populates an empty table and reads it back."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.concurrency import map_concurrently
from patronage.functions.scores import LABELS, METRICS, SCORES
from patronage.operators.metrics import compute_metrics
from patronage.operators.panel import MetricsPanel
from patronage.operators.scoring import score_with_cutpoints, score_customers
from patronage.operators.windows import DateWindow
from patronage.queries.periods import REPORTING_YEAR
from patronage.sources.retail import (
    ALL_TILL_COLUMNS,
    BASIC_PURCHASE_COLUMNS,
    PURCHASE_COLUMNS,
    read_table,
    read_transactions,
)
from patronage.sources.scratch import create_scratch_folder
from patronage.stores.amendments import CorrectedLines, compare_segments
from patronage.stores.purchases import PurchaseStore
from patronage.stores.quarantine import QuarantineStore
from patronage.stores.running_metrics import RunningMetrics
from patronage.stores.segments import (
    BaselineCutpoints,
    CurrentSegments,
    SnapshotHistory,
)

FIRST_QUARTER = DateWindow(date(2025, 1, 1), date(2025, 3, 31))
RUN_END_DATES = (
    date(2024, 6, 30),
    date(2024, 12, 31),
    date(2024, 9, 30),
    date(2024, 12, 31),
)


def _split_into_batches(purchases: DataFrame, *boundaries: date) -> list[DataFrame]:
    """Split purchases by ``loaded_at``: before the first boundary, between adjacent ones, and from the last onward."""
    loaded_at = col("loaded_at")
    range_filters = [
        (loaded_at >= start) & (loaded_at < end) for start, end in pairwise(boundaries)
    ]
    return [
        purchases.filter(cond)
        for cond in (
            loaded_at < boundaries[0],
            *range_filters,
            loaded_at >= boundaries[-1],
        )
    ]


def source_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the till export as accepted and quarantined entries, and return each entry's validation result."""
    store = QuarantineStore(
        spark, create_scratch_folder(spark, "screened").path, key="entry_no"
    )
    store.load(read_table(spark, data_dir, "till_export"), ALL_TILL_COLUMNS)
    return store.verdicts()


def purchase_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into the purchase store, replay the first, and return a monthly summary."""
    first_batch, second_batch = _split_into_batches(
        read_table(spark, data_dir, "purchases"), date(2025, 1, 1)
    )
    store = PurchaseStore(spark, create_scratch_folder(spark, "purchases").path)
    for batch in (first_batch, second_batch, first_batch):
        store.upsert(batch)
    return store.monthly_summary()


def incremental_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge four batches, replaying one of them, into the stored metrics for the first quarter of 2025."""
    boundaries = (date(2025, month, 1) for month in (1, 2, 3))
    batches = _split_into_batches(read_table(spark, data_dir, "purchases"), *boundaries)
    store = RunningMetrics(
        spark, create_scratch_folder(spark, "metrics").path, FIRST_QUARTER
    )
    for batch_id in (1, 2, 2, 3, 4):
        store.merge(
            batch_id, PURCHASE_COLUMNS.apply(batches[batch_id - 1], integer_ids=True)
        )
    return store.metrics()


def amendment_restatement(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Store purchase lines with corrections and voids applied, and return each customer's segment before and after."""
    store = CorrectedLines(spark, create_scratch_folder(spark, "corrected").path)
    store.restate(
        read_table(spark, data_dir, "purchases"),
        read_table(spark, data_dir, "purchase_amendments"),
    )

    def compute_scores(lines: DataFrame) -> DataFrame:
        return score_customers(
            BASIC_PURCHASE_COLUMNS.apply(lines, integer_ids=True), window
        )

    old_scores, new_scores = map_concurrently(
        spark, compute_scores, [store.lines_before(), store.lines()]
    )
    return compare_segments(old_scores, new_scores)


def current_segment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three 180-day runs out of order, replay one, and return each customer's current segment."""
    windows = [DateWindow.ending(end, 180) for end in RUN_END_DATES]
    panel = MetricsPanel(read_transactions(spark, data_dir), windows)
    store = CurrentSegments(spark, create_scratch_folder(spark, "current").path)
    for window in windows:
        store.upsert(panel.scored_rows([window]))
    return store.read()


def monthly_segment_snapshots(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Backfill every customer's metrics and labels as of the first of each month in the window."""
    history = SnapshotHistory(spark, create_scratch_folder(spark, "snapshots").path)
    history.take(read_transactions(spark, data_dir), window.month_starts())
    return history.read()


def frozen_cutpoint_scores(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Store the prior-year cut points and score the window's customers against them."""
    transactions = read_transactions(spark, data_dir)
    baseline = BaselineCutpoints(spark, create_scratch_folder(spark, "baseline").path)
    baseline.freeze(transactions, window.year_earlier())
    scored = score_with_cutpoints(
        compute_metrics(transactions, window, latency=False), baseline.cutpoints()
    )
    return scored.select("track_id", *METRICS, *SCORES, *LABELS)
