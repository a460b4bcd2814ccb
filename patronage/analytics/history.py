"""Customer segment snapshots, history and migration over time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    element_at,
    get,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    trunc,
    when,
    zeroifnull,
)

from patronage.errors import InvalidParameters
from patronage.functions.constants import constant_array
from patronage.functions.money import exact_total, money_total
from patronage.functions.scores import (
    ABSENT,
    LABELS,
    METRICS,
    Scores,
    label_or_fallback,
)
from patronage.operators.ids import filter_identified, with_string_id
from patronage.operators.panel import MetricsPanel
from patronage.operators.windows import DateWindow, get_latest_epoch_day


def _snapshot_windows(end_dates: Sequence[date], days: int) -> list[DateWindow]:
    if not end_dates:
        raise InvalidParameters("snapshots need at least one end date")
    return [DateWindow.ending(end, days) for end in sorted(end_dates)]


def snapshots(
    transactions: DataFrame, end_dates: Sequence[date], days: int = 365
) -> DataFrame:
    """Compute each identified customer's metrics and labels over the ``days`` before each end date.

    Each snapshot matches a separate run for its window, but the transactions are scanned only once.
    """
    windows = _snapshot_windows(end_dates, days)
    scored = MetricsPanel(transactions, windows).scored_rows(windows)
    return filter_identified(scored).select("end_date", "track_id", *METRICS, *LABELS)


def build_label_history(
    transactions: DataFrame, end_dates: Sequence[date], days: int = 365
) -> DataFrame:
    """Return each customer's sub-segments across ``snapshots`` as a ``labels`` array, with nulls where absent."""
    windows = _snapshot_windows(end_dates, days)
    return filter_identified(
        MetricsPanel(transactions, windows).side_by_side(windows)
    ).select("track_id", "labels")


def spells(label_history: DataFrame, end_dates: Sequence[date]) -> DataFrame:
    """Convert ``build_label_history`` output to SCD Type 2 rows, one per consecutive run in the same sub-segment.

    A run ends if the customer is absent from a snapshot. ``valid_to`` is the next snapshot's date, or null if none.
    """
    label_at = partial(get, "labels")
    date_at = partial(get, constant_array(sorted(end_dates), "date"))

    def is_change(index: Column) -> Column:
        """Check for a label change. Out-of-bounds labels are null, so every run starts and stops at a change."""
        return ~label_at(index).eqNullSafe(label_at(index - 1))

    def build_interval(start: Column, position: Column) -> Column:
        stop = element_at("changes", array_position("changes", start).cast("int") + 1)
        return struct(
            date_at(start).alias("valid_from"),
            date_at(stop).alias("valid_to"),
            label_at(start).alias("sub_segments"),
            label_at(get("starts", position - 1)).alias("previous_sub_segments"),
            (stop - start).alias("snapshot_count"),
        )

    return (
        label_history.withColumn(
            "changes", F.filter(sequence(lit(0), size("labels")), is_change)
        )
        .withColumn(
            "starts", F.filter("changes", lambda index: label_at(index).isNotNull())
        )
        .select("track_id", inline(transform("starts", build_interval)))
    )


def compute_segment_migration(
    transactions: DataFrame, from_window: DateWindow, to_window: DateWindow
) -> DataFrame:
    """Compute the customer count and change in monetary value for each transition between sub-segments.

    Each window has its own cut points. A customer who is not scored in a window is labelled ``Absent`` for it.
    """
    from_label, to_label = (
        coalesce(col("labels")[index], lit(ABSENT)) for index in (0, 1)
    )
    from_value, to_value = (
        zeroifnull(col("metrics")[index]["monetary_value"]) for index in (0, 1)
    )
    transitions = (
        filter_identified(
            MetricsPanel(transactions, [from_window, to_window]).side_by_side(
                [from_window, to_window]
            )
        )
        .groupBy(from_label.alias("from_label"), to_label.alias("to_label"))
        .agg(
            count("*").alias("customers"),
            exact_total(to_value - from_value).alias("monetary_change"),
        )
    )
    share = col("customers") / F.sum("customers").over(Window.partitionBy("from_label"))
    return transitions.select(
        "from_label", "to_label", "customers", share.alias("share"), "monetary_change"
    )


def compare_lookback_windows(
    transactions: DataFrame, lookback_days: Sequence[int] = (30, 90, 365)
) -> DataFrame:
    """Return one row per customer with frequency, monetary value and RFM score columns for each lookback window."""
    end_day = get_latest_epoch_day(transactions)
    windows = [DateWindow.ending_on_day(end_day, days) for days in lookback_days]

    # The windows share an end date, so a customer's recency is the same in every window that includes them.
    columns = [
        windows[0].end_date.alias("end_date"),
        array_min("metrics.recency").alias("recency"),
    ]
    for index, days in enumerate(lookback_days):
        metrics = col("metrics")[index]
        columns += [
            zeroifnull(metrics["frequency"]).alias(f"frequency_{days}"),
            metrics["monetary_value"].alias(f"monetary_value_{days}"),
            col("labels")[index].alias(f"rfm_score_{days}"),
        ]
    return filter_identified(
        MetricsPanel(transactions, windows).side_by_side(windows, Scores.code)
    ).select("track_id", *columns)


def revenue_by_prior_label(
    sales: DataFrame, label_history: DataFrame, end_dates: Sequence[date]
) -> DataFrame:
    """Compute monthly revenue by the buyer's latest ``build_label_history`` label strictly before the purchase.

    Purchases are pre-aggregated by customer and month, so a hot key contributes only a few rows to the join.
    """
    timestamp = col("tranx_date")
    newest_first = reversed(list(enumerate(sorted(end_dates))))
    snapshot = coalesce(
        *(when(timestamp > lit(end), index) for index, end in newest_first)
    ).alias("snapshot")
    spending = sales.groupBy(
        "track_id", snapshot, trunc(timestamp, "month").alias("tranx_month")
    ).agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
    label = label_or_fallback(col("track_id"), get("labels", "snapshot"))
    # Force a sort-merge join: Spark sizes every array as one element and would broadcast far more than it estimates.
    return (
        with_string_id(spending)
        .join(label_history.hint("merge"), "track_id", "left")
        .groupBy("tranx_month", label.alias("prior_label"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("track_id").alias("customers"),
            money_total("amount").alias("amount"),
        )
    )
