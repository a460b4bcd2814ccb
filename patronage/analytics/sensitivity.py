"""Sensitivity of segments to refunds and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, posexplode, zeroifnull

from patronage.analytics.history import compute_segment_migration
from patronage.functions.constants import constant_array
from patronage.operators.ids import filter_identified
from patronage.operators.panel import MetricsPanel
from patronage.operators.windows import DateWindow


@dataclass(frozen=True)
class _RefundExcludingWindow(DateWindow):
    """A window that excludes negative amounts."""

    def contains(self, time_col: str = "tranx_date") -> Column:
        return super().contains(time_col) & (zeroifnull("amount") >= 0)


@dataclass(frozen=True)
class _AsOfWindow(DateWindow):
    """A window that includes only rows loaded by ``days_waited`` days after it closes."""

    days_waited: int = 0

    def contains(self, time_col: str = "tranx_date") -> Column:
        return super().contains(time_col) & (
            col("loaded_at") <= self.closes_at + timedelta(self.days_waited)
        )


def measure_refund_impact(transactions: DataFrame, window: DateWindow) -> DataFrame:
    """Return the sub-segment transitions caused by excluding refunds, in the schema of ``compute_segment_migration``.

    Refunds count as regular transactions: they lower monetary value but improve recency and frequency.
    """
    return compute_segment_migration(
        transactions, window, _RefundExcludingWindow(**asdict(window))
    )


def measure_late_data_impact(
    transactions: DataFrame,
    window: DateWindow,
    wait_days: Sequence[int] = (0, 1, 7, 30, 90),
) -> DataFrame:
    """Measure the error of runs started ``wait_days`` after the window, to help decide how long to wait for late data.

    Of the identified ``customers`` in the complete data, count those still missing according to ``loaded_at`` and
    those assigned a different sub-segment. ``settled_share`` is the share that already has its final label.
    """
    windows = [
        *(_AsOfWindow(**asdict(window), days_waited=days) for days in wait_days),
        window,
    ]
    exploded_waits = posexplode(constant_array(wait_days, "int")).alias(
        "view", "days_waited"
    )
    customers = filter_identified(
        MetricsPanel(transactions, windows).side_by_side(windows)
    ).select("*", exploded_waits)

    early_label = get("labels", "view")
    final_label = get("labels", len(wait_days))
    early_rows = get("metrics", "view")["frequency"]
    final_rows = get("metrics", len(wait_days))["frequency"]
    return customers.groupBy("days_waited").agg(
        count("*").alias("customers"),
        F.sum(final_rows - zeroifnull(early_rows)).alias("missing_rows"),
        count_if(early_label.isNull()).alias("missing_customers"),
        count_if(early_label != final_label).alias("mislabelled_customers"),
        (count_if(early_label == final_label) / count("*")).alias("settled_share"),
    )
