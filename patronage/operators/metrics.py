"""Recency, frequency, monetary value, units and latency per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lag, to_date, when

from patronage.operators.totals import merge_totals, totals_to_metrics, to_window_totals
from patronage.operators.windows import DateWindow

# Timestamps of a customer's first and last transactions. Not used in scores or summaries.
TIMESTAMP_COLUMNS = ("min_tranx_date", "max_tranx_date")
# Gaps between purchases are computed across these dimensions and partitioned by all others.
MARKET_DIMENSIONS = ("country", "customer_type")


def compute_metrics(
    transactions: DataFrame,
    window: DateWindow,
    dimensions: Sequence[str] = (),
    *,
    latency: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute metrics for each ``track_id`` and combination of ``dimensions`` with a transaction in the window.

    Uses a single aggregation with a map-side combine, so a hot key shuffles only one row per task.
    Latency requires history from before the window; with ``latency=False``, only the window itself is read.
    ``extra`` aggregates are evaluated over every row read.
    """
    return compute_metrics_from_totals(
        to_window_totals(transactions, window, latency=latency),
        window,
        dimensions,
        extra=extra,
    )


def compute_metrics_from_totals(
    totals: DataFrame,
    window: DateWindow,
    dimensions: Sequence[str] = (),
    *,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute the same metrics as ``compute_metrics`` from totals clipped to the window.

    Each totals row inside the window must span at most one day.
    """
    keys = ["track_id", *dimensions]
    if "previous_at" in totals.columns and any(
        name in MARKET_DIMENSIONS for name in dimensions
    ):
        if extra:
            raise ValueError(
                "extra aggregates cannot be combined with latency across markets"
            )
        return totals_to_metrics(
            _merge_across_markets(totals, keys), window, dimensions
        )
    return totals_to_metrics(merge_totals(totals, keys, *extra), window, dimensions)


def _merge_across_markets(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge totals and compute latency, attributing each gap to the market of the later purchase.

    Only the first purchase of a day can end a gap, so before sorting, each market is pre-aggregated to one row per
    day plus one for all earlier history. A customer's partition size is then bounded by days, not by row count.
    """
    market_cols = [name for name in MARKET_DIMENSIONS if name in keys]
    partition_cols = [name for name in keys if name not in market_cols]
    daily_df = merge_totals(totals, [*keys, to_date("last_at").alias("day")])
    event_ts = coalesce("first_at", "previous_at")
    gap = datediff(
        "day",
        lag(event_ts).over(
            Window.partitionBy(*partition_cols).orderBy(event_ts, *market_cols)
        ),
    )
    daily_df = daily_df.withColumn(
        "gap", coalesce(gap, when(col("row_count") > 1, 0))
    ).drop("previous_at")
    return merge_totals(daily_df, keys, F.sum("gap").alias("total_latency"))
