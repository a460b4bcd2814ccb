"""Mergeable partial aggregates ("totals") of transactions.

A totals row summarizes any set of transactions with non-null timestamps. Merging two rows gives the totals of
their union, so the same functions serve map-side aggregation, persisted state, streaming state and account re-keying.

Latency can be computed from totals without sorting. The gaps between a customer's transactions sum to the days from
the last transaction before the window (or, if there is none, the first inside it) to the last inside it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, isnull, when
from pyspark.sql.types import DecimalType

from patronage.functions.money import MONEY_TYPE, round_to_cents
from patronage.operators.windows import DateWindow

# The aggregate function that merges each totals column. "orders" is present only if the source has it, and
# "previous_at", the latest timestamp before the window, only if latency was requested.
MERGE_FUNCTIONS = {
    "row_count": F.sum,
    "first_at": F.min,
    "last_at": F.max,
    "amount": F.sum,
    "orders": F.sum,
    "previous_at": F.max,
}


def to_row_totals(transactions: DataFrame) -> DataFrame:
    """Convert each transaction with a non-null timestamp to its own totals row."""
    dated_df = transactions.filter("tranx_date IS NOT NULL")
    totals = dated_df.selectExpr(
        "*", "1L AS row_count", "tranx_date AS first_at", "tranx_date AS last_at"
    )
    return totals.drop("tranx_date")


def merge_totals(
    totals: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Merge totals into one row per key, also computing any ``extra_aggs``."""
    agg_exprs = (
        merge_fn(name).alias(name)
        for name, merge_fn in MERGE_FUNCTIONS.items()
        if name in totals.columns
    )
    return totals.groupBy(*keys).agg(*agg_exprs, *extra_aggs)


def clip_totals(totals: DataFrame, window: DateWindow, *, latency: bool) -> DataFrame:
    """Filter totals rows to a window. No input row may span a window boundary.

    With ``latency``, rows before the window are retained with only their last timestamp, as ``previous_at``.
    Without it, both bounds are plain filters, which Spark pushes down to the scan.
    """
    if not latency:
        return totals.filter(window.contains("last_at"))
    last_at = col("last_at")
    in_window = last_at >= window.opens_at
    measures = {
        name: when(in_window, col(name))
        for name in MERGE_FUNCTIONS
        if name in totals.columns
    }
    return totals.filter(last_at <= window.closes_at).withColumns(
        {**measures, "previous_at": when(~in_window, last_at)}
    )


def to_window_totals(
    transactions: DataFrame, window: DateWindow, *, latency: bool
) -> DataFrame:
    """Return one totals row for each transaction that contributes to the window's metrics."""
    return clip_totals(to_row_totals(transactions), window, latency=latency)


def has_decimal_amount(df: DataFrame) -> bool:
    return isinstance(df.schema["amount"].dataType, DecimalType)


def build_metric_columns(
    totals: Mapping[str, Column], window: DateWindow, *, exact_money: bool
) -> dict[str, Column]:
    """Build the metric column expressions from a customer's merged totals.

    Transactions with a null ``track_id`` are aggregated like any other customer's, but their frequency is 0.
    """
    row_count = totals["row_count"]
    first_at = totals["first_at"]
    last_at = totals["last_at"]
    metrics = {
        "frequency": when(isnull("track_id"), 0).otherwise(row_count),
        "min_tranx_date": first_at,
        "max_tranx_date": last_at,
        "recency": datediff(window.end_date, last_at),
        "monetary_value": (
            totals["amount"].cast(MONEY_TYPE)
            if exact_money
            else round_to_cents(totals["amount"])
        ),
    }
    if "orders" in totals:
        metrics["total_orders"] = totals["orders"]
    metrics |= {"start_date": window.start_date, "end_date": window.end_date}
    if "previous_at" in totals:
        latency_start = coalesce(totals["previous_at"], when(row_count > 1, first_at))
        metrics["total_latency"] = datediff(last_at, latency_start).cast("bigint")
    return metrics


def totals_to_metrics(
    totals: DataFrame, window: DateWindow, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Convert totals merged by ``track_id`` and ``dimensions`` to metrics, followed by any passthrough columns.

    Keys with no transactions in the window are dropped.
    """
    totals_columns = {
        name: col(name) for name in MERGE_FUNCTIONS if name in totals.columns
    }
    metrics = build_metric_columns(
        totals_columns, window, exact_money=has_decimal_amount(totals)
    )
    passthrough_columns = [
        name
        for name in totals.columns
        if name not in {"track_id", *dimensions, *totals_columns}
    ]
    return totals.filter("last_at IS NOT NULL").select(
        col("track_id").cast("string"),
        *dimensions,
        *(expr.alias(name) for name, expr in metrics.items()),
        *passthrough_columns,
    )
