"""Coverage reports on the rows and customers that a date window includes and excludes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from patronage.functions.money import money_total
from patronage.operators.ids import filter_identified
from patronage.operators.windows import DateWindow


def _window_position_conditions(window: DateWindow) -> dict[str, Column]:
    """Return a predicate for each position relative to the window. Every transaction matches exactly one."""
    timestamp = col("tranx_date")
    day = to_date("tranx_date")
    return {
        "undated": timestamp.isNull(),
        "before": timestamp < window.opens_at,
        "inside": window.contains(),
        "last_day": (timestamp > window.closes_at) & (day == window.end_date),
        "after": day > window.end_date,
    }


def compute_window_coverage(
    transactions: DataFrame, windows: Mapping[str, DateWindow]
) -> DataFrame:
    """Return one row per named window with its bounds, row counts by position, and counts of customers scored and
    missed (those who bought only after 00:00 on its last day). All windows are computed in a single pass.
    """
    count_exprs, summaries = [], []
    for index, (name, window) in enumerate(windows.items()):
        counts = {}
        for position, condition in _window_position_conditions(window).items():
            count_exprs.append(count_if(condition).alias(f"{position}_{index}"))
            counts[position] = col(f"{position}_{index}")
        has_id = col("track_id").isNotNull()
        summaries.append(
            struct(
                lit(name).alias("window_mode"),
                window.start_date.alias("start_date"),
                window.end_date.alias("end_date"),
                *(
                    coalesce(F.sum(count), lit(0)).alias(f"{position}_rows")
                    for position, count in counts.items()
                ),
                count_if(has_id & (counts["inside"] > 0)).alias("inside_customers"),
                count_if(
                    has_id & (counts["inside"] == 0) & (counts["last_day"] > 0)
                ).alias("missed_customers"),
            )
        )
    per_customer = transactions.groupBy("track_id").agg(*count_exprs)
    return per_customer.agg(array(*summaries).alias("windows")).select(
        inline("windows")
    )


def find_unscored_members(
    members: DataFrame, sales: DataFrame, window: DateWindow
) -> DataFrame:
    """Return members with no purchase in the window, keyed by ``customer_id``, with their prior purchase history.

    The status is the first match among lapsed (bought before the window), later (bought after it),
    undated and never.
    """
    timestamp = col("tranx_date")
    before_window = timestamp < window.opens_at
    activity = (
        filter_identified(sales)
        .groupBy(col("track_id").alias("customer_id"))
        .agg(
            when(bool_or(window.contains()), "scored")
            .when(bool_or(before_window), "lapsed")
            .when(F.count(timestamp) > 0, "later")
            .otherwise("undated")
            .alias("status"),
            count_if(before_window).alias("earlier_rows"),
            money_total(when(before_window, col("amount"))).alias("earlier_amount"),
            datediff(window.end_date, F.max(when(before_window, timestamp))).alias(
                "recency"
            ),
        )
    )
    return (
        members.select("customer_id")
        .join(activity, "customer_id", "left")
        .fillna({"status": "never", "earlier_rows": 0, "earlier_amount": 0})
        .filter(col("status") != "scored")
    )
