"""Customer outcomes in the follow-up period after a window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from patronage.functions.money import MONEY_TYPE, money_total
from patronage.operators.ids import filter_identified, with_string_id
from patronage.operators.windows import DateWindow


def with_follow_up(
    customers: DataFrame, sales: DataFrame, windows: Sequence[DateWindow], days: int
) -> DataFrame:
    """Add each identified customer's ``returned`` flag and ``future_amount`` for the ``days`` after the row's window.

    ``customers`` must have one row per ``track_id`` and ``end_date`` of the ``windows``.
    """
    end_dates = array(
        *(when(window.is_followed_by(days), window.end_date) for window in windows)
    )
    first_window, last_window = (
        func(windows, key=lambda window: window.end) for func in (min, max)
    )
    outcomes = (
        filter_identified(sales)
        .filter(
            first_window.is_followed_by(
                (last_window.end - first_window.end).days + days + 1
            )
        )
        .select("track_id", "amount", explode(end_dates).alias("end_date"))
        .filter(col("end_date").isNotNull())
        .groupBy("track_id", "end_date")
        .agg(money_total("amount").alias("future_amount"))
    )
    amount = col("future_amount")
    return (
        filter_identified(customers)
        .join(with_string_id(outcomes), ["track_id", "end_date"], "left")
        .withColumns(
            {
                "returned": amount.isNotNull(),
                "future_amount": coalesce(amount, lit(0)).cast(MONEY_TYPE),
            }
        )
    )
