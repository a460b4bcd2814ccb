"""Average basket size, per transaction row and per receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, when

from patronage.functions.money import cents, rounded_quotient
from patronage.operators.totals import merge_totals, totals_to_metrics, to_window_totals
from patronage.operators.windows import DateWindow


def compute_basket_metrics(
    transactions: DataFrame, window: DateWindow, receipt_col: str = "receipt_id"
) -> DataFrame:
    """Return customer metrics with the number of ``receipts`` and the mean value and units per basket.

    Each row with a null receipt id counts as a separate receipt. Means are computed exactly, then rounded to 2 decimals.
    """
    per_receipt = merge_totals(
        to_window_totals(transactions, window, latency=False), ["track_id", receipt_col]
    )
    receipt_count = F.sum(
        when(col(receipt_col).isNull(), col("row_count")).otherwise(1)
    )
    metrics = totals_to_metrics(
        merge_totals(per_receipt, ["track_id"], receipt_count.alias("receipts")), window
    )

    value = col("monetary_value")
    units = col("total_orders")
    means = {
        "avg_basket_value": _rounded_mean(value, cents(value), "frequency"),
        "avg_receipt_value": _rounded_mean(value, cents(value), "receipts"),
    }
    if "total_orders" in metrics.columns:
        means["avg_receipt_units"] = _rounded_mean(
            units, units.try_cast("decimal(22,6)") * 100, "receipts"
        )
    return metrics.withColumns(means)


def _rounded_mean(total: Column, hundredths: Column, count_col: str) -> Column:
    """Return the rounded mean. A total that overflows ``hundredths`` has no fraction to round and is divided as is."""
    divisor = nullif(col(count_col), lit(0))
    return coalesce(rounded_quotient(hundredths, divisor), total / divisor)
