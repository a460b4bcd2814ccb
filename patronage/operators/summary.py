"""Summaries of scored customers, per segment and per cell of the score grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit
from pyspark.sql.types import DecimalType

from patronage.functions.money import (
    MONEY_TYPE,
    exact_mean,
    exact_total,
    integer_mean,
    money_text,
)
from patronage.functions.scores import METRICS, SCORES


def _format_range(low: Column, high: Column, unit: str = "") -> Column:
    return concat(low.cast("string"), lit("-"), high.cast("string"), lit(unit))


def _total_monetary_value(customers: DataFrame) -> Column:
    is_decimal = isinstance(customers.schema["monetary_value"].dataType, DecimalType)
    total = (
        F.sum("monetary_value").cast(MONEY_TYPE)
        if is_decimal
        else exact_total(col("monetary_value"))
    )
    return total.alias("total_monetary_value")


def _total_orders(customers: DataFrame) -> list[Column]:
    return (
        [F.sum("total_orders").alias("total_orders")]
        if "total_orders" in customers.columns
        else []
    )


def summarize_segments(
    customers: DataFrame, dimensions: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, ranges, means and totals per value segment, sub-segment and combination of ``dimensions``.

    The row with a null ``track_id`` is included in every aggregate except total_customers. Means are computed
    exactly, then rounded to two decimal places. avg_latency is averaged per customer, not per purchase gap.
    """
    mins = {name: F.min(name) for name in METRICS}
    maxes = {name: F.max(name) for name in METRICS}
    return customers.groupBy("segments", "sub_segments", *dimensions).agg(
        count("track_id").alias("total_customers"),
        _format_range(
            money_text(mins["monetary_value"]), money_text(maxes["monetary_value"])
        ).alias("monetary_value_range"),
        _format_range(mins["recency"], maxes["recency"], " days").alias(
            "range_of_recency"
        ),
        _format_range(mins["frequency"], maxes["frequency"]).alias(
            "range_of_frequency"
        ),
        *(
            bound
            for name in ("monetary_value", "recency", "frequency")
            for bound in (
                mins[name].alias(f"min_{name}"),
                maxes[name].alias(f"max_{name}"),
            )
        ),
        exact_mean(col("monetary_value")).alias("avg_monetary_value"),
        *(integer_mean(name).alias(name) for name in SCORES),
        _format_range(F.min("final_rfm_score"), F.max("final_rfm_score")).alias(
            "range_of_rfm_score"
        ),
        integer_mean("final_rfm_score").alias("final_rfm_score"),
        exact_mean(col("rfm_score_avg")).alias("rfm_score_avg"),
        _format_range(F.max("start_date"), F.max("end_date")).alias("date_range"),
        F.sum("recency").alias("total_recency"),
        F.sum("frequency").alias("total_frequency"),
        _total_monetary_value(customers),
        F.sum("total_latency").alias("total_latency"),
        integer_mean("total_latency").alias("avg_latency"),
        *_total_orders(customers),
    )


def summarize_cells(customers: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Compute customer counts and totals per non-empty 5 x 5 x 5 grid cell and combination of ``dimensions``."""
    group_cols = [
        "segments",
        "sub_segments",
        *dimensions,
        *SCORES,
        "rfm_score_avg",
        "start_date",
        "end_date",
    ]
    return with_uid(
        customers.groupBy(*group_cols).agg(
            count("track_id").alias("total_customers"),
            F.sum("recency").alias("total_recency"),
            F.sum("frequency").alias("total_frequency"),
            _total_monetary_value(customers),
            *_total_orders(customers),
        )
    )


def reconcile(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Join published segment totals with totals recomputed from the published customer table for comparison."""
    keys = ["segments", "sub_segments"]
    segment_totals = segments.groupBy(*keys).agg(
        count("*").alias("summary_rows"),
        F.sum("total_customers").alias("total_customers"),
        exact_total(col("total_monetary_value")).alias("total_monetary_value"),
    )
    customer_totals = customers.groupBy(*keys).agg(
        count("*").alias("customer_rows"),
        exact_total(col("monetary_value")).alias("customer_monetary_value"),
    )
    return segment_totals.join(customer_totals, keys, "full").fillna(
        {"summary_rows": 0, "customer_rows": 0}
    )


def with_uid(df: DataFrame) -> DataFrame:
    """Prepend a ``uid`` column containing a random UUID for each row."""
    return df.select(expr("uuid()").alias("uid"), "*")
