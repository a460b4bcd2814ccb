"""Approximate distinct customer counts over rolling N-day windows, for every day of a period."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    lit,
    row_number,
    sequence,
    to_date,
    when,
    xxhash64,
)

from patronage.operators.ids import filter_identified_and_dated

# 2^14 registers give a standard error of 0.8%, and near-exact counts up to about 1,500.
SKETCH_PRECISION = 14


def active_customers(
    transactions: DataFrame,
    first_day: date,
    last_day: date,
    lookback_days: Sequence[int] = (30, 90, 365),
) -> DataFrame:
    """Return the daily row count and trailing N-day ``customers_<N>`` estimates per organization and ``end_day``.

    Only one HyperLogLog sketch per organization and day is shuffled, regardless of the number of customers.
    """
    earliest_day = first_day - timedelta(max(lookback_days) - 1)
    sketches = _build_daily_sketches(
        filter_identified_and_dated(transactions), earliest_day, last_day
    )
    for days in lookback_days:
        sketches = _with_rolling_estimate(sketches, days, earliest_day)
    return sketches.filter(col("end_day") >= first_day).drop("sketch")


def _build_daily_sketches(
    transactions: DataFrame, earliest_day: date, last_day: date
) -> DataFrame:
    """Return one row per organization and day of the period, with an empty sketch on days without sales."""
    day = to_date("tranx_date")
    in_period = day.between(earliest_day, last_day)
    # Rows outside the period are grouped under a null day, only so that their organization appears in the output.
    daily = transactions.groupBy(
        "organization", when(in_period, day).alias("sale_day")
    ).agg(
        count("*").alias("day_rows"),
        hll_sketch_agg(when(in_period, xxhash64("track_id")), SKETCH_PRECISION).alias(
            "sketch"
        ),
    )
    # Explode one row per organization over the full date range to fill in missing days.
    is_first = (
        row_number().over(Window.partitionBy("organization").orderBy("sale_day")) == 1
    )
    covered_days = when(is_first, sequence(lit(earliest_day), lit(last_day))).otherwise(
        array("sale_day")
    )
    is_sale_day = col("end_day") == col("sale_day")
    empty_sketch = hll_sketch_agg(lit(None).cast("bigint"), SKETCH_PRECISION)
    return (
        daily.withColumn("covered", covered_days)
        .withColumn("end_day", explode("covered"))
        .groupBy("organization", "end_day")
        .agg(
            F.sum(when(is_sale_day, col("day_rows")).otherwise(0)).alias("day_rows"),
            coalesce(
                any_value(when(is_sale_day, col("sketch")), True), empty_sketch
            ).alias("sketch"),
        )
    )


def _with_rolling_estimate(
    sketches: DataFrame, days: int, earliest_day: date
) -> DataFrame:
    """Add the rolling estimate over ``days``, using three sketch unions per row instead of one per day in the window.

    The date range is split into blocks of that length, so each window is a suffix of one block plus a prefix of the next.
    """
    by_block = Window.partitionBy(
        "organization", floor(datediff("end_day", lit(earliest_day)) / days)
    )
    unions = {
        "since_block_start": hll_union_agg("sketch").over(
            by_block.orderBy(asc("end_day"))
        ),
        "until_block_end": hll_union_agg("sketch").over(
            by_block.orderBy(desc("end_day"))
        ),
    }
    from_window_start = lag("until_block_end", days - 1).over(
        Window.partitionBy("organization").orderBy("end_day")
    )
    sketch = hll_union(from_window_start, col("since_block_start"))
    return (
        sketches.withColumns(unions)
        .withColumn(f"customers_{days}", _estimate_cardinality(sketch))
        .drop(*unions)
    )


def _estimate_cardinality(sketch: Column) -> Column:
    # A raw sketch's estimate depends on input order. A self-union makes it depend only on the registers.
    return hll_sketch_estimate(hll_union(sketch, sketch))
