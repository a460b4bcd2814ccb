"""Point-in-time customer metrics as of just before each purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    greatest,
    lag,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from patronage.functions.money import MONEY_TYPE, money_total
from patronage.operators.hot_keys import HotKeys
from patronage.operators.ids import filter_identified_and_dated
from patronage.operators.joins import skew_join
from patronage.sources.scratch import materialize

_MICROS_PER_HOUR = 3_600_000_000


def compute_lookback_metrics(transactions: DataFrame, days: int = 365) -> DataFrame:
    """Compute lookback metrics for each ``track_id`` and purchase timestamp.

    Returns the purchase count and amount over the preceding ``days`` x 24 hours, and the calendar days since the
    previous purchase. Rows with the same timestamp are excluded from each other's lookback.

    Most customers use a single window partition. For hot keys, the lookback is split into full hours, summed from
    hourly aggregates, and two partial hours: the start of the current hour and the end of the hour ``days`` ago.
    Both have the same hour offset modulo the lookback length, so a hot key's purchases can be partitioned by that
    offset and sorted separately.
    """
    lookback_hours = days * 24
    purchases = filter_identified_and_dated(transactions)
    is_hot = HotKeys.find(purchases, ["track_id"]).is_hot()
    full_hour_totals = materialize(
        _aggregate_full_hours(purchases.filter(is_hot), lookback_hours)
    )

    timestamp_totals = (
        purchases.groupBy("track_id", "tranx_date")
        .agg(count("*").alias("rows"), money_total("amount").alias("amount"))
        .withColumns({"micros": unix_micros("tranx_date"), "hour": _epoch_hour()})
        .withColumn("point", when(is_hot, pmod("hour", lit(lookback_hours))))
        .withColumn("series_hash", xxhash64("track_id", "point"))
    )
    # The hash is only a sort optimization: Spark compares rows by the first sort key alone where possible.
    window_spec = Window.partitionBy("series_hash", "track_id", "point").orderBy(
        "micros"
    )
    rolling_totals = timestamp_totals.select(
        "track_id",
        "tranx_date",
        "hour",
        _sum_preceding("rows", window_spec, lookback_hours * _MICROS_PER_HOUR).alias(
            "rows"
        ),
        _sum_preceding("amount", window_spec, lookback_hours * _MICROS_PER_HOUR).alias(
            "amount"
        ),
        lag("tranx_date").over(window_spec).alias("previous_at"),
    )
    return skew_join(
        rolling_totals,
        full_hour_totals,
        ["track_id", "hour"],
        key_source=timestamp_totals,
    ).select(
        "track_id",
        "tranx_date",
        datediff("tranx_date", greatest("previous_at", "earlier_hour_at")).alias(
            "prior_recency"
        ),
        (col("rows") + zeroifnull("hourly_rows")).alias("prior_frequency"),
        (col("amount") + zeroifnull("hourly_amount"))
        .cast(MONEY_TYPE)
        .alias("prior_amount"),
    )


def _epoch_hour() -> Column:
    """Return the purchase time in hours since the Unix epoch, floored even for timestamps before 1970."""
    micros = "unix_micros(tranx_date)"
    return expr(
        f"({micros} - pmod({micros}, {_MICROS_PER_HOUR})) div {_MICROS_PER_HOUR}"
    )


def _aggregate_full_hours(purchases: DataFrame, lookback_hours: int) -> DataFrame:
    """For each customer and purchase hour, total the full hours covered by every lookback ending in that hour."""
    window_spec = Window.partitionBy("track_id").orderBy("hour")
    return (
        purchases.groupBy("track_id", _epoch_hour().alias("hour"))
        .agg(
            count("*").alias("rows"),
            money_total("amount").alias("amount"),
            F.max("tranx_date").alias("last_at"),
        )
        .select(
            "track_id",
            "hour",
            _sum_preceding("rows", window_spec, lookback_hours - 1).alias(
                "hourly_rows"
            ),
            _sum_preceding("amount", window_spec, lookback_hours - 1).alias(
                "hourly_amount"
            ),
            lag("last_at").over(window_spec).alias("earlier_hour_at"),
        )
    )


def _sum_preceding(col_name: str, window_spec: WindowSpec, lookback: int) -> Column:
    """Sum a column over the ``lookback`` units of the ordering column that precede the current row.

    Spark recomputes a sliding frame for every row, whereas subtracting two cumulative sums takes linear time.
    """
    sum_before_row = F.sum(col_name).over(
        window_spec.rangeBetween(Window.unboundedPreceding, -1)
    )
    sum_before_lookback = F.sum(col_name).over(
        window_spec.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    return coalesce(sum_before_row, lit(0)) - coalesce(sum_before_lookback, lit(0))
