"""Purchase cadence reports: overdue customers, repurchase cycles and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    months_between,
    trunc,
    try_divide,
    when,
)

from patronage.functions.money import money_total
from patronage.operators.gaps import purchase_days
from patronage.operators.ids import filter_identified_and_dated
from patronage.operators.windows import DateWindow


def find_overdue_customers(
    transactions: DataFrame, window: DateWindow, *, factor: int = 2, min_days: int = 3
) -> DataFrame:
    """Return customers inactive for more than ``factor`` times their mean purchase gap as of the window end.

    Uses all history up to the window end. Customers need at least ``min_days`` purchase days to establish a typical gap.
    """
    gap_stats = (
        purchase_days(transactions.filter(col("tranx_date") <= window.closes_at))
        .groupBy("track_id")
        .agg(
            count("*").alias("purchase_days"),
            F.max("day").alias("last_day"),
            datediff(window.end_date, F.max("day")).alias("recency"),
            avg("gap").alias("mean_gap"),
            F.max("gap").alias("longest_gap"),
            F.sum("gap").alias("days_spanned"),
        )
    )
    day_count = col("purchase_days")
    recency = col("recency")
    # Use integer arithmetic so that rounding never flags a customer who is exactly at the threshold.
    overdue = gap_stats.filter(
        (day_count >= min_days)
        & (recency * (day_count - 1) > col("days_spanned") * factor)
    )
    return overdue.drop("days_spanned").withColumn(
        "overdue_ratio", recency / col("mean_gap")
    )


def compute_repurchase_cycles(transactions: DataFrame) -> DataFrame:
    """Compute buyer counts and the mean, median and 90th percentile of days to repurchase for each product.

    Exact percentiles come from a histogram of gap lengths, whose size is bounded by the date range. Purchase days
    are clustered by product, so most bins are aggregated in one task and shuffled as a single row.
    """
    gap = col("gap")
    histogram = (
        purchase_days(transactions, ["track_id", "product"], cluster_by="product")
        .groupBy("product", "gap")
        .agg(
            count_if(col("visit") == 1).alias("buyers"),
            count_if(col("visit") == 2).alias("repeat_buyers"),
            count(gap).alias("gaps"),
        )
    )
    by_product = Window.partitionBy("product")
    ranked = histogram.withColumns(
        {
            "rank": F.sum("gaps").over(by_product.orderBy("gap")),
            "all_gaps": F.sum("gaps").over(by_product),
        }
    )
    rank, all_gaps = col("rank"), col("all_gaps")
    return ranked.groupBy("product").agg(
        F.sum("buyers").alias("buyers"),
        F.sum("repeat_buyers").alias("repeat_buyers"),
        F.sum("gaps").alias("gap_count"),
        try_divide(F.sum(gap * col("gaps")), F.sum("gaps")).alias("mean_gap"),
        F.min(when(rank * 2 >= all_gaps, gap)).alias("median_gap"),
        F.min(when(rank * 10 >= all_gaps * 9, gap)).alias("p90_gap"),
    )


def compute_cohort_metrics(sales: DataFrame) -> DataFrame:
    """Compute retention, transaction count and revenue by first-purchase month and months since that month."""
    monthly = (
        filter_identified_and_dated(sales)
        .groupBy("track_id", trunc("tranx_date", "month").alias("month"))
        .agg(count("*").alias("row_count"), F.sum("amount").alias("amount"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("track_id")))
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_totals = monthly.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        F.sum("row_count").alias("row_count"),
        money_total("amount").alias("amount"),
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "row_count",
        "amount",
    )
