"""Revenue reports: customer concentration, segment and market rollups, category affinity and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    grouping,
    grouping_id,
    lit,
    raise_error,
    try_divide,
    when,
)

from patronage.functions.money import cents, money_total
from patronage.operators.followup import with_follow_up
from patronage.operators.ids import filter_identified, with_string_id
from patronage.operators.joins import skew_join
from patronage.operators.ranking import top_n_per_group, with_running_totals
from patronage.operators.windows import DateWindow

# A customer gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked customers.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def compute_revenue_concentration(metrics: DataFrame) -> DataFrame:
    """Rank identified customers with a positive monetary value, and add their cumulative share and ABC class.

    Classes are computed in integer cents. A value that overflows fails the run, as it would distort every share.
    """
    paying = (
        filter_identified(metrics)
        .filter(col("monetary_value") > 0)
        .select("track_id", "monetary_value")
    )
    value_cents = coalesce(
        cents(col("monetary_value")),
        raise_error("a monetary value is too large to count in cents"),
    )
    order = [desc("monetary_value"), asc("track_id")]
    ranked = with_running_totals(
        paying, order, {"customers": lit(1), "cents": value_cents}
    )
    cumulative = col("running_cents")
    total = col("total_cents")
    classes = (
        when((cumulative - value_cents) * 100 < total * percent, name)
        for name, percent in ABC_CLASS_THRESHOLDS.items()
    )
    return ranked.select(
        "track_id",
        "monetary_value",
        col("running_customers").alias("value_rank"),
        (cumulative.cast("double") / total.cast("double")).alias("cumulative_share"),
        coalesce(*classes).alias("value_class"),
    )


def get_top_customers(customers: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` identified customers by monetary value per sub-segment, with their ``value_rank``."""
    candidates = filter_identified(customers).filter(col("monetary_value").isNotNull())
    order = [desc("monetary_value"), desc("frequency"), asc("track_id")]
    return top_n_per_group(
        candidates, ["sub_segments"], order, count
    ).withColumnRenamed("rank", "value_rank")


def _aggregate_labelled_sales(
    sales: DataFrame, customers: DataFrame, label_col: str, dimensions: Sequence[str]
) -> DataFrame:
    """Pre-aggregate sales by customer and ``dimensions``, then join each customer's ``label_col``."""
    spending = (
        filter_identified(sales)
        .groupBy("track_id", *dimensions)
        .agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))
    )
    return with_string_id(spending).join(
        customers.select("track_id", label_col), "track_id"
    )


def rollup_revenue(
    sales: DataFrame,
    customers: DataFrame,
    dimensions: Sequence[str] = ("organization", "country"),
) -> DataFrame:
    """Compute exact customer counts, row counts and revenue by value segment and ``dimensions``, with all subtotals.

    ``rolled_up`` is a bitmask with a bit set for each column aggregated over, which distinguishes totals from nulls.
    """
    grouping_sets = [
        ["segments", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    sum_exprs = [
        F.sum("row_count").alias("row_count"),
        money_total("amount").alias("amount"),
    ]
    per_segment = (
        _aggregate_labelled_sales(sales, customers, "segments", dimensions)
        .groupingSets(grouping_sets, "segments", *dimensions)
        .agg(
            grouping_id().alias("left_out"),
            count_distinct("track_id").alias("customers"),
            *sum_exprs,
        )
    )
    # Each customer has one segment, so distinct counts are additive across segments. This halves the costly aggregation.
    market_keys = ["left_out", *dimensions]
    rolled_up = grouping("segments").cast("int") * 2 ** len(dimensions) + col(
        "left_out"
    )
    return (
        per_segment.groupingSets(
            [["segments", *market_keys], market_keys], "segments", *market_keys
        )
        .agg(
            rolled_up.cast("int").alias("rolled_up"),
            F.sum("customers").alias("customers"),
            *sum_exprs,
        )
        .select(
            "rolled_up", "segments", *dimensions, "customers", "row_count", "amount"
        )
    )


def compute_category_affinity(
    sales: DataFrame, customers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the share of each sub-segment's customers who bought in each category, and its lift over all customers.

    ``categories`` maps each ``product`` to its ``category``. Unmatched products get a null category.
    """
    categorized = skew_join(
        sales.select("track_id", "product", "amount"), categories, ["product"]
    )
    category_totals = (
        _aggregate_labelled_sales(categorized, customers, "sub_segments", ["category"])
        .groupBy("sub_segments", "category")
        .agg(F.count("*").alias("buyers"), money_total("amount").alias("amount"))
    )
    # The single-partition window and the broadcast are safe: there is only one row per sub-segment.
    sizes = (
        filter_identified(customers)
        .groupBy("sub_segments")
        .agg(F.count("*").alias("size"))
    )
    sizes = broadcast(
        sizes.withColumn("everyone", F.sum("size").over(Window.partitionBy(lit(0))))
    )

    penetration = col("buyers") / col("size")
    overall_penetration = F.sum("buyers").over(Window.partitionBy("category")) / col(
        "everyone"
    )
    return category_totals.join(sizes, "sub_segments").select(
        *category_totals.columns,
        penetration.alias("penetration"),
        (penetration / overall_penetration).alias("lift"),
    )


def backtest_sub_segments(
    customers: DataFrame, sales: DataFrame, window: DateWindow, days: int = 90
) -> DataFrame:
    """Backtest a window's sub-segments against repurchase rate and revenue over the following ``days``."""
    outcomes = (
        with_follow_up(customers, sales, [window], days)
        .groupBy("sub_segments")
        .agg(
            F.count("*").alias("customers"),
            count_if("returned").alias("returning_customers"),
            money_total("future_amount").alias("future_amount"),
        )
    )
    customer_count = col("customers")
    returning_count = col("returning_customers")
    # The single-partition window is safe: there is only one row per sub-segment.
    global_window = Window.partitionBy(lit(0))
    overall_rate = F.sum(returning_count).over(global_window) / F.sum(
        customer_count
    ).over(global_window)
    return outcomes.select(
        "sub_segments",
        "customers",
        "returning_customers",
        (returning_count / customer_count).alias("return_rate"),
        try_divide(returning_count / customer_count, overall_rate).alias("lift"),
        "future_amount",
        (col("future_amount").cast("double") / customer_count).alias(
            "amount_per_customer"
        ),
    )
