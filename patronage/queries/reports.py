"""Reports on customers and segments for the reporting year."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronage.analytics import (
    audience,
    cadence,
    coverage,
    history,
    monitoring,
    reach,
    revenue,
    sensitivity,
    targets,
)
from patronage.functions.scores import METRICS
from patronage.operators.cutpoints import compute_cutpoints
from patronage.operators.ids import with_string_id
from patronage.operators.lookback import compute_lookback_metrics
from patronage.operators.metrics import compute_metrics
from patronage.operators.windows import DateWindow
from patronage.queries.periods import REPORTING_YEAR, get_scored_customers
from patronage.sources.retail import (
    BASIC_PURCHASE_COLUMNS,
    read_sales,
    read_table,
    read_transactions,
)
from patronage.sources.scratch import materialize, create_scratch_folder


def segment_spells(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Collapse each customer's monthly sub-segment snapshots into valid-from/valid-to intervals (SCD Type 2)."""
    snapshot_dates = window.month_starts()
    return history.spells(
        history.build_label_history(read_transactions(spark, data_dir), snapshot_dates),
        snapshot_dates,
    )


def segment_migration(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute year-over-year sub-segment transitions, including customer entries and exits."""
    return history.compute_segment_migration(
        read_transactions(spark, data_dir), window.year_earlier(), window
    )


def multi_horizon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's metrics and RFM score code for the last 30, 90 and 365 days in wide format."""
    return history.compare_lookback_windows(read_transactions(spark, data_dir))


def revenue_by_prior_segment(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Aggregate monthly revenue by the customer's sub-segment in the last snapshot before each purchase."""
    label_history = history.build_label_history(
        read_transactions(spark, data_dir), window.month_starts()
    )
    sales = read_sales(spark, data_dir).filter(
        replace(window, whole_last_day=True).contains()
    )
    return history.revenue_by_prior_label(sales, label_history, window.month_starts())


def score_drift(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """How far each metric has moved since a year earlier, which tells when to renew frozen cut points."""
    return monitoring.drift(
        read_transactions(spark, data_dir), window.year_earlier(), window
    )


def refund_sensitivity(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute the sub-segment transitions that would result from excluding refunds."""
    return sensitivity.measure_refund_impact(read_transactions(spark, data_dir), window)


def late_arrival_impact(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Count missing rows, missing customers and incorrect labels for runs 0 to 90 days after the window ends."""
    purchases = read_table(spark, data_dir, "purchases")
    transactions = BASIC_PURCHASE_COLUMNS.apply(
        purchases, keep=["loaded_at"], integer_ids=True
    )
    return sensitivity.measure_late_data_impact(transactions, window)


def next_score_targets(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute days until each customer's R score drops, and the rows or spend needed to raise their F or M score."""
    metrics = compute_metrics(read_transactions(spark, data_dir), window, latency=False)
    metrics = materialize(metrics.select("track_id", *METRICS))
    return targets.compute_score_targets(metrics, compute_cutpoints(metrics))


def outlier_accounts(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Flag likely shared walk-in accounts and mistyped amounts, with each account's largest absolute amount."""
    purchases = read_table(spark, data_dir, "purchases")
    transactions = BASIC_PURCHASE_COLUMNS.apply(
        purchases, keep=["gross_amount"], integer_ids=True
    )
    largest_amount = F.max(F.abs("gross_amount")).alias("largest_amount")
    return monitoring.find_outliers(
        compute_metrics(transactions, window, latency=False, extra=[largest_amount])
    ).select(
        "track_id",
        "frequency",
        "monetary_value",
        "high_frequency",
        "high_value",
        "row_share",
        "largest_amount",
    )


def point_in_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency and trailing 365-day frequency and spend just before each purchase."""
    return compute_lookback_metrics(read_sales(spark, data_dir)).withColumnRenamed(
        "track_id", "customer_id"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts defined by month of first purchase."""
    return cadence.compute_cohort_metrics(read_sales(spark, data_dir))


def overdue_customers(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return customers inactive for more than twice their mean purchase gap, with their sub-segment if any."""
    overdue = cadence.find_overdue_customers(read_transactions(spark, data_dir), window)
    overdue = with_string_id(overdue.select(col("track_id").alias("customer_id"), "*"))
    labels = get_scored_customers(spark, data_dir, window).select(
        "track_id", "sub_segments"
    )
    return overdue.join(labels, "track_id", "left").drop("track_id")


def product_repurchase_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between repeat purchases of each product."""
    return cadence.compute_repurchase_cycles(read_sales(spark, data_dir))


def revenue_concentration(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Rank paying customers by monetary value, with their cumulative revenue share and ABC class."""
    return revenue.compute_revenue_concentration(
        compute_metrics(read_transactions(spark, data_dir), window, latency=False)
    )


def top_customers_per_segment(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return the top 100 customers by monetary value in each sub-segment."""
    top_customers = revenue.get_top_customers(
        get_scored_customers(spark, data_dir, window)
    )
    return top_customers.select(
        "sub_segments", "value_rank", "track_id", *METRICS, "rfm_score", "segments"
    )


def segment_market_rollup(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Aggregate customer counts and revenue by value segment, organization and country, with all subtotals."""
    sales = read_sales(spark, data_dir).filter(window.contains())
    return revenue.rollup_revenue(sales, get_scored_customers(spark, data_dir, window))


def segment_category_affinity(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Compute each sub-segment's product category penetration and its lift relative to all customers."""
    categories = read_table(spark, data_dir, "assortment").select(
        col("sku").alias("product"), "category"
    )
    sales = read_sales(spark, data_dir).filter(window.contains())
    return revenue.compute_category_affinity(
        sales, get_scored_customers(spark, data_dir, window), categories
    )


def segment_forward_value(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Summarize returning customers and their spend per sub-segment over the 90 days after the window."""
    return revenue.backtest_sub_segments(
        get_scored_customers(spark, data_dir, window),
        read_sales(spark, data_dir),
        window,
    )


def unscored_members(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return loyalty members who have no segment in the window, with the reason for each."""
    members = read_table(spark, data_dir, "loyalty_members")
    return coverage.find_unscored_members(members, read_sales(spark, data_dir), window)


def approx_active_customers(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Estimate distinct customers over the trailing 30, 90 and 365 days for each organization and day."""
    return reach.active_customers(read_sales(spark, data_dir), window.start, window.end)


def _campaign_name(window: DateWindow) -> str:
    return f"winback-{window.end}"


def winback_audience_export(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_YEAR,
    folder: str | None = None,
) -> DataFrame:
    """Export opted-in customers from churn-risk sub-segments, holding out 10% of each as a control group."""
    members = read_table(spark, data_dir, "loyalty_members")
    candidates = audience.build_email_audience(
        get_scored_customers(spark, data_dir, window), members
    )
    assignments = materialize(audience.with_holdout(candidates, _campaign_name(window)))
    audience.export_campaign(
        assignments,
        folder or create_scratch_folder(spark, "rehearsal").path,
        _campaign_name(window),
    )
    return assignments


def winback_uplift(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_YEAR,
    folder: str | None = None,
) -> DataFrame:
    """Compare treatment and control conversion for an exported win-back audience over the next 90 days."""
    if not folder:
        folder = create_scratch_folder(spark, "rehearsal").path
        winback_audience_export(spark, data_dir, window, folder)
    return audience.uplift(
        audience.read_campaign_export(spark, folder, _campaign_name(window)),
        read_sales(spark, data_dir),
        window,
    )
