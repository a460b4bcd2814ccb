"""Segmentation variants with alternative rules, peer groups and sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronage.functions.scores import LABELS, METRICS, SCORES
from patronage.operators.cutpoints import build_cutpoint_table, compute_cutpoints
from patronage.operators.identity import (
    compute_merged_account_metrics,
    compute_combined_source_metrics,
)
from patronage.operators.ids import filter_identified
from patronage.operators.label_rules import audit_rules, label_by_rules
from patronage.operators.metrics import compute_metrics
from patronage.operators.scoring import score, score_with_cutpoints, score_within_groups
from patronage.operators.windows import DateWindow, LastDays
from patronage.plans.segmentation import Options, Segmentation, build_segment_table
from patronage.queries.periods import REPORTING_YEAR, get_scored_customers
from patronage.sources import retail
from patronage.sources.retail import (
    BASIC_PURCHASE_COLUMNS,
    read_table,
    read_transactions,
)
from patronage.sources.scratch import materialize

WAREHOUSE_YEARS = DateWindow(date(1998, 1, 1), date(2000, 12, 31))
RANK_ERROR = 0.001
STRICT = Options(
    whole_last_day=True,
    exact_money=True,
    latest_lines=("line_id", "loaded_at"),
    drop_anonymous=True,
    missing_amount_lowest=True,
)


def segments_strict_options(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Score customers with all strict options enabled.

    Includes the whole end date, uses decimal amounts, keeps the latest version of each line, drops anonymous
    purchases, and gives missing amounts the lowest score instead of the highest.
    """
    segmentation = Segmentation(BASIC_PURCHASE_COLUMNS, window, STRICT)
    customers = segmentation.customers(read_table(spark, data_dir, "purchases"))
    return customers.select("track_id", *METRICS, *SCORES, *LABELS)


def segments_per_organization(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Score customers against per-organization cut points in a single run."""
    columns = BASIC_PURCHASE_COLUMNS.plus(org_code="organization")
    segmentation = Segmentation(columns, window, Options(per_organization=True))
    customers = segmentation.customers(read_table(spark, data_dir, "purchases"))
    return customers.select(
        "organization", "track_id", *METRICS, "total_latency", *SCORES, *LABELS
    )


def _compute_customer_product_metrics(
    spark: SparkSession, data_dir: str, window: DateWindow
) -> DataFrame:
    transactions = read_transactions(
        spark, data_dir, BASIC_PURCHASE_COLUMNS.plus(sku="product")
    )
    metrics = compute_metrics(transactions, window, ["product"], latency=False)
    return metrics.select("track_id", "product", *METRICS)


def scores_within_product(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Score customers within each product, and include their RFM score under the shared cut points."""
    metrics = materialize(_compute_customer_product_metrics(spark, data_dir, window))
    shared_scores = score_with_cutpoints(
        metrics, compute_cutpoints(metrics)
    ).selectExpr(*metrics.columns, "rfm_score AS shared_rfm_score")
    return score_within_groups(shared_scores, ["product"]).select(
        "product",
        "track_id",
        col("peers").alias("product_pairs"),
        *METRICS,
        "shared_rfm_score",
        *LABELS
    )


def approx_cutpoints(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_YEAR,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Compute approximate cut points with a single-pass quantile sketch.

    Each cut point's rank is off by at most ``rank_error`` times the number of customers.
    """
    metrics = compute_metrics(read_transactions(spark, data_dir), window, latency=False)
    return build_cutpoint_table(metrics, rank_error=rank_error)


def approx_rfm_scores(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = REPORTING_YEAR,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Score every customer-product pair against one set of approximate cut points."""
    scored = score(
        _compute_customer_product_metrics(spark, data_dir, window),
        rank_error=rank_error,
    )
    return scored.select("track_id", "product", *METRICS, *SCORES, *LABELS)


def custom_label_schemes(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Label each customer under each scheme in ``label_rules``. Invalid rules are logged and ignored."""
    customers = filter_identified(get_scored_customers(spark, data_dir, window)).select(
        "track_id", "rfm_score"
    )
    labelled = label_by_rules(customers, read_table(spark, data_dir, "label_rules"))
    return labelled.select("scheme", "track_id", "rfm_score", "rule_id", "label_text")


def label_rule_audit(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Report each custom rule's validation error, whether it is reachable, and how many customers it labels."""
    return audit_rules(
        get_scored_customers(spark, data_dir, window),
        read_table(spark, data_dir, "label_rules"),
    )


def _with_labels(metrics: DataFrame) -> DataFrame:
    return score(metrics).select(*metrics.columns, *LABELS)


def combined_source_segments(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Segment customers on the union of purchases and till sales, resolving loyalty cards to accounts."""
    metrics = compute_combined_source_metrics(
        read_transactions(spark, data_dir),
        retail.TILL_COLUMNS.apply(read_table(spark, data_dir, "till_export")).drop(
            "orders"
        ),
        read_table(spark, data_dir, "loyalty_members"),
        window,
    )
    return _with_labels(metrics.select("track_id", "till_rows", *METRICS))


def merged_account_segments(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Segment customers after resolving account merges transitively, so that each customer is scored once."""
    members = read_table(spark, data_dir, "loyalty_members")
    metrics = compute_merged_account_metrics(
        read_transactions(spark, data_dir), members, window
    )
    return _with_labels(metrics.select("track_id", "accounts", *METRICS))


def order_market_segments(
    spark: SparkSession, data_dir: str, window: DateWindow = WAREHOUSE_YEARS
) -> DataFrame:
    """Score customers from the warehouse's orders and enrich them with country and customer type."""
    orders = retail.ORDER_COLUMNS.apply(
        read_table(spark, data_dir, "orders"), integer_ids=True
    )
    scored = score(compute_metrics(orders, window))
    # Each customer has one market, so join it after aggregation rather than to every order.
    markets = retail.read_customer_markets(spark, data_dir)
    return scored.join(markets, "track_id", "left").select(
        *markets.columns, *scored.columns[1:]
    )


def order_line_brand_segments(
    spark: SparkSession, data_dir: str, window: DateWindow = WAREHOUSE_YEARS
) -> DataFrame:
    """Build the segment table per brand, including units sold, from the warehouse's order lines."""
    return build_segment_table(
        retail.read_order_lines(spark, data_dir), window, ["product"]
    )


def event_purchase_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score event log users on their purchases in the 14 days before the latest purchase event."""
    purchases = retail.read_purchase_events(spark, data_dir)
    return score(compute_metrics(purchases, LastDays(14).resolve(purchases)))
