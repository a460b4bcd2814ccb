"""Queries that fit models on purchases up to the end of a window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronage.analytics.history import build_label_history
from patronage.models.clusters import (
    ClusterModel,
    compute_clustering_metrics,
    compare_cluster_counts,
)
from patronage.models.lifetime_value import lifetime_values, value_by_sub_segment
from patronage.models.propensity import Backtest, predict_churn, predict_spend
from patronage.models.repeat_buying import (
    HISTORY_COLUMNS,
    PARAMETERS,
    RepeatBuyingModel,
    aggregate_daily_spend,
    compute_purchase_histories,
)
from patronage.models.segment_mix import forecast_segment_mix
from patronage.operators.windows import DateWindow
from patronage.queries.periods import BOTH_YEARS, REPORTING_YEAR, get_scored_customers
from patronage.sources.retail import read_sales, read_transactions
from patronage.sources.scratch import materialize, create_scratch_folder
from patronage.sources.tables import Table


def _build_backtest(spark: SparkSession, data_dir: str, window: DateWindow) -> Backtest:
    transactions = read_transactions(spark, data_dir)
    sales = read_sales(spark, data_dir)
    return Backtest.build(transactions, sales, window)


def segment_mix_forecast(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Forecast each sub-segment's size twelve months ahead from the transitions between monthly snapshots."""
    return forecast_segment_mix(
        build_label_history(read_transactions(spark, data_dir), window.month_starts())
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Fit and save a five-cluster model, then reload it and assign each customer to a cluster."""
    metrics = compute_clustering_metrics(read_transactions(spark, data_dir), window)
    model_path = create_scratch_folder(spark, "clusters").path
    ClusterModel.fit(metrics, k=5).save(spark, model_path)
    return ClusterModel.load(spark, model_path).assign(metrics)


def cluster_count_selection(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return cluster profiles for k = 2 to 8, flagging the k that best separates customers."""
    return compare_cluster_counts(
        compute_clustering_metrics(read_transactions(spark, data_dir), window)
    )


def churn_prediction(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's churn probability (no purchase in the next 90 days) and the actual outcome."""
    return predict_churn(
        _build_backtest(spark, data_dir, window),
        create_scratch_folder(spark, "churn").path,
    )


def future_spend_prediction(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Return each customer's predicted and actual spend over the next 90 days."""
    return predict_spend(
        _build_backtest(spark, data_dir, window),
        create_scratch_folder(spark, "spend").path,
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, window: DateWindow = BOTH_YEARS
) -> DataFrame:
    """Fit and save the BG/NBD model; return each customer's probability of being active and expected purchase days."""
    histories = materialize(
        compute_purchase_histories(
            aggregate_daily_spend(read_sales(spark, data_dir), window), window
        )
    )
    model_path = create_scratch_folder(spark, "repeat-buying").path
    RepeatBuyingModel.fit(histories).save(spark, model_path)
    model = RepeatBuyingModel.load(spark, model_path)
    param_columns = (
        lit(getattr(model, name)).alias(f"param_{name}") for name in PARAMETERS
    )
    return model.predict(
        histories.select(
            col("track_id").alias("customer_id"), *HISTORY_COLUMNS, *param_columns
        )
    )


def customer_value_estimates(
    spark: SparkSession, data_dir: str, window: DateWindow = BOTH_YEARS
) -> DataFrame:
    """Return each customer's expected three-year revenue, discounted at 10% a year, and its components."""
    return lifetime_values(read_sales(spark, data_dir), window)


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, window: DateWindow = REPORTING_YEAR
) -> DataFrame:
    """Save each customer's discounted lifetime value and return totals and a retention budget per sub-segment."""
    clv_table = Table(spark, create_scratch_folder(spark, "lifetime-values").path)
    clv_table.replace(
        customer_value_estimates(
            spark, data_dir, DateWindow.spanning([window.year_earlier(), window])
        )
    )
    return value_by_sub_segment(
        clv_table.read(), get_scored_customers(spark, data_dir, window)
    )
