"""Churn and spend propensity models.

Both models are trained on customer metrics at earlier dates, labeled with the outcomes that followed. No data
after the window is used for training or prediction, so the days after it form a leakage-free holdout period.
"""

from __future__ import annotations

import logging
import math
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    try_divide,
    var_pop,
)

from patronage.functions.money import MONEY_TYPE
from patronage.functions.scores import METRICS
from patronage.models.clusters import on_log_scale
from patronage.operators.cutpoints import compute_cutpoints
from patronage.operators.followup import with_follow_up
from patronage.operators.panel import MetricsPanel
from patronage.operators.ranking import with_running_totals
from patronage.operators.scoring import score_with_cutpoints
from patronage.operators.windows import DateWindow
from patronage.sources.scratch import materialize
from patronage.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Ridge penalty in equivalent training rows: it stabilizes small samples and is negligible for large ones.
RIDGE_ROWS = 2.0
# Round coefficients to this many decimal places to remove floating-point noise from task completion order.
COEFFICIENT_PLACES = 7


def features() -> dict[str, Column]:
    """Return the feature expressions, which require metrics with latency and are never null."""
    recency, frequency, monetary_value = map(on_log_scale, METRICS)
    active_days = datediff("max_tranx_date", "min_tranx_date")
    latency = coalesce("total_latency", lit(0))
    years_inactive = col("recency") / 365
    years_active = active_days / 365
    return {
        "log_recency": recency,
        "log_frequency": frequency,
        "log_value": monetary_value,
        "years_silent": years_inactive,
        "years_active": years_active,
        "log_mean_gap": log1p(latency / greatest("frequency", lit(1))),
        "bought_before": (latency > active_days).cast("double"),
        "single_day": (active_days == 0).cast("double"),
        "no_amounts": col("monetary_value").isNull().cast("double"),
        "frequent_but_silent": frequency * years_inactive,
        "frequent_for_long": frequency * years_active,
        "frequency_by_recency": frequency * recency,
    }


@dataclass(frozen=True)
class LinearModel:
    """A generalized linear model over ``features``, scored with a native column expression."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, train_df: DataFrame, label: Column, family: str) -> LinearModel:
        """Fit a "gaussian" or "binomial" model, intercept-only if the label or all features are constant."""
        columns = {**features(), "label": label.cast("double")}
        train_df = materialize(
            train_df.select(*(expr.alias(name) for name, expr in columns.items()))
        )
        varying_checks = (F.min(name) < F.max(name) for name in columns)
        count, label_sum, *varying_flags = train_df.agg(
            F.count("*"), F.sum("label"), *varying_checks
        ).first()
        varying_cols = [
            name
            for name, is_varying in zip(columns, varying_flags, strict=True)
            if is_varying
        ]
        if "label" not in varying_cols or len(varying_cols) == 1:
            label_sum = label_sum or 0.0
            is_logit = family == "binomial"
            return cls(
                (
                    math.log((label_sum + 1) / (count - label_sum + 1))
                    if is_logit
                    else label_sum / max(count, 1)
                ),
                {},
            )

        input_cols = varying_cols[:-1]
        regression = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_ROWS / count
        )
        fitted = regression.fit(
            train_df.select(
                "label", array_to_vector(array(*input_cols)).alias("features")
            )
        )
        coefficients = fitted.coefficients.toArray().round(COEFFICIENT_PLACES).tolist()
        return cls(
            round(fitted.intercept, COEFFICIENT_PLACES),
            dict(zip(input_cols, coefficients, strict=True)),
        )

    def linear_predictor(self) -> Column:
        columns = features()
        return sum(
            (columns[name] * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        VersionedFolder(spark, f"{path}/model").save_note(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(**VersionedFolder(spark, f"{path}/model").published().note)


def churn_probability(model: LinearModel) -> Column:
    return (1 / (1 + exp(-model.linear_predictor()))).alias("churn_probability")


def predicted_spend(model: LinearModel) -> Column:
    """Return the predicted spend. The model predicts ``log1p(spend)``, so this is a typical spend, not a mean."""
    return expm1(greatest(model.linear_predictor(), lit(0.0))).alias("predicted_spend")


@dataclass(frozen=True)
class Backtest:
    """Customer metrics and follow-up outcomes for the training (``earlier``) and holdout (``current``) windows."""

    earlier: DataFrame
    current: DataFrame
    current_metrics: DataFrame

    @classmethod
    def build(
        cls,
        transactions: DataFrame,
        sales: DataFrame,
        window: DateWindow,
        *,
        days: int = 90,
        periods: int = 4,
    ) -> Backtest:
        """Shift ``window`` back in steps of ``days``, so the last training follow-up period ends at the window end."""
        shifts = (timedelta(days * step) for step in range(1, periods + 1))
        train_windows = [
            replace(window, start=window.start - shift, end=window.end - shift)
            for shift in shifts
        ]
        panel = MetricsPanel(transactions, [window, *train_windows], latency=True)
        current_metrics = panel.rows([window])
        return cls(
            earlier=with_follow_up(
                panel.rows(train_windows), sales, train_windows, days
            ),
            current=with_follow_up(current_metrics, sales, [window], days),
            current_metrics=current_metrics,
        )


def predict_churn(backtest: Backtest, path: str) -> DataFrame:
    """Fit a churn model and return each current customer's ``churn_probability`` and ``churned`` label.

    The model is saved to ``<path>/model``. Its ROC AUC, and that of a baseline that ranks customers by total
    RFM score, are saved to ``<path>/quality``.
    """
    spark = backtest.current.sparkSession
    churned = ~col("returned")
    LinearModel.fit(backtest.earlier, churned, "binomial").save(spark, path)
    probability = churn_probability(LinearModel.load(spark, path))

    scored = score_with_cutpoints(
        backtest.current, compute_cutpoints(backtest.current_metrics)
    )
    predictions = materialize(
        scored.select(
            "track_id",
            *METRICS,
            churned.alias("churned"),
            probability,
            "final_rfm_score",
        )
    )
    rankings = {
        "model_auc": col("churn_probability"),
        "score_ranking_auc": -col("final_rfm_score"),
    }
    _write_quality_metrics(
        spark, path, compute_roc_auc(predictions, col("churned"), rankings)
    )
    return predictions.drop("final_rfm_score")


def predict_spend(backtest: Backtest, path: str) -> DataFrame:
    """Fit a spend model and return each current customer's ``predicted_spend`` and ``actual_spend`` (floored at 0).

    The model is saved to ``<path>/model``. Its log-scale mean squared error, and that of the best constant
    baseline, are saved to ``<path>/quality``.
    """
    spark = backtest.current.sparkSession
    LinearModel.fit(backtest.earlier, on_log_scale("future_amount"), "gaussian").save(
        spark, path
    )
    predictions = materialize(
        backtest.current.select(
            "track_id",
            "monetary_value",
            greatest("future_amount", lit(0)).cast(MONEY_TYPE).alias("actual_spend"),
            predicted_spend(LinearModel.load(spark, path)),
        )
    )
    log_actual = on_log_scale("actual_spend")
    errors = predictions.agg(
        avg((on_log_scale("predicted_spend") - log_actual) ** 2).alias("model_error"),
        var_pop(log_actual).alias("constant_error"),
    )
    _write_quality_metrics(spark, path, errors.first().asDict())
    return predictions


def compute_roc_auc(
    df: DataFrame, label: Column, rankings: dict[str, Column]
) -> dict[str, float | None]:
    """Return the exact ROC AUC of each ranking, or None if only one class is present. Ties count as 0.5."""
    score_cols = (
        ranking.cast("double").alias(name) for name, ranking in rankings.items()
    )
    histogram = (
        df.select(label.alias("outcome"), *score_cols)
        .unpivot("outcome", list(rankings), "ranking", "value")
        .groupBy("ranking", "value")
        .agg(
            count_if("outcome").cast("double").alias("hits"),
            count_if(~col("outcome")).alias("misses"),
        )
    )
    auc_df = (
        with_running_totals(
            histogram, [col("value")], {"misses": col("misses")}, ["ranking"]
        )
        .withColumn("pairs", col("hits") * (col("running_misses") - col("misses") / 2))
        .groupBy("ranking")
        .agg(try_divide(F.sum("pairs"), F.sum("hits") * F.sum("misses")))
    )
    return dict.fromkeys(rankings) | dict(auc_df.collect())


def _write_quality_metrics(
    spark: SparkSession, path: str, metrics: dict[str, float | None]
) -> None:
    log.info("quality of %s on the held-out days: %s", path, metrics)
    VersionedFolder(spark, f"{path}/quality").save_note(metrics)


def read_quality_metrics(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Read the latest holdout metrics of the model under ``path``."""
    return VersionedFolder(spark, f"{path}/quality").published().note
