"""Tests comparing the predictive models with holdout data and per-customer reference calculations."""

import math
from itertools import count

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from patronage.models import propensity, repeat_buying
from patronage.models.lifetime_value import (
    SHARED_ACCOUNTS,
    ForecastConfig,
    lifetime_values,
    value_by_sub_segment,
)
from patronage.models.repeat_buying import (
    HISTORY_COLUMNS,
    PARAMETERS,
    RepeatBuyingModel,
)
from patronage.queries import learning
from patronage.queries.periods import BOTH_YEARS, get_scored_customers
from patronage.queries.sql_parts import PURCHASES, SCORED_YEAR
from patronage.sources.retail import read_sales, read_transactions
from tests import odd_tables, shoppers
from tests.support import (
    YEAR_WINDOW,
    data_dir,
    create_df,
    collect_rows,
    run_duckdb_query,
)

OUTCOMES_SQL = f"""
    SELECT track_id, monetary_value, final_rfm_score, count(line_id) = 0 AS churned,
        greatest(coalesce(sum(gross_amount), 0), 0) AS actual_spend
    FROM {SCORED_YEAR} LEFT JOIN (
        SELECT * FROM {PURCHASES} WHERE tranx_date > DATE '2024-12-31' AND tranx_date <= DATE '2025-03-31'
    ) USING (track_id) WHERE track_id IS NOT NULL GROUP BY ALL"""
HISTORIES_SQL = """
    SELECT customer_id, count(DISTINCT day) - 1 AS repeat_days, max(day) - min(day) AS last_age,
        DATE '2024-12-31' - min(day) AS observed_age
    FROM (SELECT *, CAST(tranx_date AS DATE) AS day FROM purchases)
    WHERE customer_id IS NOT NULL AND tranx_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY customer_id"""
DISCOUNTED_FUTURE_VALUE_SQL = f"""
    SELECT coalesce(sub_segments, 'Unscored') AS sub_segments,
        sum(gross_amount * 1.1 ** (-date_diff('day', DATE '2024-12-31', tranx_date) / 365.25)) AS value
    FROM {PURCHASES} LEFT JOIN {SCORED_YEAR} USING (track_id)
    WHERE tranx_date > DATE '2024-12-31' AND tranx_date <= DATE '2027-12-31' GROUP BY ALL"""
KNOWN_CUSTOMERS_FUTURE_VALUE_SQL = DISCOUNTED_FUTURE_VALUE_SQL.removesuffix(
    "GROUP BY ALL"
) + (f"AND customer_id IN (SELECT customer_id FROM ({HISTORIES_SQL})) GROUP BY ALL")


def table(data, index_col):
    return (
        pd.DataFrame(data if isinstance(data, list) else collect_rows(data))
        .set_index(index_col)
        .sort_index()
    )


@pytest.fixture(scope="module")
def clean_dir(spark, tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("clean"), {"purchases": shoppers.purchases()}
    )


@pytest.fixture(scope="module")
def shop_dir(spark, tmp_path_factory):
    """Write purchases simulated from known parameters, mixed with edge-case rows."""
    purchases = shoppers.purchases() + odd_tables.build()["purchases"]
    return odd_tables.write(tmp_path_factory.mktemp("shop"), {"purchases": purchases})


@pytest.fixture(scope="module")
def outcomes(shop_dir):
    return table(run_duckdb_query(shop_dir, OUTCOMES_SQL), "track_id")


def build_backtest(spark, input_dir, condition="true"):
    transactions_df, sales_df = (
        read(spark, input_dir).where(condition)
        for read in (read_transactions, read_sales)
    )
    return propensity.Backtest.build(transactions_df, sales_df, YEAR_WINDOW)


def reference_auc(scores, labels):
    return (
        np.sign(np.subtract.outer(scores[labels].values, scores[~labels].values)).mean()
        + 1
    ) / 2


def test_churn_model_auc_exceeds_rfm_score_baseline(
    spark, shop_dir, outcomes, tmp_path
):
    predictions = table(
        propensity.predict_churn(build_backtest(spark, shop_dir), tmp_path), "track_id"
    )
    assert (
        predictions["churned"].equals(outcomes["churned"])
        and predictions["churn_probability"].between(0, 1).all()
    )
    aucs = {
        "model_auc": reference_auc(
            predictions["churn_probability"], predictions["churned"]
        ),
        "score_ranking_auc": reference_auc(
            -outcomes["final_rfm_score"], predictions["churned"]
        ),
    }
    assert aucs["model_auc"] > max(aucs["score_ranking_auc"], 0.8)
    assert propensity.read_quality_metrics(spark, tmp_path) == pytest.approx(
        aucs, abs=1e-12
    )


def test_spend_model_outperforms_constant_baseline(spark, shop_dir, outcomes, tmp_path):
    predictions = table(
        propensity.predict_spend(build_backtest(spark, shop_dir), tmp_path), "track_id"
    )
    assert (
        predictions["actual_spend"].equals(outcomes["actual_spend"])
        and predictions["predicted_spend"].between(0, 1e9).all()
    )
    actual, predicted = (
        np.log1p(predictions[name].to_numpy(float))
        for name in ("actual_spend", "predicted_spend")
    )
    errors = {
        "model_error": ((predicted - actual) ** 2).mean(),
        "constant_error": actual.var(),
    }
    assert errors["model_error"] < 0.7 * errors["constant_error"]
    assert propensity.read_quality_metrics(spark, tmp_path) == pytest.approx(errors)


@pytest.mark.parametrize(
    ("query", "predict", "column"),
    [
        (learning.churn_prediction, propensity.predict_churn, "churn_probability"),
        (learning.future_spend_prediction, propensity.predict_spend, "predicted_spend"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, odd_dir, tmp_path, query, predict, column
):
    expected_df = predict(
        build_backtest(spark, odd_dir, col("tranx_date") <= YEAR_WINDOW.closes_at),
        tmp_path,
    )
    assert table(query(spark, odd_dir), "track_id")[column].equals(
        table(expected_df, "track_id")[column]
    )


def test_models_without_history_fall_back_to_constant(spark, odd_dir, tmp_path):
    backtest = build_backtest(spark, odd_dir, "tranx_date >= '2024-12-01'")
    assert {
        row["churn_probability"]
        for row in collect_rows(propensity.predict_churn(backtest, tmp_path / "churn"))
    } == {0.5}
    assert {
        row["predicted_spend"]
        for row in collect_rows(propensity.predict_spend(backtest, tmp_path / "spend"))
    } == {0.0}


def log_likelihood_terms(params, repeat_days, last_age, observed_age):
    """Return the logs of the published BG/NBD likelihood terms for a purchase history: (active, churned)."""
    r, alpha, a, b = params

    def log_term(dropouts, survivals, duration):
        log_beta = (
            math.lgamma(a + dropouts)
            + math.lgamma(b + survivals)
            - math.lgamma(a + b + repeat_days)
        )
        log_normalizer = (
            math.lgamma(a)
            + math.lgamma(b)
            - math.lgamma(a + b)
            + math.lgamma(r)
            - r * math.log(alpha)
        )
        return (
            log_beta
            + math.lgamma(r + repeat_days)
            - (r + repeat_days) * math.log(alpha + duration)
            - log_normalizer
        )

    return log_term(0, repeat_days, observed_age), (
        log_term(1, repeat_days - 1, last_age) if repeat_days else -math.inf
    )


def mean_log_likelihood(params, histories):
    return np.mean(
        [np.logaddexp(*log_likelihood_terms(params, *history)) for history in histories]
    )


def expected_purchases_if_active(params, repeat_days, observed_age, horizon_days):
    """Evaluate the published closed-form expectation, summing the Gaussian hypergeometric series term by term."""
    r, alpha, a, b = params
    z = horizon_days / (alpha + observed_age + horizon_days)
    c = a + b + repeat_days - 1
    term = 1.0
    series_sum = 1.0
    for n in count():
        term *= (r + repeat_days + n) * (b + repeat_days + n) / (c + n) * z / (n + 1)
        series_sum += term
        if abs(term) < 1e-16 * abs(series_sum):
            return c / (a - 1) * (1 - (1 - z) ** (r + repeat_days) * series_sum)


def test_repeat_buying_model_maximizes_likelihood(spark, shop_dir):
    predictions = table(learning.repeat_purchase_model(spark, shop_dir), "customer_id")
    histories = table(run_duckdb_query(shop_dir, HISTORIES_SQL), "customer_id")
    assert predictions[list(HISTORY_COLUMNS)].equals(histories)

    (fitted_params,) = (
        predictions[[f"param_{name}" for name in PARAMETERS]]
        .drop_duplicates()
        .to_numpy()
    )
    candidate_params = [
        shoppers.TRUE_PARAMETERS.values(),
        *fitted_params * np.random.default_rng(1).uniform(0.97, 1.03, (30, 4)),
    ]
    fitted_log_likelihood = mean_log_likelihood(fitted_params, histories.values)
    assert all(
        mean_log_likelihood(params, histories.values) < fitted_log_likelihood
        for params in candidate_params
    )

    terms = np.array(
        [log_likelihood_terms(fitted_params, *history) for history in histories.values]
    )
    p_alive = np.exp(terms[:, 0] - np.logaddexp(*terms.T))
    expected = [
        expected_purchases_if_active(fitted_params, repeat_days, observed_age, 90)
        for repeat_days, _, observed_age in histories.values
    ]
    assert predictions["p_alive"].values == pytest.approx(p_alive, rel=1e-6)
    assert predictions["expected_days"].values == pytest.approx(
        p_alive * expected, rel=1e-6
    )


@pytest.mark.parametrize(
    "histories",
    [[(0, 0, 0)], [(0, 0, 30), (0, 0, 700)], [(730, 730, 730), (99, 99, 99)]],
)
def test_repeat_buying_model_stays_finite_on_degenerate_data(spark, histories):
    histories_df = create_df(
        spark, ", ".join(f"{name} int" for name in HISTORY_COLUMNS), histories
    )
    model = RepeatBuyingModel.fit(histories_df)
    assert all(0 < getattr(model, name) < math.inf for name in PARAMETERS)
    assert all(
        0 <= row["p_alive"] <= 1 and 0 <= row["expected_days"] < 91
        for row in collect_rows(model.predict(histories_df))
    )


def test_lifetime_values_approximate_discounted_future_spend(spark, clean_dir):
    predictions = table(
        learning.customer_lifetime_value(spark, clean_dir), "sub_segments"
    )
    actual = table(
        run_duckdb_query(clean_dir, DISCOUNTED_FUTURE_VALUE_SQL), "sub_segments"
    )["value"].reindex(predictions.index, fill_value=0)
    assert predictions["customers"].sum() == 1500 and predictions[
        "value_share"
    ].sum() == pytest.approx(1)
    assert predictions["total_lifetime_value"].sum() == pytest.approx(
        actual.sum(), rel=0.15
    )
    assert predictions["total_lifetime_value"].corr(actual) > 0.95
    assert predictions["retention_budget"].values == pytest.approx(
        predictions["value_at_risk"] / 20, abs=0.01
    )


def test_lifetime_values_are_finite_for_edge_case_customers(spark, odd_dir):
    predictions = table(learning.customer_value_estimates(spark, odd_dir), "track_id")
    assert set(predictions.index) == {
        str(row["customer_id"]) for row in run_duckdb_query(odd_dir, HISTORIES_SQL)
    }
    assert np.isfinite(predictions.to_numpy(float)).all() and (predictions >= 0).all(
        axis=None
    )
    value_if_active = predictions["discounted_days"] * predictions["spend_per_day"]
    assert predictions["lifetime_value"].values == pytest.approx(
        value_if_active * predictions["p_alive"], abs=0.01
    )


def test_sample_data_forecast_approximates_holdout_quarter(spark):
    input_dir = data_dir("sf0.1")
    ltv_df = lifetime_values(
        read_sales(spark, input_dir), BOTH_YEARS, ForecastConfig(quarters=1)
    )
    predictions = table(
        value_by_sub_segment(
            ltv_df, get_scored_customers(spark, input_dir, YEAR_WINDOW)
        ),
        "sub_segments",
    )
    actual = table(
        run_duckdb_query(input_dir, KNOWN_CUSTOMERS_FUTURE_VALUE_SQL), "sub_segments"
    )["value"]
    assert predictions["total_lifetime_value"].sum() == pytest.approx(
        actual.sum(), rel=0.2
    )
    assert predictions.loc["Unscored", "total_lifetime_value"] == pytest.approx(
        actual["Unscored"], rel=0.6
    )
    assert tuple(
        predictions.loc[SHARED_ACCOUNTS, ["customers", "retention_budget"]]
    ) == (1, 0)
    assert (
        predictions.loc["Unscored", "retention_budget"]
        < 0.02 * predictions["retention_budget"].sum()
    )

    churned_value_at_risk, total_value_at_risk = (
        ltv_df.where(condition).agg(F.sum("value_at_risk")).first()[0]
        for condition in ("p_alive < 0.01", "true")
    )
    assert churned_value_at_risk < 0.001 * total_value_at_risk


def test_lifetime_values_flag_non_convergence(spark, clean_dir, monkeypatch):
    monkeypatch.setattr(repeat_buying, "MAX_PASSES", 1)
    assert {
        row["converged"]
        for row in collect_rows(learning.customer_lifetime_value(spark, clean_dir))
    } == {False}


def test_roc_auc_distinguishes_nearly_equal_scores(spark):
    df = create_df(
        spark,
        "score double, hit boolean",
        [(0.5 + step * 1e-9, step >= 2) for step in (0, 1, 2, 3)],
    )
    assert propensity.compute_roc_auc(df, col("hit"), {"close": col("score")}) == {
        "close": 1.0
    }


def test_horizon_weights_use_mid_quarter_discounting():
    weights = ForecastConfig(quarters=4, discount_rate=0.2).horizon_weights()
    discounted_purchases = sum(
        cumulative_purchases * weight
        for cumulative_purchases, weight in enumerate(weights.values(), start=1)
    )
    assert discounted_purchases == pytest.approx(
        sum(1.2 ** -(eighths / 8) for eighths in (1, 3, 5, 7))
    )
