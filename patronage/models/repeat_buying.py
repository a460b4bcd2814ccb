"""The BG/NBD model of repeat buying (Fader, Hardie and Lee, 2005), with time in days.

Each active customer has a constant purchase rate drawn from a gamma distribution (r, alpha). After each repeat
purchase they churn permanently, with a per-customer probability drawn from a beta distribution (a, b).
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import combinations_with_replacement, product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log1p,
    pandas_udf,
    to_date,
    when,
)

from patronage.functions.constants import explode_records
from patronage.operators.ids import filter_identified
from patronage.operators.windows import DateWindow
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

PARAMETERS = ("r", "alpha", "a", "b")
HISTORY_COLUMNS = ("repeat_days", "last_age", "observed_age")

MAX_PASSES = 80
# The fit has converged when a Newton step's predicted gain in mean log-likelihood falls below this.
TOLERANCE = 1e-7
# Bound the parameters, since degenerate data (e.g. customers who never churn) drive them towards 0 or infinity.
_LOG_BOUND = np.log(1e9)
_MAX_LOG_STEP = 2.0
_STEP_LENGTHS = (2.0, 1.0, 0.5, 0.1, 0.01, 0.001)


def aggregate_daily_spend(transactions: DataFrame, window: DateWindow) -> DataFrame:
    """Aggregate ``amount`` and ``row_count`` per identified customer and purchase ``day`` in the window."""
    in_window_df = filter_identified(transactions).where(window.contains())
    aggs = (F.sum("amount").alias("amount"), count("*").alias("row_count"))
    return in_window_df.groupBy("track_id", to_date("tranx_date").alias("day")).agg(
        *aggs
    )


def compute_purchase_histories(
    days: DataFrame, window: DateWindow, *extra: Column
) -> DataFrame:
    """Compute each customer's repeat purchase days, age at the last purchase and age at the window end.

    ``days`` is the output of ``aggregate_daily_spend``.
    """
    first_day = F.min("day")
    return days.groupBy("track_id").agg(
        (count("*") - 1).cast("int").alias("repeat_days"),
        datediff(F.max("day"), first_day).alias("last_age"),
        datediff(window.end_date, first_day).alias("observed_age"),
        *extra,
    )


def _churn_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Return the log odds that a customer churned after their last purchase; null without repeat purchases."""
    repeats, last_age, observed_age = map(col, HISTORY_COLUMNS)
    inactivity_term = log1p((observed_age - last_age) / (alpha + last_age))
    return when(
        repeats > 0, F.log(a / (b + (repeats - 1))) + (r + repeats) * inactivity_term
    )


@dataclass(frozen=True)
class RepeatBuyingModel:
    r: float
    alpha: float
    a: float
    b: float
    mean_log_likelihood: float | None = None
    converged: bool = False

    @classmethod
    def fit(cls, histories: DataFrame) -> RepeatBuyingModel:
        """Maximize the likelihood of all customers by Newton's method, one pass over distinct histories per step."""
        with scratch_scope():
            evaluator = _LikelihoodEvaluator(histories)
            if not evaluator.customers:
                log.warning("the repeat-buying model has no customers to learn from")
                return cls(1.0, 1.0, 1.0, 1.0)
            best, converged = _maximize_likelihood(evaluator)
        model = cls(
            *np.exp(best.point).tolist(),
            mean_log_likelihood=best.value,
            converged=converged,
        )
        log.log(logging.INFO if converged else logging.WARNING, "fitted %s", model)
        return model

    def p_alive(self) -> Column:
        """Return the probability that a customer is still active at the end of the window."""
        log_odds = _churn_log_odds(*(lit(getattr(self, name)) for name in PARAMETERS))
        return coalesce(1 / (1 + exp(log_odds)), lit(1.0))

    def days_if_staying(self, horizons: Mapping[float, float]) -> Column:
        """Like ``days_if_active``, but assuming the customer never churns."""
        rate = (self.r + col("repeat_days")) / (self.alpha + col("observed_age"))
        return rate * sum(days * weight for days, weight in horizons.items())

    def days_if_active(self, horizons: Mapping[float, float]) -> Column:
        """Return the weighted sum of an active customer's expected purchase days within each horizon (in days).

        The closed form is undefined at a = 1 and suffers catastrophic cancellation near it. This sums positive
        terms instead: the probability of n purchases without churn, times the expected number made before churning.
        """
        r = self.r
        alpha = self.alpha
        a = self.a
        b = self.b
        horizon_weights = list(horizons.items())

        def sum_series(repeats: np.ndarray, age: np.ndarray, days: float) -> np.ndarray:
            total = np.zeros(len(age))
            indices = np.arange(len(age))
            odds = days / (alpha + age)
            log_pmf = -(r + repeats) * np.log1p(odds)
            survival = np.ones(len(age))
            purchases = np.zeros(len(age))
            n = 0
            while len(indices):
                pmf_ratio = (r + repeats + n) / (n + 1) * odds / (1 + odds)
                log_pmf = log_pmf + np.log(pmf_ratio)
                purchases = purchases + survival
                survival = survival * (b + repeats + n) / (a + b + repeats + n)
                term = np.exp(log_pmf) * purchases
                total[indices] += term
                unconverged = (pmf_ratio >= 1) | (
                    term * (1 + odds) > total[indices] * 1e-10
                )
                indices = indices[unconverged]
                repeats = repeats[unconverged]
                odds = odds[unconverged]
                log_pmf = log_pmf[unconverged]
                survival = survival[unconverged]
                purchases = purchases[unconverged]
                n += 1
            return total

        @pandas_udf("double")
        def expected_days_udf(repeats: pd.Series, age: pd.Series) -> pd.Series:
            distinct, inverse = np.unique(
                np.column_stack([repeats, age]), axis=0, return_inverse=True
            )
            return pd.Series(
                sum(
                    weight * sum_series(*distinct.T, days)
                    for days, weight in horizon_weights
                )[inverse]
            )

        return expected_days_udf("repeat_days", "observed_age")

    def predict(self, histories: DataFrame, days: int = 90) -> DataFrame:
        """Add ``p_alive`` and ``expected_days``, the expected number of purchase days in the next ``days`` days."""
        expected_days = self.p_alive() * self.days_if_active({days: 1.0})
        return histories.withColumns(
            {"p_alive": self.p_alive(), "expected_days": expected_days}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        VersionedFolder(spark, path).save_note(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RepeatBuyingModel:
        return cls(**VersionedFolder(spark, path).published().note)


class _LikelihoodResult(NamedTuple):
    """The mean log-likelihood and its derivatives at a point, all in log-parameter space."""

    point: np.ndarray
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


class _LikelihoodEvaluator:
    """Evaluates any number of candidate parameter sets in one aggregation over the distinct histories."""

    _PAIRS = tuple(combinations_with_replacement(PARAMETERS, 2))

    def __init__(self, histories: DataFrame):
        self.patterns = materialize(
            histories.groupBy(*HISTORY_COLUMNS).agg(count("*").alias("customers"))
        )
        # Safe to collect: at most one row per day of the window.
        histogram = dict(
            self.patterns.groupBy("repeat_days").sum("customers").collect()
        )
        counts = np.array(
            [
                histogram.get(repeats, 0)
                for repeats in range(max(histogram, default=0) + 1)
            ]
        )
        self.customers = int(counts.sum())
        self.with_more_repeats = self.customers - counts.cumsum()
        self.terms, self.sums = self._expressions()

    @classmethod
    def _expressions(cls) -> tuple[dict[str, Column], list[Column]]:
        """Build the age-dependent part of the log-likelihood and its first and second derivatives.

        This is the log-likelihood of being active plus ``log(1 + odds)``, where ``odds`` are the churn odds.
        """
        r, alpha, a, b = map(col, PARAMETERS)
        repeats, last_age, observed_age = map(col, HISTORY_COLUMNS)
        shape = r + repeats
        end_scale = 1 / (alpha + observed_age)
        last_scale = 1 / (alpha + last_age)
        exposure = log1p(observed_age / alpha)
        active = {
            (): repeats * F.log(end_scale) - r * exposure,
            ("r",): -exposure,
            ("alpha",): r / alpha - shape * end_scale,
            ("r", "alpha"): 1 / alpha - end_scale,
            ("alpha", "alpha"): shape * end_scale * end_scale - r / (alpha * alpha),
        }
        inverse_b = 1 / (b + greatest(repeats - 1, lit(0)))
        odds = {
            ("r",): F.log(last_scale / end_scale),
            ("alpha",): shape * (end_scale - last_scale),
            ("a",): 1 / a,
            ("b",): -inverse_b,
            ("r", "alpha"): end_scale - last_scale,
            ("alpha", "alpha"): shape
            * (last_scale * last_scale - end_scale * end_scale),
            ("a", "a"): -1 / (a * a),
            ("b", "b"): inverse_b * inverse_b,
        }
        log_odds = _churn_log_odds(r, alpha, a, b)
        zero = lit(0.0)
        p_churn = col("gone")
        softplus = coalesce(
            greatest(log_odds, zero) + log1p(exp(-F.abs(log_odds))), zero
        )
        sums = [active[()] + softplus]
        sums += [
            active.get((name,), zero) + p_churn * odds[(name,)] for name in PARAMETERS
        ]
        sums += [
            active.get(pair, zero)
            + p_churn
            * (odds.get(pair, zero) + (1 - p_churn) * odds[pair[:1]] * odds[pair[1:]])
            for pair in cls._PAIRS
        ]
        terms = {"gone": coalesce(1 / (1 + exp(-log_odds)), zero)}
        return terms, [
            F.sum(col("customers") * term).alias(f"sum_{index}")
            for index, term in enumerate(sums)
        ]

    def best_of(self, points: Sequence[np.ndarray]) -> _LikelihoodResult:
        candidates = [
            {
                "candidate": index,
                **dict(zip(PARAMETERS, np.exp(point).tolist(), strict=True)),
            }
            for index, point in enumerate(points)
        ]
        schema = "candidate int, r double, alpha double, a double, b double"
        candidates_df = self.patterns.select(
            "*", explode_records(candidates, schema)
        ).withColumns(self.terms)
        rows = sorted(candidates_df.groupBy("candidate").agg(*self.sums).collect())
        return max(
            (self._complete(points[index], sums) for index, *sums in rows),
            key=lambda result: result.value,
        )

    def _complete(self, point: np.ndarray, sums: Sequence[float]) -> _LikelihoodResult:
        """Add the gamma and beta function terms, computed as sums of logarithms over the repeat counts."""
        params = np.exp(point)
        value = sums[0]
        gradient = np.array(sums[1:5])
        hessian = np.zeros((4, 4))
        hessian[np.triu_indices(4)] = sums[5:]
        hessian += np.triu(hessian, 1).T
        weights = self.with_more_repeats
        for sign, names in ((1, ["r"]), (1, ["b"]), (-1, ["a", "b"])):
            mask = np.isin(PARAMETERS, names).astype(float)
            factors = mask @ params + np.arange(len(weights))
            value += sign * weights @ np.log(factors)
            gradient += sign * mask * (weights @ (1 / factors))
            hessian -= sign * np.outer(mask, mask) * (weights @ factors**-2.0)
        gradient *= params
        hessian = hessian * np.outer(params, params) + np.diag(gradient)
        return _LikelihoodResult(
            point,
            float(value / self.customers),
            gradient / self.customers,
            hessian / self.customers,
        )


def _maximize_likelihood(
    evaluator: _LikelihoodEvaluator,
) -> tuple[_LikelihoodResult, bool]:
    """Run Newton's method, initialized by a coarse grid search. Each pass evaluates several step lengths."""
    grid = product((0.3, 2.0), (10.0, 100.0), (0.1, 1.0), (1.0, 20.0))
    best = evaluator.best_of([np.log(start) for start in grid])
    for _ in range(MAX_PASSES):
        # Use absolute eigenvalues to get an ascent direction even where the log-likelihood is not concave.
        eigenvalues, eigenvectors = np.linalg.eigh(best.hessian)
        step = eigenvectors @ (
            eigenvectors.T @ best.gradient / np.maximum(np.abs(eigenvalues), 1e-10)
        )
        if step @ best.gradient < TOLERANCE:
            return best, True
        step *= min(1.0, _MAX_LOG_STEP / np.abs(step).max())
        candidates = [
            np.clip(best.point + length * step, -_LOG_BOUND, _LOG_BOUND).round(9)
            for length in _STEP_LENGTHS
        ]
        result = evaluator.best_of(candidates)
        if not result.value > best.value:
            break
        best = result
    return best, False
