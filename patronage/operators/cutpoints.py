"""The quintile cut points of recency, frequency and monetary value."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from patronage.functions.scores import METRICS, Cutpoints
from patronage.operators.quantiles import (
    Quantiles,
    approximate_quantiles,
    exact_quantiles,
)
from patronage.sources.readers import create_literal_df

QUINTILES = (Fraction(1, 5), Fraction(2, 5), Fraction(3, 5), Fraction(4, 5))

_TABLE_SCHEMA = (
    "metric string, value_count bigint, q20 double, q40 double, q60 double, q80 double"
)


def _compute_quintiles(
    metrics: DataFrame, rank_error: float | None
) -> dict[str, Quantiles]:
    if rank_error is None:
        return exact_quantiles(metrics, METRICS, QUINTILES)
    return approximate_quantiles(metrics, METRICS, QUINTILES, rank_error)


def compute_cutpoints(
    metrics: DataFrame, *, rank_error: float | None = None
) -> Cutpoints:
    """Compute the four cut points of each metric. Exact results take several passes, so materialize ``metrics``.

    If ``rank_error`` is set, they are approximated in a single pass, within that relative rank error.
    """
    return {
        name: quantiles.values
        for name, quantiles in _compute_quintiles(metrics, rank_error).items()
    }


def build_cutpoint_table(
    metrics: DataFrame, *, rank_error: float | None = None
) -> DataFrame:
    """Like ``compute_cutpoints``, with one row per metric. An empty metric has a count of 0 and null cut points."""
    rows = [
        (name, count, *values)
        for name, (count, values) in _compute_quintiles(metrics, rank_error).items()
    ]
    return create_literal_df(metrics.sparkSession, rows, _TABLE_SCHEMA)
