"""Score metrics against cut points and assign segment labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, rint, struct

from patronage.functions.scores import (
    METRICS,
    SCORES,
    Cutpoints,
    Scores,
    cutpoint_array,
)
from patronage.operators.cutpoints import QUINTILES, compute_cutpoints
from patronage.operators.group_quantiles import quantiles_by_group
from patronage.operators.joins import skew_join
from patronage.operators.metrics import compute_metrics
from patronage.operators.windows import DateWindow
from patronage.sources.scratch import materialize


def score_rows(metrics: DataFrame, *, missing_amount_lowest: bool = False) -> DataFrame:
    """Replace the ``cutpoints`` struct with the three RFM scores, their code, mean and sum, and segment labels."""
    metric_cols = {name: col(name) for name in METRICS}
    score_exprs = Scores.of(
        metric_cols, col("cutpoints"), missing_amount_lowest=missing_amount_lowest
    )
    scored_df = metrics.withColumns(score_exprs._asdict()).drop("cutpoints")

    scores = Scores(*map(col, SCORES))
    total = scores.total()
    return scored_df.withColumns(
        {
            "rfm_score": scores.code(),
            "rfm_score_avg": rint(total * 100 / 3) / 100,
            "final_rfm_score": total,
            "segments": scores.value_segment(),
            "sub_segments": scores.sub_segment(),
        }
    )


def score_with_cutpoints(
    metrics: DataFrame, cutpoints: Cutpoints, *, missing_amount_lowest: bool = False
) -> DataFrame:
    """Score every row against the same cut points, passed as data so that new values reuse the compiled plan."""
    with_cutpoints = metrics.withColumn(
        "cutpoints", explode(cutpoint_array([cutpoints]))
    )
    return score_rows(with_cutpoints, missing_amount_lowest=missing_amount_lowest)


def score(metrics: DataFrame, *, rank_error: float | None = None) -> DataFrame:
    """Score rows against quintiles computed from the same data.

    Metrics and cut points are computed eagerly, once. The returned DataFrame only reads and scores them.
    """
    metrics = materialize(metrics)
    return score_with_cutpoints(
        metrics, compute_cutpoints(metrics, rank_error=rank_error)
    )


def score_within_groups(
    metrics: DataFrame,
    group_cols: Sequence[str],
    *,
    rank_error: float | None = None,
    missing_amount_lowest: bool = False,
) -> DataFrame:
    """Score materialized metrics against per-group quintiles and add the group size as ``peers``."""
    group_quantiles = quantiles_by_group(
        metrics, group_cols, METRICS, QUINTILES, rank_error
    )
    aliases = {
        metric: [f"_{metric}_{i}" for i in range(len(QUINTILES))] for metric in METRICS
    }
    flat_exprs = [
        f"{metric}.values[{i}] AS {name}"
        for metric in METRICS
        for i, name in enumerate(aliases[metric])
    ]
    cutpoints_df = materialize(
        group_quantiles.selectExpr(
            *group_cols, "recency.value_count AS peers", *flat_exprs
        )
    )

    cutpoints = struct(
        *(array(*aliases[metric]).alias(metric) for metric in METRICS)
    ).alias("cutpoints")
    joined_df = skew_join(metrics, cutpoints_df, group_cols, null_safe=True).select(
        *metrics.columns, "peers", cutpoints
    )
    return score_rows(joined_df, missing_amount_lowest=missing_amount_lowest)


def score_customers(transactions: DataFrame, window: DateWindow) -> DataFrame:
    """Compute each customer's RFM metrics, scores and labels for a window, using exact cut points."""
    metrics = compute_metrics(transactions, window, latency=False).select(
        "track_id", *METRICS
    )
    return score(metrics).withColumns(
        {"start_date": window.start_date, "end_date": window.end_date}
    )
