"""Each customer's distance to the next score threshold, for timing and sizing marketing offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from patronage.functions.money import cents, from_cents
from patronage.functions.scores import (
    METRICS,
    MAX_SCORE,
    Cutpoints,
    Scores,
    cutpoint_array,
    bucketize,
)
from patronage.operators.ids import filter_identified
from patronage.operators.scoring import score_with_cutpoints


def compute_score_targets(metrics: DataFrame, cutpoints: Cutpoints) -> DataFrame:
    """Compute each identified customer's distance to a score change, assuming fixed cut points.

    ``days_left`` is how long they can stay inactive before dropping to ``lapses_to``. ``rows_needed`` and
    ``spend_needed`` are the minimum increases that raise the F and M scores. Each is null at the end of its scale.
    """
    thresholds = cutpoint_array([cutpoints])[0]

    def get_upper_bound(metric: str, bucket: Column) -> Column:
        return get(thresholds[metric], bucket - 1)

    max_recency = get_upper_bound("recency", MAX_SCORE + 1 - col("r_score"))
    max_rows = get_upper_bound("frequency", col("f_score"))
    max_spend = get_upper_bound("monetary_value", col("m_score"))
    lapsed = Scores(
        MAX_SCORE + 1 - bucketize(max_recency + 1, thresholds["recency"]),
        col("f_score"),
        col("m_score"),
    )
    return score_with_cutpoints(filter_identified(metrics), cutpoints).select(
        "track_id",
        *METRICS,
        "rfm_score",
        "sub_segments",
        (max_recency - col("recency")).cast("int").alias("days_left"),
        when(max_recency.isNotNull(), lapsed.sub_segment()).alias("lapses_to"),
        (max_rows + 1 - col("frequency")).cast("bigint").alias("rows_needed"),
        from_cents(cents(max_spend) + 1 - cents(col("monetary_value"))).alias(
            "spend_needed"
        ),
    )
