"""Monitor segmentation inputs for metric drift and for outlier accounts that distort means and totals."""

from __future__ import annotations

from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, lit, log, rint

from patronage.functions.scores import METRICS, SCORES, MAX_SCORE
from patronage.operators.ids import filter_identified
from patronage.operators.panel import MetricsPanel
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.scoring import score_with_cutpoints
from patronage.operators.windows import DateWindow
from patronage.sources.readers import create_literal_df
from patronage.sources.scratch import materialize

# Added to every score's count, so that an empty bucket has a small non-zero share.
_SMOOTHING = 0.5


def drift(
    transactions: DataFrame, baseline: DateWindow, current: DateWindow
) -> DataFrame:
    """Compute each metric's population stability index (PSI) and its per-score terms. Always returns 15 rows.

    Both windows are scored against the baseline's cut points. As a rule of thumb, a PSI below 0.1 is
    stable, and one above 0.25 calls for new cut points.
    """
    panel = MetricsPanel(transactions, [baseline, current])
    combined = panel.rows([baseline]).withColumn("is_baseline", lit(True))
    combined = combined.union(
        panel.rows([current]).withColumn("is_baseline", lit(False))
    )
    counts = (
        score_with_cutpoints(combined, panel.cutpoints[baseline])
        .select(
            "is_baseline",
            *(
                col(score).alias(metric)
                for metric, score in zip(METRICS, SCORES, strict=True)
            ),
        )
        .unpivot("is_baseline", list(METRICS), "metric", "score")
        .groupBy("metric", "score")
        .agg(
            count_if(col("is_baseline")).alias("baseline_customers"),
            count_if(~col("is_baseline")).alias("current_customers"),
        )
    )
    grid = create_literal_df(
        transactions.sparkSession,
        product(METRICS, range(1, MAX_SCORE + 1)),
        "metric string, score int",
    )

    by_metric = Window.partitionBy("metric")
    smoothed = {
        period: col(f"{period}_customers") + _SMOOTHING
        for period in ("baseline", "current")
    }
    baseline_share = col("baseline_share")
    current_share = col("current_share")
    return (
        grid.join(broadcast(counts), ["metric", "score"], "left")
        .fillna(0)
        .withColumns(
            {
                f"{period}_share": count / F.sum(count).over(by_metric)
                for period, count in smoothed.items()
            }
        )
        .withColumn(
            "drift",
            (current_share - baseline_share) * log(current_share / baseline_share),
        )
        .withColumn("stability_index", F.sum("drift").over(by_metric))
    )


def find_outliers(
    metrics: DataFrame, *, level: Fraction = Fraction(95, 100), factor: int = 3
) -> DataFrame:
    """Return identified customers whose frequency or absolute monetary value exceeds ``factor`` times its quantile.

    ``high_frequency`` suggests a shared walk-in account, and ``high_value`` a mistyped amount.
    ``row_share`` is the account's share of all identified transactions.
    """
    customers = materialize(
        filter_identified(metrics).withColumn(
            "cents", rint(F.abs("monetary_value") * 100)
        )
    )
    quantiles = exact_quantiles(customers, ["frequency", "cents"], [level])
    thresholds = {
        name: result.values[0] * factor
        for name, result in quantiles.items()
        if result.value_count
    }
    total_rows = customers.agg(F.sum("frequency")).scalar()
    flagged = customers.withColumns(
        {
            "high_frequency": col("frequency") > thresholds.get("frequency"),
            "high_value": coalesce(col("cents") > thresholds.get("cents"), lit(False)),
            "row_share": col("frequency") / total_rows,
        }
    )
    return flagged.filter(col("high_frequency") | col("high_value")).drop("cents")
