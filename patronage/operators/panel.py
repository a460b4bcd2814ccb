"""Compute customer metrics for multiple date windows at once, for backfills and comparisons over time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, posexplode, struct, when, zip_with

from patronage.functions.constants import constant_array
from patronage.functions.scores import METRICS, Cutpoints, Scores, cutpoint_array
from patronage.operators.cutpoints import QUINTILES
from patronage.operators.ids import with_string_id
from patronage.operators.metrics import TIMESTAMP_COLUMNS
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.scoring import score_rows
from patronage.operators.totals import (
    MERGE_FUNCTIONS,
    has_decimal_amount,
    build_metric_columns,
    to_row_totals,
)
from patronage.operators.windows import DateWindow
from patronage.session import setting
from patronage.sources.scratch import materialize


class MetricsPanel:
    """Per-customer metrics for up to a few dozen windows, equivalent to running each window separately.

    Transactions are read and shuffled once, at construction. The panel has one row per ``track_id`` and one
    column per window, so comparing a customer across windows needs no further shuffle. With ``latency``, the
    metrics also include total latency and the first and last transaction timestamps.
    """

    def __init__(
        self,
        transactions: DataFrame,
        windows: Sequence[DateWindow],
        *,
        latency: bool = False,
    ):
        self._names = {
            window: f"window_{index}" for index, window in enumerate(windows)
        }
        span = DateWindow.spanning(windows)
        totals = to_row_totals(
            transactions.filter(
                col("tranx_date") <= span.closes_at if latency else span.contains()
            )
        )
        structs = (
            _window_metrics_struct(totals, window, latency).alias(name)
            for window, name in self._names.items()
        )
        # Many windows generate methods over the JVM's 8000-byte JIT limit. This makes Spark fall back to smaller ones.
        with setting(
            transactions.sparkSession, "spark.sql.codegen.hugeMethodLimit", "8000"
        ):
            self._table = materialize(
                with_string_id(totals.groupBy("track_id").agg(*structs))
            )

    @cached_property
    def cutpoints(self) -> dict[DateWindow, Cutpoints]:
        """Exact cut points for each window, computed in shared passes over the data."""
        paths = {
            (window, metric): f"{name}.{metric}"
            for window, name in self._names.items()
            for metric in METRICS
        }
        quantiles = exact_quantiles(self._table, list(paths.values()), QUINTILES)
        return {
            window: {
                metric: quantiles[paths[window, metric]].values for metric in METRICS
            }
            for window in self._names
        }

    def side_by_side(
        self,
        windows: Sequence[DateWindow],
        label_fn: Callable[[Scores], Column] = Scores.sub_segment,
    ) -> DataFrame:
        """Return one row per customer active in any of ``windows``, with ``metrics`` and ``labels`` arrays.

        Both arrays have one element per window, which is null if the customer made no purchase in it.
        """

        def compute_label(metrics: Column, cutpoints: Column) -> Column:
            return when(metrics.isNotNull(), label_fn(Scores.of(metrics, cutpoints)))

        names = [self._names[window] for window in windows]
        active_df = self._table.dropna(how="all", subset=names).select(
            "track_id", array(*names).alias("metrics")
        )
        return active_df.withColumn(
            "labels", zip_with("metrics", self._cutpoints_of(windows), compute_label)
        )

    def rows(self, windows: Sequence[DateWindow]) -> DataFrame:
        """Return one row per customer and window with a purchase, including metrics, start_date and end_date."""
        return self._numbered_rows(windows).drop("window_number")

    def scored_rows(self, windows: Sequence[DateWindow]) -> DataFrame:
        """Return ``rows`` with scores and labels based on each window's cut points."""
        window_cutpoints = get(self._cutpoints_of(windows), "window_number")
        return score_rows(
            self._numbered_rows(windows).withColumn("cutpoints", window_cutpoints)
        ).drop("window_number")

    def _cutpoints_of(self, windows: Sequence[DateWindow]) -> Column:
        return cutpoint_array([self.cutpoints[window] for window in windows])

    def _numbered_rows(self, windows: Sequence[DateWindow]) -> DataFrame:
        dates = [
            {"start_date": window.start, "end_date": window.end} for window in windows
        ]
        window_dates = get(
            constant_array(dates, "struct<start_date date, end_date date>"),
            "window_number",
        )
        exploded_metrics = posexplode(array(*map(self._names.get, windows))).alias(
            "window_number", "metrics"
        )
        return (
            self._table.select("track_id", exploded_metrics)
            .filter("metrics IS NOT NULL")
            .withColumn("dates", window_dates)
            .select("track_id", "metrics.*", "dates.*", "window_number")
        )


def _window_metrics_struct(
    totals: DataFrame, window: DateWindow, latency: bool
) -> Column:
    """Aggregate a customer's metrics for the window into a struct, or null if they made no purchase in it."""
    in_window = window.contains("last_at")
    timestamp = col("last_at")
    aggs = {
        name: merge(when(in_window, col(name)))
        for name, merge in MERGE_FUNCTIONS.items()
        if name in totals.columns
    }
    if latency:
        aggs["previous_at"] = F.max(when(timestamp < window.opens_at, timestamp))
    metrics = build_metric_columns(aggs, window, exact_money=has_decimal_amount(totals))
    field_names = (
        (*METRICS, *TIMESTAMP_COLUMNS, "total_latency") if latency else METRICS
    )
    return when(
        aggs["last_at"].isNotNull(),
        struct(*(metrics[name].alias(name) for name in field_names)),
    )
