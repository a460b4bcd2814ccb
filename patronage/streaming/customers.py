"""Streaming jobs that maintain per-customer tables from typed transactions.

A stateful aggregation tracks each customer's totals, with partial aggregation before the shuffle. Each
micro-batch emits the updated totals of the affected customers, so upserting it is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from patronage.functions.scores import LABELS, METRICS, SCORES, Cutpoints
from patronage.operators.ids import filter_identified
from patronage.operators.scoring import score_with_cutpoints
from patronage.operators.totals import (
    merge_totals,
    to_row_totals,
    totals_to_metrics,
    to_window_totals,
)
from patronage.operators.windows import DateWindow, get_latest_epoch_day
from patronage.sources.tables import KeyedTable
from patronage.streaming.base import StreamingJob


class StreamingMetrics(StreamingJob):
    """Maintains lifetime metrics for each customer."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.totals = KeyedTable(spark, (self.folder / "totals").path, ["track_id"])

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return merge_totals(to_row_totals(stream_df), ["track_id"])

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_df, {"batch_id": batch_id})

    def read(self) -> DataFrame:
        """Return lifetime metrics, with recency relative to the latest transaction date across all customers.

        Recency is computed at read time because storing it would require updating every row for each new day.
        """
        totals = self.totals.read()
        latest_day = get_latest_epoch_day(totals, "last_at")
        lifetime_totals = filter_identified(totals).withColumn(
            "previous_at", lit(None).cast("timestamp")
        )
        return totals_to_metrics(
            lifetime_totals, DateWindow.ending_on_day(latest_day, 0)
        ).drop("start_date", "end_date")


class StreamingSegments(StreamingJob):
    """Maintains each identified customer's scores and segments for a fixed window, using fixed cut points."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, window: DateWindow, cutpoints: Cutpoints
    ):
        super().__init__(spark, path)
        self.window = window
        self.cutpoints = cutpoints
        self.segments = KeyedTable(spark, (self.folder / "segments").path, ["track_id"])

    def settings(self) -> dict:
        return {
            "window": self.window.to_json(),
            "cutpoints": {name: list(self.cutpoints[name]) for name in METRICS},
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return merge_totals(
            to_window_totals(filter_identified(stream_df), self.window, latency=False),
            ["track_id"],
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_with_cutpoints(
            totals_to_metrics(batch_df, self.window), self.cutpoints
        )
        self.segments.upsert(
            scored_df.select("track_id", *METRICS, *SCORES, *LABELS),
            {"batch_id": batch_id},
        )

    def read(self) -> DataFrame:
        return self.segments.read()
