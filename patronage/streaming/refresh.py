"""Republish the customer table and the segment table whenever transactions arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, unix_date, when
from pyspark.sql.types import StructType

from patronage.concurrency import map_concurrently
from patronage.operators.metrics import compute_metrics_from_totals
from patronage.operators.scoring import score
from patronage.operators.summary import summarize_segments, with_uid
from patronage.operators.totals import clip_totals, merge_totals, to_row_totals
from patronage.operators.windows import DateWindow, LastDays, get_latest_epoch_day
from patronage.sources.csv_tables import read_csv, write_csv
from patronage.sources.tables import Table
from patronage.sources.versions import VersionedFolder
from patronage.streaming.base import StreamingJob, is_batch_committed


class RollingSegmentation(StreamingJob):
    """Publish versioned customer and segment tables for the last ``days`` from a stream of typed transactions.

    Transactions are never reread. The state holds each customer's daily totals within the window, plus one
    row for all earlier history, which is sufficient because the window only moves forward.
    """

    def __init__(
        self, spark: SparkSession, path: str, days: int, dimensions: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.days = LastDays(days).days
        self.dimensions = list(dimensions)
        self.keys = ["track_id", *self.dimensions]
        self.state = Table(spark, (self.folder / "state").path)
        self.editions = VersionedFolder(spark, (self.folder / "editions").path)

    def settings(self) -> dict:
        return {"days": self.days, "dimensions": self.dimensions}

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.state, batch_id):
            self._absorb(batch_df, batch_id)
        if not is_batch_committed(self.editions, batch_id):
            self._publish(batch_id)

    def _window(self) -> DateWindow:
        return DateWindow.ending_on_day(self.state.note().get("end_day"), self.days)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        candidate_end_days = (
            self.state.note().get("end_day"),
            get_latest_epoch_day(batch_df),
        )
        end_day = max(
            (day for day in candidate_end_days if day is not None), default=None
        )
        totals_df = to_row_totals(batch_df)
        if self.state.exists():
            state_df = self.state.read()
            totals_df = totals_df.select(*state_df.columns).union(state_df)
        # A window ends at 00:00, so midnight is bucketed separately from the rest of its day.
        event_time = col("last_at")
        day = to_date("last_at")
        day_bucket = unix_date(day) * 2 + (event_time > day).cast("int")
        time_bucket = when(
            event_time >= DateWindow.ending_on_day(end_day, self.days).opens_at,
            day_bucket,
        ).alias("slice")
        merged_df = merge_totals(totals_df, [*self.keys, time_bucket]).drop("slice")
        self.state.replace(merged_df, {"batch_id": batch_id, "end_day": end_day})

    def _publish(self, batch_id: int) -> None:
        window = self._window()
        totals_df = clip_totals(self.state.read(), window, latency=True)
        customers_df = with_uid(
            score(compute_metrics_from_totals(totals_df, window, self.dimensions))
        )
        tables = {
            "customers": customers_df,
            "segments": summarize_segments(customers_df, self.dimensions).repartition(
                1
            ),
        }
        with self.editions.publishing(
            self.editions.current(), {"batch_id": batch_id}
        ) as (staging, manifest):
            map_concurrently(
                self.spark,
                lambda name: write_csv(tables[name], (staging / name).path),
                tables,
            )
            manifest.schema = {
                name: df.schema.jsonValue() for name, df in tables.items()
            }

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest published version of the customer and segment tables."""
        version = self.editions.published()
        customers_df, segments_df = (
            read_csv(
                self.spark,
                (self.editions.folder / version.name / name).path,
                StructType.fromJson(schema),
            )
            for name, schema in version.schema.items()
        )
        return customers_df, segments_df
