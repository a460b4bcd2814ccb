"""Customer inactivity alerts, corrected when late-arriving rows invalidate them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lead,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from patronage.functions.money import money_total
from patronage.operators.ids import filter_identified_and_dated
from patronage.sources.scratch import materialize
from patronage.sources.tables import KeyedTable
from patronage.streaming.base import StreamingJob, is_batch_committed


class LapseAlerts(StreamingJob):
    """Maintain each customer's activity sessions from transactions with exact amounts.

    A session ends when the gap to the next purchase exceeds ``silence``. It becomes an alert once the maximum event
    time (the latest purchase across all customers) passes its ``lapsed_at``. Spark's built-in session windows would
    drop rows behind the watermark; persisting sessions lets arbitrarily late rows extend or merge them.

    The maximum event time is committed atomically with the sessions. Advancing it raises alerts for all inactive
    customers, so a batch only reads and writes the sessions of the customers it contains.
    """

    def __init__(
        self, spark: SparkSession, path: str, silence: timedelta = timedelta(days=90)
    ):
        super().__init__(spark, path)
        self.silence = silence
        self.spells = KeyedTable(spark, (self.folder / "spells").path, ["track_id"])

    def settings(self) -> dict:
        return {"silence": str(self.silence)}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_time = col("tranx_date")
        return filter_identified_and_dated(stream_df).select(
            "track_id",
            event_time.alias("first_purchase_at"),
            event_time.alias("last_purchase_at"),
            lit(1).alias("spell_rows"),
            col("amount").alias("spell_amount"),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.spells, batch_id):
            return
        # A tumbling window as long as the session gap can't contain a session break, so pre-aggregate without sorting.
        tumbling_window = window(
            "last_purchase_at",
            f"{self.silence // timedelta(microseconds=1)} microseconds",
        )
        intervals_df = materialize(_merge_intervals(batch_df, tumbling_window.start))
        batch_max_time = intervals_df.agg(
            unix_micros(F.max("last_purchase_at"))
        ).first()[0]
        max_event_time = max(
            (
                ts
                for ts in (batch_max_time, self.spells.note().get("clock"))
                if ts is not None
            ),
            default=None,
        )
        if self.spells.exists():
            intervals_df = intervals_df.union(
                self.spells.rows_for(intervals_df).select(*intervals_df.columns)
            )
        self.spells.upsert(
            self._spells(intervals_df), {"batch_id": batch_id, "clock": max_event_time}
        )

    def _spells(self, intervals_df: DataFrame) -> DataFrame:
        """Sessionize each customer's intervals, merging those that overlap or are at most ``silence`` apart."""
        customer_window = Window.partitionBy("track_id").orderBy("first_purchase_at")
        active_until = F.max("last_purchase_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = when(
            col("first_purchase_at") <= active_until + self.silence, 0
        ).otherwise(1)
        sessionized_df = intervals_df.withColumn("starts", is_new_session).withColumn(
            "spell", F.sum("starts").over(customer_window)
        )
        return _merge_intervals(sessionized_df, col("spell")).select(
            "track_id",
            (col("last_purchase_at") + self.silence).alias("lapsed_at"),
            *intervals_df.columns[1:],
            lead("first_purchase_at").over(customer_window).alias("returned_at"),
        )

    def read(self) -> DataFrame:
        """Return the current alerts. An alert with a non-null ``returned_at`` is closed."""
        version = self.spells.published()
        max_event_time = timestamp_micros(lit(version.note["clock"]).cast("bigint"))
        return self.spells.read(version).filter(col("lapsed_at") < max_event_time)


def _merge_intervals(intervals_df: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals_df.groupBy("track_id", group_key.alias("group"))
        .agg(
            F.min("first_purchase_at").alias("first_purchase_at"),
            F.max("last_purchase_at").alias("last_purchase_at"),
            F.sum("spell_rows").alias("spell_rows"),
            money_total("spell_amount").alias("spell_amount"),
        )
        .drop("group")
    )
