"""Daily revenue and buyers per value segment, from the live stream of sales."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, to_date, when

from patronage.functions.constants import constant_date
from patronage.functions.money import money_total
from patronage.functions.scores import label_or_fallback
from patronage.operators.ids import with_string_id
from patronage.operators.joins import fits_broadcast
from patronage.sources.scratch import materialize
from patronage.sources.tables import KeyedTable, Table
from patronage.streaming.base import StreamingJob, is_batch_committed

_VISIT_KEYS = ["tranx_day", "track_id"]


class DailyRevenue(StreamingJob):
    """Aggregate totals by day and value segment from transactions with exact amounts and a ``loaded_at`` timestamp.

    Rows loaded more than ``grace`` after the sale are late and are aggregated separately. Distinct buyer counts are
    exact: a ledger of (day, customer) pairs identifies the buyers in a batch not yet counted for that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        customers: DataFrame,
        grace: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, path)
        self.segments = customers.select("track_id", "segments")
        self.grace = grace
        self.totals = Table(spark, (self.folder / "totals").path)
        self.ledger = KeyedTable(spark, (self.folder / "buyers").path, _VISIT_KEYS)

    def settings(self) -> dict:
        return {"grace": str(self.grace)}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_late = coalesce(
            col("loaded_at") > col("tranx_date") + self.grace, lit(False)
        )
        return stream_df.filter(col("tranx_date").isNotNull()).select(
            to_date("tranx_date").alias("tranx_day"),
            "track_id",
            (~is_late).cast("bigint").alias("row_count"),
            when(~is_late, col("amount")).alias("amount"),
            is_late.cast("bigint").alias("late_rows"),
            when(is_late, col("amount")).alias("late_amount"),
        )

    def handle_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The ledger is committed last, so a retried batch finds the same new buyers as its first attempt.
        if is_batch_committed(self.ledger, batch_id):
            return
        visits_df = self._with_new_buyers(
            materialize(
                with_string_id(batch_df.groupBy(*_VISIT_KEYS).agg(*_sum_aggregates()))
            )
        )
        if not is_batch_committed(self.totals, batch_id):
            self.totals.replace(self._totals_with(visits_df), {"batch_id": batch_id})
        new_buyers_df = visits_df.filter(col("buyers") > 0).select(*_VISIT_KEYS)
        self.ledger.upsert(
            new_buyers_df.sortWithinPartitions("tranx_day"), {"batch_id": batch_id}
        )

    def _with_new_buyers(self, visits_df: DataFrame) -> DataFrame:
        """Add a ``buyers`` column: 1 for a customer's first on-time row of the day, otherwise 0."""
        is_eligible = col("track_id").isNotNull() & (col("row_count") > 0)
        if not self.ledger.exists():
            return visits_df.withColumn("buyers", is_eligible.cast("bigint"))
        # On-time rows span only a few days, so Parquet min/max statistics prune most of the ledger.
        min_day, max_day = map(
            constant_date,
            visits_df.filter(is_eligible)
            .agg(F.min("tranx_day"), F.max("tranx_day"))
            .first(),
        )
        seen_df = self.ledger.rows_for(
            visits_df.filter(is_eligible), col("tranx_day").between(min_day, max_day)
        )
        flagged_df = visits_df.join(
            seen_df.withColumn("seen", lit(True)), _VISIT_KEYS, "left"
        )
        return materialize(
            flagged_df.withColumn(
                "buyers", (is_eligible & col("seen").isNull()).cast("bigint")
            ).drop("seen")
        )

    def _totals_with(self, visits_df: DataFrame) -> DataFrame:
        segments_df = self.segments
        customer_ids_df = visits_df.select("track_id")
        if fits_broadcast(customer_ids_df):
            # Prefilter with a semi join: the left join alone would shuffle every stored customer, even for a small batch.
            segments_df = segments_df.join(
                broadcast(customer_ids_df), "track_id", "left_semi"
            )
        enriched_df = visits_df.join(segments_df, "track_id", "left")
        subtotals_df = enriched_df.withColumn(
            "segments", label_or_fallback(col("track_id"), col("segments"))
        )
        if self.totals.exists():
            subtotals_df = subtotals_df.drop("track_id").unionByName(self.totals.read())
        return (
            subtotals_df.groupBy("tranx_day", "segments")
            .agg(*_sum_aggregates(), F.sum("buyers").alias("buyers"))
            .select(
                "tranx_day",
                "segments",
                "row_count",
                "buyers",
                "amount",
                "late_rows",
                "late_amount",
            )
        )

    def read(self) -> DataFrame:
        return self.totals.read()


def _sum_aggregates() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in ("row_count", "late_rows")),
        *(money_total(name).alias(name) for name in ("amount", "late_amount")),
    ]
