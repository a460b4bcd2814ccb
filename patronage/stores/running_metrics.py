"""Customer metrics for a fixed window, updated incrementally per batch without rereading history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from patronage.errors import InvalidParameters
from patronage.operators.totals import merge_totals, totals_to_metrics, to_window_totals
from patronage.operators.windows import DateWindow
from patronage.sources.tables import Table

log = logging.getLogger(__name__)


class RunningMetrics:
    """Stores one row of unrounded totals per customer. Customers with purchases only before the window are
    retained, because their last purchase is needed to compute latency if they buy again.
    """

    def __init__(self, spark: SparkSession, path: str, window: DateWindow):
        self.table = Table(spark, path)
        self.window = window
        if (stored_window := self.table.note().get("window", str(window))) != str(
            window
        ):
            raise InvalidParameters(
                f"{path} holds metrics for {stored_window}, not for {window}"
            )

    def applied_deliveries(self) -> list[int]:
        return self.table.note().get("deliveries", [])

    def merge(self, batch_id: int, transactions: DataFrame) -> bool:
        """Merge a batch, or return False if it was already applied. The batch ID is committed with the data."""
        applied_ids = self.applied_deliveries()
        if batch_id in applied_ids:
            log.info("delivery %d is already in %s", batch_id, self.table.folder.path)
            return False
        totals = to_window_totals(transactions, self.window, latency=True)
        totals = totals.withColumn(
            "last_delivery", when(col("row_count").isNotNull(), batch_id)
        )
        self.table.merge(
            totals,
            _merge_customer_totals,
            {"deliveries": [*applied_ids, batch_id], "window": str(self.window)},
        )
        return True

    def metrics(self) -> DataFrame:
        """Return the same metrics as a full recompute over all batches.

        ``last_delivery`` is the highest batch ID with an in-window row for the customer.
        """
        return totals_to_metrics(self.table.read(), self.window)


def _merge_customer_totals(totals: DataFrame) -> DataFrame:
    return merge_totals(
        totals, ["track_id"], F.max("last_delivery").alias("last_delivery")
    )
