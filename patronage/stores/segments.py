"""Stored scoring results: frozen cut points, each customer's current segment, and dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lead, least, row_number

from patronage.analytics.history import snapshots
from patronage.functions.scores import LABELS, METRICS, Cutpoints
from patronage.operators.cutpoints import compute_cutpoints
from patronage.operators.ids import filter_identified
from patronage.operators.metrics import compute_metrics
from patronage.operators.windows import DateWindow
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.tables import PartitionedTable, Table
from patronage.sources.versions import VersionedFolder

_RUN_COLUMNS = ("end_date", *METRICS, *LABELS)


class BaselineCutpoints:
    """Stores the cut points of a baseline window so that scores are comparable across periods."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedFolder(spark, path)

    def freeze(self, transactions: DataFrame, window: DateWindow) -> None:
        with scratch_scope():
            cutpoints = compute_cutpoints(
                materialize(
                    compute_metrics(transactions, window, latency=False).select(
                        *METRICS
                    )
                )
            )
        self.versions.save_note({"window": window.to_json(), "cutpoints": cutpoints})

    def window(self) -> DateWindow:
        return DateWindow.from_json(self.versions.published().note["window"])

    def cutpoints(self) -> Cutpoints:
        return self.versions.published().note["cutpoints"]


class CurrentSegments:
    """Stores one row per customer, from their latest scoring run by end date."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def upsert(self, scored_df: DataFrame) -> None:
        """Upsert the scored customers from one run. Runs may be replayed or arrive out of order.

        The table is fully rewritten because a run rescores most customers. This also keeps it readable as plain
        Parquet by other systems.
        """
        incoming_df = filter_identified(scored_df).select(
            "track_id", col("end_date").alias("first_end_date"), *_RUN_COLUMNS
        )
        self.table.merge(incoming_df, _latest_run_per_customer)

    def read(self) -> DataFrame:
        return self.table.read()


def _latest_run_per_customer(rows: DataFrame) -> DataFrame:
    """Keep the latest row per customer, given at most two rows each.

    Ordering by all run columns breaks ties deterministically, regardless of the order in which runs arrive.
    """
    window_spec = Window.partitionBy("track_id").orderBy(*map(desc, _RUN_COLUMNS))
    first_end_date = least("first_end_date", lead("first_end_date").over(window_spec))
    ranked_df = rows.withColumns(
        {"first_end_date": first_end_date, "age": row_number().over(window_spec)}
    )
    return ranked_df.filter(col("age") == 1).drop("age")


class SnapshotHistory:
    """Stores snapshots of each identified customer's metrics and labels, partitioned by ``end_date``."""

    # Longer backfills are split into batches of this size. Each batch reads the transactions once.
    SNAPSHOTS_PER_STEP = 24

    def __init__(self, spark: SparkSession, path: str, days: int = 365):
        self.table = PartitionedTable(spark, path, "end_date")
        self.days = days

    def take(self, transactions: DataFrame, end_dates: Sequence[date]) -> None:
        """Compute the snapshots for ``end_dates``, overwriting only those partitions."""
        for dates in batched(sorted(set(end_dates)), self.SNAPSHOTS_PER_STEP):
            with scratch_scope():
                self.table.replace_partitions(
                    snapshots(transactions, dates, self.days), dates
                )

    def read(self) -> DataFrame:
        return self.table.read()
