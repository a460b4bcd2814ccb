"""Store for the latest version of each transaction line, partitioned by month of sale."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    struct,
    trunc,
    when,
    xxhash64,
)

from patronage.functions.constants import constant_date
from patronage.functions.money import MONEY_TYPE
from patronage.operators.joins import broadcast_if_small
from patronage.sources.scratch import materialize, scratch_scope
from patronage.sources.tables import PartitionedTable, date_of_partition
from patronage.sources.versions import Note

log = logging.getLogger(__name__)


class PurchaseStore:
    """Stores the latest row per ``line_id`` by ``loaded_at``, with a flag for whether it was ever ``revised``.

    Upserts are idempotent, and the result does not depend on the order in which batches arrive.
    """

    # Number of batch checksums to retain, so a replay costs one narrow scan instead of a comparison with the table.
    REMEMBERED_DELIVERIES = 1000
    # Once this many batches have added files to a month partition, the next batch compacts them.
    DELIVERIES_PER_MERGE = 48

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, "tranx_month")

    def upsert(self, batch_df: DataFrame) -> list[date | None]:
        """Atomically upsert a batch and return the months that changed.

        New lines are appended as new files. Only existing files that contain a revised line need to be rewritten.
        """
        checksum_expr = F.sum(
            xxhash64("line_id", "loaded_at").cast("decimal(28,0)")
        ).cast("string")
        checksum, min_id, max_id = batch_df.agg(
            checksum_expr, F.min("line_id"), F.max("line_id")
        ).first()
        applied_checksums = self.table.note().get("deliveries", [])
        if checksum in applied_checksums:
            log.info("the delivery is already in %s", self.table.folder.path)
            return []

        note = {
            "deliveries": [*applied_checksums, checksum][-self.REMEMBERED_DELIVERIES :]
        }
        with scratch_scope():
            incoming_df = _deduplicate_batch(batch_df)
            if self.table.partitions():
                months = self._merge(
                    materialize(incoming_df),
                    col("line_id").between(min_id, max_id),
                    note,
                )
            else:
                self.table.replace(_rebalance_by_month(incoming_df), note)
                months = self.table.partitions()
        log.info(
            "the delivery changed %d months of %s", len(months), self.table.folder.path
        )
        return months

    def _merge(
        self, incoming_df: DataFrame, id_range_filter: Column, note: Note
    ) -> list[date | None]:
        """Merge incoming lines. ``id_range_filter`` lets change detection skip files outside the batch's ID range."""
        existing_df = self.table.read_with_files()
        changes = materialize(
            _detect_changes(existing_df.filter(id_range_filter), incoming_df)
        )
        affected = changes.select(explode("months"), "file").distinct().collect()
        if months := list({month for month, _ in affected}):
            files = {file for _, file in affected if file}
            files.update(self.table.scattered_files(months, self.DELIVERIES_PER_MERGE))
            lines = _get_upserted_lines(incoming_df, changes)
            if files:
                file_filter = _month_in(list(set(map(date_of_partition, files)))) & col(
                    "file"
                ).isin(files)
                lines = lines.unionByName(
                    _get_retained_lines(
                        existing_df.filter(file_filter).drop("file"), changes
                    )
                )
            self.table.replace_files(
                lines.select(*existing_df.drop("file").columns), files, note
            )
        return months

    def lines(self) -> DataFrame:
        """Return the current lines with only their source columns."""
        return self.table.read().drop("revised", "tranx_month")

    def monthly_summary(self) -> DataFrame:
        """Aggregate lines, revised lines, customers and revenue by month. Undated lines have a null month."""
        return (
            self.table.read()
            .groupBy("tranx_month")
            .agg(
                count("*").alias("line_count"),
                count_if("revised").alias("revised_lines"),
                count_distinct("customer_id").alias("customers"),
                F.sum("gross_amount").cast(MONEY_TYPE).alias("amount"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
        )


def _month_in(months: list[date | None]) -> Column:
    month = col("tranx_month")
    return month.isin(*map(constant_date, months)) | (
        month.isNull() & lit(None in months)
    )


def _deduplicate_batch(batch_df: DataFrame) -> DataFrame:
    """Keep the latest version of each line in a batch. Partial aggregation combines duplicates before the shuffle."""
    latest = max_by(struct(*batch_df.drop("line_id").columns), "loaded_at").alias(
        "latest"
    )
    is_revised = (F.min("loaded_at") < F.max("loaded_at")).alias("revised")
    lines = (
        batch_df.groupBy("line_id")
        .agg(latest, is_revised)
        .select("line_id", "latest.*", "revised")
    )
    return lines.withColumn("tranx_month", trunc("tranx_date", "month"))


def _detect_changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the IDs of incoming lines that change the table, with the affected ``months`` and ``file``.

    ``wins`` is true for new lines and newer versions. An older version never replaces the existing row, but is
    included if it sets the ``revised`` flag for the first time. Only four narrow columns per side are compared.
    """
    existing_versions = existing_df.selectExpr(
        "line_id",
        "loaded_at AS held_at",
        "revised AS held_revised",
        "tranx_month AS held_month",
        "file",
    )
    is_matched = isnotnull("held_at")
    loaded_at = col("loaded_at")
    existing_loaded_at = col("held_at")
    is_revised = col("revised") | (
        is_matched & (col("held_revised") | (loaded_at != existing_loaded_at))
    )
    affected_months = (
        when(~is_matched, array("tranx_month"))
        .when(loaded_at > existing_loaded_at, array("tranx_month", "held_month"))
        .when(is_revised != col("held_revised"), array("held_month"))
    )
    joined_df = incoming_df.join(existing_versions, "line_id", "left").select(
        "line_id",
        is_matched.alias("is_held"),
        (~is_matched | (loaded_at > existing_loaded_at)).alias("wins"),
        is_revised.alias("revised"),
        affected_months.alias("months"),
        "file",
    )
    return joined_df.filter(isnotnull("months"))


def _get_retained_lines(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return existing lines that the batch does not replace. Small change sets are broadcast to avoid a shuffle."""
    matched_changes = changes.filter("is_held").select("line_id", "wins")
    is_replaced = col("wins")
    return (
        existing_df.join(broadcast_if_small(matched_changes), "line_id", "left")
        .filter(is_replaced.isNull() | ~is_replaced)
        .withColumn("revised", col("revised") | is_replaced.isNotNull())
        .drop("wins")
    )


def _get_upserted_lines(incoming_df: DataFrame, changes: DataFrame) -> DataFrame:
    upserts = changes.filter("wins").select("line_id", "revised")
    return _rebalance_by_month(incoming_df.drop("revised").join(upserts, "line_id"))


def _rebalance_by_month(lines: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files while letting Spark split large months across tasks."""
    return lines.hint("rebalance", "tranx_month").sortWithinPartitions(
        "tranx_month", "line_id"
    )
