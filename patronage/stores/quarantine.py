"""Validate a raw source, storing valid records as typed rows and quarantining the rest with their errors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from patronage.operators import screening
from patronage.operators.latest import deduplicate_with_counts
from patronage.operators.mapping import ColumnMap
from patronage.sources.tables import TableSet

log = logging.getLogger(__name__)


class QuarantineStore:
    """Stores deduplicated accepted and quarantined records. Records sharing a ``key`` must be exact duplicates."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.tables = TableSet(spark, path)
        self.key = key

    def load(self, raw_df: DataFrame, columns: ColumnMap) -> dict[str, int]:
        """Validate ``raw_df``, overwrite both tables and return the record count per validation error."""
        validated_df = screening.validate_records(raw_df, columns)
        accepted_df = screening.accepted(validated_df, self.key)
        quarantined_df = screening.quarantined(validated_df)
        self.tables.replace(
            {
                "accepted": deduplicate_with_counts(accepted_df),
                "quarantined": deduplicate_with_counts(quarantined_df),
            }
        )
        error_counts = dict(
            sorted(screening.count_validation_errors(self.quarantined()).collect())
        )
        log.info("quarantined entries per fault: %s", error_counts)
        return error_counts

    def accepted(self) -> DataFrame:
        return self.tables.read("accepted").drop("copies")

    def quarantined(self) -> DataFrame:
        return self.tables.read("quarantined").drop("copies")

    def verdicts(self) -> DataFrame:
        """Return each record's occurrence count (``copies``), ``status`` and validation errors (``faults``)."""
        accepted_df, quarantined_df = (
            self.tables.read(status).select(
                self.key, "copies", lit(status).alias("status"), errors.alias("faults")
            )
            for status, errors in (
                ("accepted", lit("")),
                ("quarantined", col("faults")),
            )
        )
        return accepted_df.union(quarantined_df)
