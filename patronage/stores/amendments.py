"""Apply back-office corrections to transaction lines and report their effect on customer segments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from patronage.operators.ids import filter_identified
from patronage.operators.latest import latest_per_key
from patronage.sources.tables import TableSet

UPSERT, VOID = "upsert", "void"
AMENDED_COLUMNS = ("customer_id", "tranx_date", "gross_amount", "quantity")


def _is_valid_change_kind() -> Column:
    return coalesce(col("change_kind").isin(UPSERT, VOID), lit(False))


def get_latest_changes(amendments: DataFrame) -> DataFrame:
    """Return each line's latest upsert or void as a ``change`` struct, breaking ties by highest ``amendment_id``."""
    latest_df = latest_per_key(
        amendments.filter(_is_valid_change_kind()),
        "line_id",
        "amended_at",
        "amendment_id",
    )
    return latest_df.select(
        "line_id", struct("change_kind", *AMENDED_COLUMNS).alias("change")
    )


def apply_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``get_latest_changes`` output to ``lines`` (one row per line_id) and flag changed lines as ``amended``.

    A void deletes the line. An upsert overwrites the amended columns, even with nulls, or inserts the line if it
    is missing. The previous row is retained and flagged as ``superseded``. Reapplying the same changes to the
    non-superseded rows leaves them unchanged.
    """
    is_amended = isnotnull("change")
    is_superseded = col("superseded")
    emit_current = ~is_amended | (col("change.change_kind") == UPSERT)
    emit_previous = is_amended & isnotnull("was_there")
    superseded_flags = explode(
        array(when(emit_current, False), when(emit_previous, True))
    )
    is_upserted = is_amended & ~is_superseded
    values = {
        name: when(is_upserted, col("change")[name]).otherwise(col(name))
        for name in AMENDED_COLUMNS
    }
    return (
        lines.withColumn("was_there", lit(True))
        .join(changes, "line_id", "full")
        .withColumn("superseded", superseded_flags)
        .filter(is_superseded.isNotNull())
        .withColumns({**values, "amended": is_amended})
        .drop("change", "was_there")
    )


class CorrectedLines:
    """Stores corrected lines, their superseded values, and invalid amendments that need manual review."""

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableSet(spark, path)

    def restate(self, purchases: DataFrame, amendments: DataFrame) -> None:
        """Apply amendments to the latest loaded version of each line and atomically overwrite both tables.

        Purchases are read and shuffled only once because the join reuses the partitioning from deduplication.
        """
        line_versions = apply_changes(
            latest_per_key(purchases, "line_id", "loaded_at"),
            get_latest_changes(amendments),
        )
        invalid_df = amendments.filter(~_is_valid_change_kind()).distinct()
        self.tables.replace(
            {"lines": line_versions, "set_aside": invalid_df},
            partition_by={"lines": "superseded"},
        )

    def lines(self) -> DataFrame:
        return self.tables.read("lines").filter("NOT superseded").drop("superseded")

    def lines_before(self) -> DataFrame:
        """Return each line's ID and amendable columns as they were before the amendments."""
        return (
            self.tables.read("lines")
            .filter("superseded OR NOT amended")
            .select("line_id", *AMENDED_COLUMNS)
        )

    def set_aside(self) -> DataFrame:
        """Return the distinct amendments with an invalid ``change_kind``."""
        return self.tables.read("set_aside")


def compare_segments(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare each identified customer's frequency, monetary value and sub-segment across two scoring runs.

    The ``moved`` column flags customers whose sub-segment changed.
    """
    columns = ("frequency", "monetary_value", "sub_segments")

    def select_prefixed(customers: DataFrame, prefix: str) -> DataFrame:
        return filter_identified(customers).select(
            "track_id", *(col(name).alias(f"{prefix}_{name}") for name in columns)
        )

    segment_changed = ~col("old_sub_segments").eqNullSafe(col("new_sub_segments"))
    paired_columns = (
        f"{prefix}_{name}" for name in columns for prefix in ("old", "new")
    )
    return (
        select_prefixed(old_df, "old")
        .join(select_prefixed(new_df, "new"), "track_id", "full")
        .select("track_id", *paired_columns, segment_changed.alias("moved"))
    )
