"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, xxhash64

from patronage.session import setting
from patronage.sources.scratch import materialize

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return documents.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    return select_id_and_text(documents).filter(isnotnull("doc_id"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(
    df: DataFrame, key: str, size: int, total_rows: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes: a uniform sample independent of partitioning and retries.

    Rows are pre-filtered by a hash threshold. Otherwise, every task would emit its own top ``size`` rows.
    """
    key_hash = xxhash64(key)
    fraction = (1.25 * size + 100) / max(
        df.count() if total_rows is None else total_rows, 1
    )
    return (
        df.filter(key_hash <= min(int(2**64 * fraction), 2**64 - 1) - 2**63)
        .orderBy(key_hash, key)
        .limit(size)
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files without waiting for garbage collection."""
    with setting(df.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize(df)
