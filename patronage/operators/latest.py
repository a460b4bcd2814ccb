"""Deduplicate repeated and redelivered records to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from patronage.functions.text import column_named


def first_per_key(df: DataFrame, key_col: str, order_by: Sequence[Column]) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark keeps only the first row per key in each task before the shuffle, so heavily duplicated keys are cheap.
    """
    row_number = F.row_number().over(
        Window.partitionBy(column_named(key_col)).orderBy(*order_by)
    )
    return (
        df.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def latest_per_key(df: DataFrame, key_col: str, *version_cols: str) -> DataFrame:
    """Return the row with the highest version for each key. ``version_cols`` after the first break ties."""
    return first_per_key(
        df, key_col, [column_named(name).desc() for name in version_cols]
    )


def deduplicate_by_version(df: DataFrame, key_col: str, version_col: str) -> DataFrame:
    """Apply ``latest_per_key``, keeping all rows with a null key. Only columns used downstream are shuffled."""
    has_key = column_named(key_col).isNotNull()
    return latest_per_key(df.filter(has_key), key_col, version_col).union(
        df.filter(~has_key)
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with each row's occurrence count in ``copies``."""
    return df.groupBy(*map(column_named, df.columns)).agg(count("*").alias("copies"))
