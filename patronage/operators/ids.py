"""Helpers for filtering and casting ``track_id``, shared by most reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def filter_identified(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``track_id``."""
    return df.filter(col("track_id").isNotNull())


def filter_identified_and_dated(transactions: DataFrame) -> DataFrame:
    """Keep transactions with a non-null ``track_id`` and ``tranx_date``."""
    return filter_identified(transactions).filter(col("tranx_date").isNotNull())


def with_string_id(df: DataFrame) -> DataFrame:
    """Cast ``track_id`` to string to match the metrics and scores schemas. Cheapest after an aggregation."""
    return df.withColumn("track_id", col("track_id").cast("string"))
