"""Validate raw records and split them into accepted and quarantined sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, explode, isnull, split, when

from patronage.functions.conversion import with_pushdown_barrier
from patronage.functions.text import column_named, is_blank
from patronage.operators.mapping import ColumnMap

_TYPED_PREFIX = "_typed_"


def validate_records(raw_df: DataFrame, column_map: ColumnMap) -> DataFrame:
    """Add a ``faults`` column of comma-separated validation errors, or an empty string for valid records.

    A value is missing if it is null or blank, and bad if it is present but cannot be parsed. ``orders`` may be
    missing. Split the result with ``accepted`` and ``quarantined``.
    """
    typed_cols = {
        f"{_TYPED_PREFIX}{target}": expr
        for target, expr in column_map.expressions(raw_df).items()
    }
    unparsed = {
        target: isnull(f"{_TYPED_PREFIX}{target}") for target in column_map.sources
    }
    blank = {
        target: is_blank(column_named(name).cast("string"))
        for target, name in column_map.names_in(raw_df).items()
    }
    # Run the cheap null check first so that successfully parsed values skip the string scan.
    checks = {
        "missing_id": blank["track_id"],
        "missing_date": unparsed["tranx_date"] & blank["tranx_date"],
        "bad_date": unparsed["tranx_date"] & ~blank["tranx_date"],
        "missing_amount": unparsed["amount"] & blank["amount"],
        "bad_amount": unparsed["amount"] & ~blank["amount"],
    }
    if "orders" in column_map.sources:
        checks["bad_orders"] = unparsed["orders"] & ~blank["orders"]
    errors = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    )
    return raw_df.select("*", with_pushdown_barrier(typed_cols)).withColumn(
        "faults", errors
    )


def _typed_columns(validated_df: DataFrame) -> list[str]:
    return [name for name in validated_df.columns if name.startswith(_TYPED_PREFIX)]


def accepted(validated_df: DataFrame, key_col: str) -> DataFrame:
    """Return the valid records, selecting ``key_col`` and the typed columns."""
    typed_cols = (
        col(name).alias(name.removeprefix(_TYPED_PREFIX))
        for name in _typed_columns(validated_df)
    )
    return validated_df.filter(col("faults") == "").select(
        column_named(key_col), *typed_cols
    )


def quarantined(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their original columns and ``faults``."""
    return validated_df.filter(col("faults") != "").drop(*_typed_columns(validated_df))


def count_validation_errors(quarantined_df: DataFrame) -> DataFrame:
    """Count quarantined records per validation error, returning ``fault`` and ``entries`` columns."""
    errors_df = quarantined_df.select(explode(split("faults", ",")).alias("fault"))
    return errors_df.groupBy("fault").agg(count("*").alias("entries"))
