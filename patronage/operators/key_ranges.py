"""Summarize a set of keys as a few range predicates to enable data skipping on sorted files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, shiftright
from pyspark.sql.types import IntegralType

MAX_RANGES = 256

_NUM_BUCKETS = 16_384


def build_key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate that matches null and every ``key_col`` value in ``df``, excluding the largest key gaps.

    Collects at most ``_NUM_BUCKETS`` rows to the driver. Returns an always-true predicate for non-integer keys.
    """
    if not isinstance(df.schema[key_col].dataType, IntegralType):
        return lit(True)
    quoted_key = "`{}`".format(key_col.replace("`", "``"))
    min_key, max_key = df.agg(F.min(quoted_key), F.max(quoted_key)).first()
    if min_key is None:
        return isnull(quoted_key)

    bucket = shiftright(
        col(quoted_key).cast("bigint"),
        ((max_key - min_key) // (_NUM_BUCKETS - 1)).bit_length(),
    )
    bounds = (
        df.filter(isnotnull(quoted_key))
        .groupBy(bucket)
        .agg(F.min(quoted_key), F.max(quoted_key))
        .collect()
    )
    _, starts, ends = zip(*sorted(bounds))
    largest_gap_indices = sorted(
        range(1, len(starts)), key=lambda i: ends[i - 1] - starts[i]
    )[: MAX_RANGES - 1]
    splits = [0, *sorted(largest_gap_indices), len(starts)]
    ranges = [
        f"{quoted_key} >= {starts[a]}L AND {quoted_key} <= {ends[b - 1]}L"
        for a, b in zip(splits, splits[1:])
    ]
    return isnull(quoted_key) | expr(_balanced_or_sql(ranges))


def _balanced_or_sql(conditions: list[str]) -> str:
    """Combine conditions into a balanced OR tree to limit recursion depth in Spark and Parquet."""
    mid = len(conditions) // 2
    return (
        f"({_balanced_or_sql(conditions[:mid])}) OR ({_balanced_or_sql(conditions[mid:])})"
        if mid
        else conditions[0]
    )
