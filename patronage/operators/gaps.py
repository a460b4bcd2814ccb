"""Calendar days between a customer's consecutive purchases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, row_number, to_date, when

from patronage.operators.hot_keys import HotKeys
from patronage.session import get_shuffle_partitions

# Range partitions have sampled bounds and still contain duplicate days, so make them smaller than shuffle partitions.
_RANGES_PER_PARTITION = 2


def _days_since_previous(
    window_spec: WindowSpec, date_col: str = "tranx_date"
) -> Column:
    return datediff(date_col, lag(date_col).over(window_spec))


def with_gaps(
    transactions: DataFrame,
    keys: Sequence[str] = ("track_id",),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``lag_diff``: days since the key's previous dated row; null for its first row and for undated rows.

    Regular keys use a single window. Hot keys are processed separately to avoid sorting all their rows in one task.
    """
    order_by = ["tranx_date", *tie_break]
    df = transactions.withColumn("_day", to_date("tranx_date"))
    hot_keys, hot_days = HotKeys.find_each(df, [keys, ["_day", *keys]])
    gap = _days_since_previous(Window.partitionBy(*keys).orderBy(*order_by))
    regular_df = transactions.filter(~hot_keys.is_hot()).withColumn("lag_diff", gap)
    return (
        regular_df.unionByName(_compute_hot_key_gaps(df, hot_keys, hot_days, order_by))
        if hot_keys
        else regular_df
    )


def _compute_hot_key_gaps(
    df: DataFrame, hot_keys: HotKeys, hot_days: HotKeys, order_by: Sequence[str]
) -> DataFrame:
    """Compute gaps for hot keys by bucketing their rows by day, salting any day that is itself hot.

    Every row after the first in a bucket follows another from the same day, so its gap is 0. Only the first rows
    of a key's buckets share a window partition, where the remaining gaps are computed.
    """
    day, is_first = col("_day"), col("_leads")
    bucket_window = Window.partitionBy("_day", "_lane", *hot_keys.keys).orderBy(
        *order_by
    )
    salted_df = (
        df.filter(hot_keys.is_hot())
        .withColumn("_lane", hot_days.lane(*order_by))
        .withColumn("_leads", (row_number().over(bucket_window) == 1) & day.isNotNull())
    )

    non_first_salt = when(~is_first, F.hash(day, "_lane"))
    first_rows_window = Window.partitionBy(non_first_salt, *hot_keys.keys).orderBy(
        *order_by
    )
    gap = when(is_first, _days_since_previous(first_rows_window)).when(
        day.isNotNull(), 0
    )
    return salted_df.withColumn("lag_diff", gap).drop("_day", "_lane", "_leads")


def purchase_days(
    transactions: DataFrame,
    keys: Sequence[str] = ("track_id",),
    *,
    cluster_by: str | None = None,
) -> DataFrame:
    """Return one row per key and purchase ``day``, with its ``visit`` number and the ``gap`` since the previous one.

    Rows with a null key or date are dropped. Days are deduplicated before numbering, so each key has at most
    one row per calendar day.

    Deduplication needs an extra shuffle, which is worthwhile only if keys often have several rows per day. With
    ``cluster_by`` (one of the keys), rows are shuffled once and clustered by that column, at the cost of more scans.
    """
    valid_df = transactions.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "tranx_date"))
    )
    key_window = Window.partitionBy(*keys).orderBy("day")
    dated_df = valid_df.select(*keys, to_date("tranx_date").alias("day"))
    days = (
        _cluster_distinct_days(dated_df, keys, cluster_by)
        if cluster_by
        else dated_df.distinct()
    )
    return days.withColumns(
        {
            "visit": row_number().over(key_window),
            "gap": _days_since_previous(key_window, "day"),
        }
    )


def _cluster_distinct_days(
    df: DataFrame, keys: Sequence[str], cluster_by: str
) -> DataFrame:
    """Deduplicate and partition rows so that a window over each key's days needs no further shuffle or sort.

    Range partitioning splits a frequent ``cluster_by`` value across tasks by the other keys. It cannot split a hot
    key, so those are deduplicated first. Remaining duplicates are dropped after sorting, which avoids a hash table.
    """
    if hot_keys := HotKeys.find(df, keys):
        df = df.filter(~hot_keys.is_hot()).unionByName(
            df.filter(hot_keys.is_hot()).distinct()
        )
    num_partitions = _RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    dedup_window = Window.partitionBy(*keys, "day").orderBy("day")
    return (
        df.repartitionByRange(
            num_partitions, cluster_by, *(name for name in keys if name != cluster_by)
        )
        .withColumn("_copy", row_number().over(dedup_window))
        .filter(col("_copy") == 1)
        .drop("_copy")
    )
