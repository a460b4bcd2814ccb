"""Ranks and running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from patronage.operators.joins import skew_join
from patronage.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """For each name in ``sums``, add ``running_<name>`` (including the current row) and ``total_<name>``.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, and each partition
    is summed independently and offset by the totals of preceding partitions. ``order_by`` must have no ties.
    """
    # Range boundaries are sampled, so materialize to keep partition IDs consistent across both uses.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_cols, "_range"]

    # This window processes only one row per range partition in each group.
    offset_window = Window.partitionBy(*group_cols or [lit(0)]).orderBy("_range")
    preceding_frame = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy(*keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
        .select(
            *keys,
            *(
                coalesce(F.sum(name).over(preceding_frame), lit(0)).alias(
                    f"running_{name}"
                )
                for name in sums
            ),
            *(F.sum(name).over(full_frame).alias(f"total_{name}") for name in sums),
        )
    )

    running_frame = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(expr).over(running_frame)
        for name, expr in sums.items()
    }
    return (
        skew_join(partitioned_df, materialize(offsets), keys, null_safe=True)
        .withColumns(running_totals)
        .drop("_range")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their row number as ``rank``. ``order_by`` must have no ties."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark applies the group limit within each task before the shuffle.
        ranked_df = df.withColumn(
            "rank",
            row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(col("rank") <= n)
    ranked_df = with_running_totals(df, order_by, {"rows": lit(1)}, group_cols).filter(
        col("running_rows") <= n
    )
    return ranked_df.select(*df.columns, col("running_rows").cast("int").alias("rank"))
