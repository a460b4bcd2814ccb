"""Quantiles within groups, for any number of groups of any size. See ``quantiles`` for the definition."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, struct

from patronage.operators.joins import skew_join
from patronage.operators.quantiles import (
    approximate_quantiles_agg,
    unpivot_values,
    value_bucket,
)
from patronage.sources.scratch import materialize


def quantiles_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    levels: Sequence[Fraction],
    rank_error: float | None = None,
) -> DataFrame:
    """Return one row per group, with a struct of ``value_count`` and quantile ``values`` for each of ``value_cols``.

    Quantiles are exact unless ``rank_error`` is set. The first pass counts values per bucket to locate each target
    rank. The second counts each distinct value in only those buckets, so no single task holds all of a group's
    rows. Materialize ``df`` before calling.
    """
    if rank_error is not None:
        sketches = (
            approximate_quantiles_agg(name, levels, rank_error).alias(name)
            for name in value_cols
        )
        return df.groupBy(*group_cols).agg(*sketches)

    keys = [*group_cols, "series", "band"]
    values = unpivot_values(df, value_cols, group_cols).withColumn(
        "band", value_bucket()
    )
    candidates = (
        skew_join(
            values,
            materialize(_find_target_buckets(values, group_cols, levels)),
            keys,
            "inner",
            null_safe=True,
        )
        .groupBy(*keys, "value")
        .agg(
            count("*").alias("copies"),
            F.max("before").alias("before"),
            F.max("value_count").alias("value_count"),
        )
    )
    rank = col("before") + F.sum("copies").over(
        Window.partitionBy(*keys).orderBy("value")
    )
    return (
        candidates.withColumn("rank", rank)
        .groupBy(*group_cols)
        .agg(
            *(
                _quantiles_struct(series, levels).alias(name)
                for series, name in enumerate(value_cols)
            )
        )
    )


def _rank_reached_sql(rank_expr: str, level: Fraction) -> str:
    """Build a SQL predicate for whether a rank is at least the level's target rank, using integer arithmetic."""
    return f"({rank_expr}) * {level.denominator} >= greatest(1, value_count * {level.numerator})"


def _find_target_buckets(
    values: DataFrame, group_cols: Sequence[str], levels: Sequence[Fraction]
) -> DataFrame:
    """Find the buckets containing a target rank, with the number of values ``before`` each and in its series."""
    running_window = Window.partitionBy(*group_cols, "series").orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predicates = (
        f"(NOT {_rank_reached_sql('before', level)} AND {_rank_reached_sql('before + size', level)})"
        for level in levels
    )
    return (
        values.groupBy(*group_cols, "series", "band")
        .agg(count("*").alias("size"))
        .withColumns(
            {
                "before": F.sum("size").over(running_window) - col("size"),
                "value_count": F.sum("size").over(full_window),
            }
        )
        .filter(" OR ".join(predicates))
        .drop("size")
    )


def _quantiles_struct(series: int, levels: Sequence[Fraction]) -> Column:
    exprs = (
        f"min(value) FILTER (WHERE series = {series} AND {_rank_reached_sql('rank', level)})"
        for level in levels
    )
    return struct(
        expr(f"coalesce(max(value_count) FILTER (WHERE series = {series}), 0)").alias(
            "value_count"
        ),
        array(*map(expr, exprs)).alias("values"),
    )
