"""Compute column quantiles, either exactly or with a bounded rank error.

The quantile ``p`` of ``n`` values is the value at ascending rank ``ceil(p * n)``, with no interpolation.
Nulls and NaNs are ignored. All requested columns share the same passes over the data.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, inline, percentile_approx, struct

from patronage.errors import InvalidParameters
from patronage.functions.constants import constant_array

# Each refinement pass splits every unresolved range into this many bins.
BINS_PER_PASS = 2048


class Quantiles(NamedTuple):
    """A column's value count and its quantile at each level. All quantiles are None if the count is zero."""

    value_count: int
    values: tuple[float | None, ...]


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


class _RankSearch(NamedTuple):
    """Search state: the target is the ``rank``-th smallest column value between ``low`` and ``high``, inclusive."""

    low: float
    high: float
    rank: int


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-null, non-NaN ``value``, with the column index as ``series``."""
    casts_sql = ", ".join(f"double({name})" for name in columns)
    unpivoted_df = df.selectExpr(
        *id_cols, f"posexplode(array({casts_sql})) AS (series, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL AND NOT isnan(value)")


def value_bucket() -> Column:
    """Map ``value`` to a monotonically non-decreasing integer bucket, without needing the value range.

    Buckets widen with magnitude, which suits long-tailed data: 320 buckets cover values up to 10,000, about 1,000
    cover values up to a million, and all values above a trillion share the last bucket.
    """
    return expr("int(sign(value) * 32 * sqrt(sqrt(least(abs(value), 1e12))))")


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Fraction]
) -> dict[str, Quantiles]:
    """Compute exact quantiles without sorting or shuffling the values.

    A histogram locates the bin containing each target rank. Later passes split only those bins, until each holds
    one distinct value. Ties add no cost, and amounts take two or three passes, so ``df`` should be materialized.
    """
    histograms = _compute_histograms(
        unpivot_values(df, columns), "series", value_bucket()
    )
    counts, searches = {}, {}
    for series, name in enumerate(columns):
        bins = histograms[series]
        counts[name] = sum(bin_.size for bin_ in bins)
        for level in levels if bins else ():
            searches[name, level] = _narrow_to_bin(
                bins, max(1, math.ceil(level * counts[name]))
            )

    while unresolved := {
        key: search for key, search in searches.items() if search.low < search.high
    }:
        searches |= _refine_searches(df, unresolved)
    return {
        name: Quantiles(
            count,
            tuple(searches[name, level].low if count else None for level in levels),
        )
        for name, count in counts.items()
    }


def _refine_searches(
    df: DataFrame, searches: Mapping[tuple[str, Fraction], _RankSearch]
) -> dict[tuple[str, Fraction], _RankSearch]:
    """Narrow every search to one bin of its range in a single pass, reading only the columns being searched."""
    ranges = defaultdict(list)
    for index, ((name, _), search) in enumerate(searches.items()):
        ranges[name].append({"search": index, "low": search.low, "high": search.high})
    ranges_by_series = constant_array(
        list(ranges.values()), "array<struct<search int, low double, high double>>"
    )
    candidates = (
        unpivot_values(df, list(ranges))
        .select("value", inline(get(ranges_by_series, "series")))
        .filter("value >= low AND value <= high")
    )
    # Give each endpoint its own bin so that even an infinitely wide range shrinks.
    bin_id = expr(f"""CASE value WHEN low THEN -1 WHEN high THEN -2
        ELSE try_cast((value - low) / (high - low) * {BINS_PER_PASS} AS int) END""")
    histograms = _compute_histograms(candidates, "search", bin_id)
    return {
        key: _narrow_to_bin(histograms[index], search.rank)
        for index, (key, search) in enumerate(searches.items())
    }


def _compute_histograms(
    df: DataFrame, group_col: str, bin_id: Column
) -> dict[int, list[_Bin]]:
    """Collect the non-empty bins for each group. The result size is bounded by the bin count, not the row count."""
    bins = df.groupBy(group_col, bin_id).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    histograms = defaultdict(list)
    for group_id, _, low, high, size in bins.collect():
        histograms[group_id].append(_Bin(low, high, size))
    return histograms


def _narrow_to_bin(bins: Sequence[_Bin], rank: int) -> _RankSearch:
    for bin_ in sorted(bins):
        if rank <= bin_.size:
            return _RankSearch(bin_.low, bin_.high, rank)
        rank -= bin_.size
    raise RuntimeError(
        "the rows changed between two passes; materialize them before taking quantiles"
    )


def validate_rank_error(rank_error: float) -> None:
    if not 1e-6 <= rank_error < 1:
        raise InvalidParameters(
            f"the rank error must be at least 0.000001 and below 1, not {rank_error}"
        )


def approximate_quantiles_agg(
    col_name: str, levels: Sequence[Fraction], rank_error: float
) -> Column:
    """Aggregate a column into its ``value_count`` and quantile ``values``, accurate to ``rank_error * n`` ranks."""
    validate_rank_error(rank_error)
    value = expr(f"nanvl(double({col_name}), NULL)")
    # The sketch rounds ranks on both merge and query, so reserve half the error budget for rounding.
    quantiles = percentile_approx(
        value, [float(level) for level in levels], math.ceil(2 / rank_error)
    )
    return struct(F.count(value).alias("value_count"), quantiles.alias("values"))


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Fraction], rank_error: float
) -> dict[str, Quantiles]:
    """Compute approximate quantiles in a single pass.

    Each result is an observed value within ``rank_error * n`` ranks of the exact quantile.
    """
    result_row = df.agg(
        *(approximate_quantiles_agg(name, levels, rank_error) for name in columns)
    ).first()
    return {
        name: Quantiles(count, tuple(values or [None] * len(levels)))
        for name, (count, values) in zip(columns, result_row, strict=True)
    }
