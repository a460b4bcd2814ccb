"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.types import BinaryType, StringType

from patronage.operators.hot_keys import HotKeys

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 16


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named columns. With ``null_safe``, null keys match."""
    aliases = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if null_safe else "="
    condition = expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether a DataFrame with a flat schema is small enough to broadcast.

    Estimates the uncompressed size from the data, since file size is a poor proxy for it.
    """
    byte_lengths = [
        coalesce(octet_length(field.name), lit(0))
        for field in rows.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    (size_bytes,) = rows.agg(
        F.sum(sum(byte_lengths, lit(_FIELD_BYTES * len(rows.columns))))
    ).first()
    return (size_bytes or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if small enough. Otherwise the join shuffles, so its other side should have no hot keys."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    small: bool | None = None,
    key_source: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise each hot key of ``rows`` is salted in proportion to its size, and its
    lookup rows are replicated per salt. Both inputs are read more than once, so materialize expensive ones.

    Args:
        small: the precomputed result of ``fits_broadcast(lookup)``, if available.
        key_source: a cheaper DataFrame with the same keys as ``rows``, used for hot key detection.
        hot: the precomputed hot keys of ``rows``, if available.
    """
    if fits_broadcast(lookup) if small is None else small:
        return join_on(rows, broadcast(lookup), keys, how, null_safe=null_safe)

    if hot is None:
        hot = HotKeys.find(rows if key_source is None else key_source, keys)
    if not hot:
        return join_on(rows, lookup, keys, how, null_safe=null_safe)
    salted_df = rows.withColumn("_salt", hot.lane(*rows.columns))
    salt_values = explode(sequence(lit(0), hot.lanes() - 1))
    replicated_lookup = _align_key_types(rows, lookup, keys).withColumn(
        "_salt", salt_values
    )
    return join_on(
        salted_df, replicated_lookup, [*keys, "_salt"], how, null_safe=null_safe
    ).drop("_salt")


def _align_key_types(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the lookup's join keys to their types in ``rows``, so that equal keys have equal hashes.

    Lookup rows whose key cannot be cast losslessly would never match, so they are dropped.
    """
    for key in keys:
        if (target_type := rows.schema[key].dataType) != lookup.schema[key].dataType:
            cast_key = col(key).try_cast(target_type)
            lookup = lookup.filter(cast_key.eqNullSafe(col(key))).withColumn(
                key, cast_key
            )
    return lookup
