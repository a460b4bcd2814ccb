"""Helpers for the two ``ids`` column formats: an integer array, or packed little-endian unsigned 32-bit integers.

Training loaders memory-map packed ids, and Spark transfers them without per-element processing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from patronage.llm.common.arrays import (
    from_binary_array,
    from_list_array,
    to_binary_array,
    to_list_array,
)

ID_BYTES = 4


def ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def has_packed_ids(df: DataFrame) -> bool:
    return isinstance(df.schema["ids"].dataType, BinaryType)


def to_id_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    return (
        to_binary_array(ids.astype("<i4", copy=False), ID_BYTES * offsets)
        if packed
        else to_list_array(ids, offsets)
    )


def from_id_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and offsets from either format. Null rows are treated as empty, and null ids become -1."""
    if pa.types.is_list(column.type):
        return from_list_array(column)
    data, offsets = from_binary_array(column)
    if (offsets % ID_BYTES).any():
        raise ValueError(f"packed ids take {ID_BYTES} bytes each")
    return data.view("<i4"), offsets // ID_BYTES
