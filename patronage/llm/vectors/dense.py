"""Dense matrix helpers for embeddings, and k-means clustering on a sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit

from patronage.llm.common.arrays import from_list_array

# K-means need not converge: the centres are only used for an index whose candidates are verified.
_KMEANS_PASSES = 8


def is_finite(vector_col: str) -> Column:
    """Return a non-null boolean column: true if the vector is not null and has no null, NaN or infinite component."""
    return coalesce(
        forall(vector_col, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


def to_matrix(vectors: pa.Array, dim: int, dtype: type = np.float64) -> np.ndarray:
    """Convert vectors to a matrix with one row each, zero-padding shorter vectors to ``dim``."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), dim), dtype)
    matrix[np.arange(dim) < np.diff(offsets)[:, None]] = values
    return matrix


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )


def fit_centres(points: np.ndarray, k: int) -> np.ndarray:
    """Fit at most ``k`` k-means centres. ``points`` must already be in random order."""
    _, unique_indices = np.unique(points, axis=0, return_index=True)
    centres = points[np.sort(unique_indices)[:k]]
    for _ in range(_KMEANS_PASSES):
        nearest = squared_distances(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
