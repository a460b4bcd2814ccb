"""K-means on low-dimensional standardized features, fitting several values of k in the same passes.

Spark ML fits one k at a time, and its initialization depends on how the rows are partitioned. Here the initial
centres come from a coarse histogram of all rows, so they are deterministic and close to convergence, and each
pass over the data updates the centres for every k. This takes a few passes instead of hundreds.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    rint,
    when,
)

from patronage.errors import ConvergenceError
from patronage.functions.constants import explode_records

Point = tuple[float, ...]

# In standard deviations. With three features the histogram has at most 25^3 bins, regardless of the data.
CELL_WIDTH = 1 / 3
CELLS_EACH_SIDE = 12
TOLERANCE = 0.005

MAX_PASSES = 1000
RESTARTS = 16


@dataclass(frozen=True)
class Cluster:
    """A cluster centre with the count, mean and sum of squared distances of the points assigned to it."""

    centre: Point
    size: int
    mean: Point
    within_ss: float


def _sort_centres(centres: Iterable[Point]) -> list[Point]:
    """Sort centres by their last coordinate, which determines the cluster ids."""
    return sorted(centres, key=lambda centre: centre[::-1])


def assign(
    points: DataFrame, features: Sequence[str], centres: Mapping[int, Sequence[Point]]
) -> DataFrame:
    """Return one row per point and ``k`` with the nearest centre's 1-based ``cluster_id``. Ties go to the lower id."""
    max_k = max([2, *centres])
    distances = {
        f"_to_{index}": expr(
            " + ".join(
                f"pow(`{name}` - get(_centres, {index})[{axis}], 2)"
                for axis, name in enumerate(features)
            )
        )
        for index in range(max_k)
    }
    min_distance = least(*distances)
    cluster_id = coalesce(
        *(
            when(col(name) == min_distance, label)
            for label, name in enumerate(distances, 1)
        )
    )
    centre_records = [
        {"k": k, "_centres": list(k_centres)} for k, k_centres in centres.items()
    ]
    return (
        points.select(
            "*", explode_records(centre_records, "k int, _centres array<array<double>>")
        )
        .withColumns(distances)
        .select(
            *points.columns,
            "k",
            cluster_id.alias("cluster_id"),
            min_distance.alias("squared_distance"),
        )
    )


def count_distinct_points(
    points: DataFrame, features: Sequence[str], enough: int
) -> int:
    """Count distinct points, capped at ``enough``."""
    return points.select(*features).distinct().limit(enough).count()


def fit(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int]
) -> dict[int, list[Cluster]]:
    """Fit non-empty clusters for each k in ``k_values``. No k may exceed the number of distinct points.

    ``points`` is scanned several times, so materialize it first. Raises ``ConvergenceError`` if the centres do not
    converge within ``MAX_PASSES``.
    """
    if not k_values:
        return {}
    bins, weights = _build_histogram(points, features)
    unconverged = {k: _initialize_centres(bins, weights, k) for k in k_values}
    fitted: dict[int, list[Cluster]] = {}
    for _ in range(MAX_PASSES):
        fitted |= _compute_clusters(points, features, unconverged)
        unconverged = {
            k: _reseed_empty_clusters(
                points, features, [cluster.mean for cluster in fitted[k]], k
            )
            for k in unconverged
            if not _has_converged(fitted[k], k)
        }
        if not unconverged:
            return fitted
    raise ConvergenceError(
        f"the centres for k in {sorted(unconverged)} were still moving after {MAX_PASSES} passes"
    )


def _compute_clusters(
    points: DataFrame, features: Sequence[str], centres: Mapping[int, Sequence[Point]]
) -> dict[int, list[Cluster]]:
    """Assign points to the given centres in one pass and return the non-empty clusters."""
    summary = (
        assign(points.select(*features), features, centres)
        .groupBy("k", "cluster_id")
        .agg(count("*"), F.sum("squared_distance"), *map(avg, features))
    )
    clusters: dict[int, list[Cluster]] = {k: [] for k in centres}
    for k, cluster_id, size, within_ss, *mean in sorted(summary.collect()):
        clusters[k].append(
            Cluster(centres[k][cluster_id - 1], size, tuple(mean), within_ss)
        )
    return clusters


def _has_converged(clusters: Sequence[Cluster], k: int) -> bool:
    means = [cluster.mean for cluster in clusters]
    within_tolerance = all(
        math.dist(cluster.centre, cluster.mean) <= TOLERANCE for cluster in clusters
    )
    return len(clusters) == k and within_tolerance and means == _sort_centres(means)


def _reseed_empty_clusters(
    points: DataFrame, features: Sequence[str], centres: list[Point], k: int
) -> list[Point]:
    """Reseed each empty cluster with the point farthest from the existing centres."""
    while len(centres) < k:
        assigned = assign(points.select(*features), features, {k: centres})
        farthest = (
            assigned.orderBy(desc("squared_distance"), *features)
            .select(*features)
            .first()
        )
        centres = [*centres, tuple(farthest)]
    return _sort_centres(centres)


def _build_histogram(
    points: DataFrame, features: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and point count of each non-empty bin."""
    limit = lit(CELLS_EACH_SIDE)
    bin_keys = [
        greatest(-limit, least(limit, rint(col(name) / CELL_WIDTH)))
        for name in features
    ]
    summary = points.groupBy(*bin_keys).agg(*map(avg, features), count("*"))
    # Round to remove floating-point noise caused by summation order.
    table = np.array(sorted(summary.collect())).round(9)
    return table[:, len(features) : -1], table[:, -1]


def _initialize_centres(bins: np.ndarray, weights: np.ndarray, k: int) -> list[Point]:
    """Return the best centres from several weighted k-means++ runs on the histogram, using a fixed seed."""
    if len(bins) <= k:
        return _sort_centres(map(tuple, bins.tolist()))
    rng = np.random.default_rng(k)
    _, centres = min(
        (_fit_local_kmeans(bins, weights, k, rng) for _ in range(RESTARTS)),
        key=lambda run: run[0],
    )
    return _sort_centres(map(tuple, centres.tolist()))


def _fit_local_kmeans(
    bins: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((bins[:, None] - centres) ** 2).sum(axis=2)

    centres, sampling_weights = bins[:0], weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(bins, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(MAX_PASSES):
        membership = np.eye(k)[squared_distances(centres).argmin(axis=1)].T * weights
        sizes = membership.sum(axis=1, keepdims=True)
        previous, centres = centres, np.divide(
            membership @ bins, sizes, out=centres.copy(), where=sizes > 0
        )
        if np.array_equal(previous, centres):
            break
    return float(weights @ squared_distances(centres).min(axis=1)), centres
