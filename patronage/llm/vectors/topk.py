"""Exact top-k search by inner product, as a Voronoi kNN join (Lu, Shen, Chen and Ooi, 2012).

Vectors are first projected onto a sphere: each candidate gets an extra component that pads its norm to the maximum,
and each query is scaled to that norm. A higher inner product then means a shorter distance, so the triangle inequality
can prune the candidates for each group of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    asc,
    broadcast,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from patronage.errors import InvalidParameters
from patronage.llm.common.arrays import run_offsets
from patronage.llm.common.batches import Batches, Columns, map_batches, map_groups
from patronage.llm.common.frames import bounded_sample
from patronage.llm.vectors.dense import (
    fit_centres,
    is_finite,
    squared_distances,
    to_matrix,
)
from patronage.operators.ranking import top_n_per_group
from patronage.session import get_shuffle_partitions
from patronage.sources.readers import create_literal_df
from patronage.sources.scratch import materialize

MAX_PIVOTS = 512
PIVOT_SAMPLE = 8192
# Approximate number of queries and candidates per tile at the minimum tile size.
TILE_QUERIES = 2048
TILE_CANDIDATES = 4096
# Tile size scales with the workload, up to this total number of candidate vector components.
TILE_COMPONENTS = 1 << 22

_FOUND = "query_id bigint, vec_id bigint, score bigint"
_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 1024
_NO_SCORE = -(2**62)
# Tolerance applied to every bound, well above the floating-point error of distances on the unit sphere.
_MARGIN = 1e-6


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(scale * x)`` for each ``embedding`` with only finite components."""
    quantized = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite("embedding")).select(
        "vec_id", quantized.alias("vector")
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, max_pivots: int = MAX_PIVOTS
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, ties go to the smaller
    id, and all candidates are returned if there are fewer than ``k``. Shorter vectors are zero-padded. Rows are
    deduplicated, and those with a null id, vector or component are dropped. Raises ``ValueError`` if the vector norms
    are too large for 64-bit scores.

    Pivots are fitted on a sample of ``PIVOT_SAMPLE`` rows. They affect how much data is replicated, never the result.
    """
    if k < 1 or max_pivots < 1:
        raise InvalidParameters("k and max_pivots must be positive")
    rows = materialize(
        _prepare_side(queries, True).union(_prepare_side(candidates, False)).distinct()
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    stats = (
        rows.groupBy("is_query")
        .agg(count("*"), F.max(array_size("vector")), F.max(squared_norm))
        .collect()
    )
    if len(stats) < 2:
        matches = create_literal_df(rows.sparkSession, [], _FOUND)
    else:
        _, counts, dims, squared_norms = zip(*sorted(stats))
        if (score_bound := math.sqrt(math.prod(squared_norms))) >= -_NO_SCORE:
            raise ValueError(
                "the inner products of these vectors do not fit in 64 bits"
            )
        sphere = _SphereProjection(max(dims), math.sqrt(squared_norms[0]) or 1)
        sample = bounded_sample(
            rows.filter("NOT is_query"), "vec_id", PIVOT_SAMPLE, counts[0]
        ).toArrow()
        points = sphere.lift(
            sample["vector"].combine_chunks(), np.zeros(len(sample), bool)
        )
        pivots = fit_centres(points, min(math.isqrt(counts[0]), max_pivots))

        assigned = materialize(_assign_cells(rows, sphere, pivots))
        tile_scale = _compute_tile_scale(
            math.prod(counts), sphere.width, get_shuffle_partitions(rows.sparkSession)
        )
        routes = _plan_routes(
            _summarize_cells(assigned, len(pivots), k), pivots, tile_scale
        )
        compact_vector = col("vector").cast(
            "array<smallint>" if max(squared_norms) < 2**30 else "array<bigint>"
        )
        # Prefer float64: multiplication is fast, and integers are exact up to 2**53.
        dtype = np.float64 if score_bound < 2**52 else np.int64
        matches = map_groups(
            _in_tiles(assigned.withColumn("vector", compact_vector), routes),
            ["group", "query_lane", "candidate_lane"],
            lambda batches: _search_tile(batches, sphere, pivots, dtype, k),
            _FOUND,
        )
    ranked = top_n_per_group(
        matches, ["query_id"], [col("score").desc(), col("vec_id")], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _prepare_side(rows: DataFrame, is_query: bool) -> DataFrame:
    valid_rows = rows.filter(isnotnull("vec_id") & is_finite("vector"))
    return valid_rows.select(
        lit(is_query).alias("is_query"),
        col("vec_id").cast("bigint"),
        col("vector").cast("array<bigint>"),
    )


@dataclass(frozen=True)
class _SphereProjection:
    width: int
    longest_candidate: float

    def lift(self, vectors: pa.Array, is_query: np.ndarray) -> np.ndarray:
        """Project vectors onto the unit sphere. A zero query stays at the origin, equidistant from all candidates."""
        points = to_matrix(vectors, self.width + 1)
        norms = np.linalg.norm(points, axis=1)
        points /= np.where(is_query, np.maximum(norms, 1), self.longest_candidate)[
            :, None
        ]
        points[~is_query, -1] = np.sqrt(
            np.maximum(1 - (norms[~is_query] / self.longest_candidate) ** 2, 0)
        )
        return points


@dataclass(frozen=True)
class _CellSummaries:
    """Per-cell statistics: each side's row count and radius, and the pivot distances of the closest candidates."""

    candidates: np.ndarray
    candidate_radius: np.ndarray
    queries: np.ndarray
    query_radius: np.ndarray
    closest: np.ndarray


def _assign_cells(
    rows: DataFrame, sphere: _SphereProjection, pivots: np.ndarray
) -> DataFrame:
    def assign(is_query: pa.Array, ids: pa.Array, vectors: pa.Array) -> Columns:
        points = sphere.lift(vectors, is_query.to_numpy(zero_copy_only=False))
        cells = squared_distances(points, pivots).argmin(axis=1)
        return (
            is_query,
            ids,
            vectors,
            cells,
            np.linalg.norm(points - pivots[cells], axis=1),
        )

    return map_batches(
        rows,
        assign,
        "is_query boolean, vec_id bigint, vector array<bigint>, cell int, distance double",
    )


def _summarize_cells(placed: DataFrame, num_cells: int, k: int) -> _CellSummaries:
    """Collect per-cell statistics, keeping the ``k + 1`` closest candidates because one may be the query itself."""
    sizes = np.zeros((2, num_cells), np.int64)
    radii = np.zeros((2, num_cells))
    cell_stats = placed.groupBy(col("is_query").cast("int"), "cell").agg(
        count("*"), F.max("distance")
    )
    for side, cell, size, radius in cell_stats.collect():
        sizes[side, cell], radii[side, cell] = size, radius

    closest = np.full((num_cells, k + 1), np.inf)
    distances = placed.filter("NOT is_query").select("cell", "distance", "vec_id")
    ranked = top_n_per_group(
        distances, ["cell"], [asc("distance"), asc("vec_id")], k + 1
    )
    for cell, distance, _, rank in ranked.collect():
        closest[cell, rank - 1] = distance
    return _CellSummaries(sizes[0], radii[0], sizes[1], radii[1], closest)


def _compute_tile_scale(num_pairs: int, dim: int, num_tasks: int) -> int:
    """Return the tile size multiplier. Larger tiles cut replication proportionally, but each task should get a few."""
    parallelism_limit = math.isqrt(
        num_pairs // (4 * num_tasks * TILE_QUERIES * TILE_CANDIDATES)
    )
    return max(
        min(parallelism_limit, TILE_COMPONENTS // (max(dim, 16) * TILE_CANDIDATES)), 1
    )


def _plan_routes(
    cells: _CellSummaries, pivots: np.ndarray, tile_scale: int
) -> list[tuple]:
    """Build the routing table: the side, cell and minimum pivot distance of the rows each query group needs.

    Every query in a cell has enough candidates within ``search_radius``. The distance to a candidate is at least the
    distance between the two pivots, minus the query cell's radius and the candidate's distance to its own pivot.
    """
    pivot_distances = np.sqrt(np.maximum(squared_distances(pivots, pivots), 0))
    k = cells.closest.shape[1] - 1
    knn_bounds = [
        np.partition((distances[:, None] + cells.closest).ravel(), k)[k]
        for distances in pivot_distances
    ]
    search_radius = cells.query_radius + knn_bounds
    lower_bounds = (
        pivot_distances - (cells.query_radius + search_radius)[:, None] - _MARGIN
    )

    routes = []
    for group, members in enumerate(
        _group_query_cells(cells.queries, pivot_distances, tile_scale * TILE_QUERIES)
    ):
        min_distances = lower_bounds[members].min(axis=0)
        candidate_cells = np.flatnonzero(
            (cells.candidates > 0) & (cells.candidate_radius >= min_distances)
        ).tolist()
        query_salts = math.ceil(
            cells.queries[members].sum() / (tile_scale * TILE_QUERIES)
        )
        candidate_salts = math.ceil(
            cells.candidates[candidate_cells].sum() / (tile_scale * TILE_CANDIDATES)
        )
        routes += [
            (True, cell, 0.0, group, query_salts, candidate_salts) for cell in members
        ]
        routes += [
            (False, cell, min_distances[cell], group, query_salts, candidate_salts)
            for cell in candidate_cells
        ]
    return routes


def _group_query_cells(
    queries: np.ndarray, pivot_distances: np.ndarray, capacity: int
) -> Iterator[list[int]]:
    """Greedily group the most outlying remaining cell with its nearest cells, up to the tile capacity."""
    remaining = np.flatnonzero(queries)
    while len(remaining):
        outlier = remaining[
            pivot_distances[np.ix_(remaining, remaining)].sum(axis=1).argmax()
        ]
        remaining = remaining[
            np.argsort(pivot_distances[outlier, remaining], kind="stable")
        ]
        group_size = max(
            np.searchsorted(np.cumsum(queries[remaining]), capacity, side="right"), 1
        )
        yield remaining[:group_size].tolist()
        remaining = remaining[group_size:]


def _in_tiles(placed: DataFrame, routes: list[tuple]) -> DataFrame:
    """Replicate rows into tiles, salting both sides by id so that skewed cells do not produce oversized tiles."""

    def explode_salts(count_col: str, is_own_side: Column) -> Column:
        salt = pmod(xxhash64("vec_id"), count_col).cast("int")
        return explode(
            when(is_own_side, array(salt)).otherwise(
                sequence(lit(0), col(count_col) - 1)
            )
        )

    # The routing table is small enough to broadcast: at most one row per pair of pivots.
    schema = "is_query boolean, cell int, least_distance double, group int, query_lanes int, candidate_lanes int"
    return (
        placed.join(
            broadcast(create_literal_df(placed.sparkSession, routes, schema)),
            ["is_query", "cell"],
        )
        .filter("distance >= least_distance")
        .withColumn("query_lane", explode_salts("query_lanes", col("is_query")))
        .withColumn(
            "candidate_lane", explode_salts("candidate_lanes", ~col("is_query"))
        )
        .select(
            "group",
            "query_lane",
            "candidate_lane",
            "is_query",
            "cell",
            "vec_id",
            "vector",
        )
    )


def _search_tile(
    batches: Batches, sphere: _SphereProjection, pivots: np.ndarray, dtype: type, k: int
) -> Iterator[Columns]:
    """Yield each query's top ``k`` in a tile, scanning blocks nearest first and pruning them by score upper bound."""
    tile = pa.concat_batches(list(batches)).sort_by(
        [("is_query", "ascending"), ("cell", "ascending")]
    )
    candidates = tile[: tile["is_query"].false_count]
    queries = tile[tile["is_query"].false_count :]
    if not (
        blocks := [
            _CandidateBlock(batch, sphere, pivots, dtype)
            for batch in _iter_slices(candidates, _CANDIDATES_AT_ONCE)
        ]
    ):
        return
    for batch in _iter_slices(queries, _QUERIES_AT_ONCE):
        ids = batch["vec_id"].to_numpy()
        vectors = to_matrix(batch["vector"], sphere.width, dtype)
        points = sphere.lift(batch["vector"], np.ones(len(batch), bool))
        pivot_distances = np.sqrt(np.maximum(squared_distances(points, pivots), 0))
        min_distances = np.array(
            [block.least_distances(pivot_distances) for block in blocks]
        )
        upper_bounds = (
            (1 - min_distances**2 / 2 + _MARGIN)
            * np.linalg.norm(vectors, axis=1)
            * sphere.longest_candidate
        )

        scores = np.full((len(ids), k), _NO_SCORE, dtype)
        match_ids = np.zeros((len(ids), k), np.int64)
        for block_index in np.argsort(min_distances.sum(axis=1)):
            active = np.flatnonzero(upper_bounds[block_index] >= scores[:, -1])
            rows, new_scores, new_ids = blocks[block_index].best(
                ids[active], vectors[active], scores[active, -1], k
            )
            rows = active[rows]
            merged = np.hstack([scores[rows], new_scores]), np.hstack(
                [match_ids[rows], new_ids]
            )
            order = np.lexsort((merged[1], -merged[0]))[:, :k]
            scores[rows], match_ids[rows] = (
                np.take_along_axis(values, order, axis=1) for values in merged
            )
        is_match = scores > _NO_SCORE
        yield np.repeat(ids, is_match.sum(axis=1)), match_ids[is_match], scores[
            is_match
        ].astype(np.int64)


class _CandidateBlock:
    """Candidates from a few cells, sorted by id, with their bounding radius around each cell's pivot."""

    def __init__(
        self,
        by_cell: pa.RecordBatch,
        sphere: _SphereProjection,
        pivots: np.ndarray,
        dtype: type,
    ):
        cells = by_cell["cell"].to_numpy()
        points = sphere.lift(by_cell["vector"], np.zeros(len(by_cell), bool))
        starts = run_offsets(cells)[:-1]
        self._cells = cells[starts]
        self._radii = np.maximum.reduceat(
            np.linalg.norm(points - pivots[cells], axis=1), starts
        )
        by_id = by_cell.sort_by("vec_id")
        self._ids = by_id["vec_id"].to_numpy()
        self._vectors = to_matrix(by_id["vector"], sphere.width, dtype)

    def least_distances(self, pivot_distances: np.ndarray) -> np.ndarray:
        return np.maximum(
            (pivot_distances[:, self._cells] - self._radii).min(axis=1), 0
        )

    def best(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the indices of queries that reach ``min_scores`` in this block and their top ``k`` scores and ids."""
        scores = vectors @ self._vectors.T
        scores[ids[:, None] == self._ids] = _NO_SCORE
        query_indices = np.flatnonzero(scores.max(axis=1) >= min_scores)
        scores = scores[query_indices]
        rows = np.arange(len(query_indices))
        top_scores = []
        top_indices = []
        for _ in range(min(k, len(self._ids))):
            top_indices.append(scores.argmax(axis=1))
            top_scores.append(scores[rows, top_indices[-1]])
            scores[rows, top_indices[-1]] = _NO_SCORE
        return (
            query_indices,
            np.column_stack(top_scores),
            self._ids[np.column_stack(top_indices)],
        )


def _iter_slices(rows: pa.RecordBatch, size: int) -> Batches:
    return (rows[start : start + size] for start in range(0, len(rows), size))
