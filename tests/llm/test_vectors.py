"""Test top-k search and near-duplicate grouping against a brute-force all-pairs comparison."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from patronage.llm import queries, queries_sql
from patronage.llm.vectors import duplicates, topk
from patronage.llm.vectors.dense import fit_centres, squared_distances
from patronage.llm.vectors.multi_index import MultiIndex
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    create_df,
    run_duckdb_query,
)

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]


def reference_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


def generate_clustered_points(
    seed: int, count: int, dim: int, n_clusters: int, spread: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(n_clusters, dim))[rng.integers(n_clusters, size=count)]
    return points + spread * rng.normal(size=points.shape)


def units(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("kind", ["clusters", "ties", "huge"])
def test_top_k_is_exact_across_multiple_tiles(spark, monkeypatch, kind):
    monkeypatch.setattr(topk, "TILE_QUERIES", 12)
    monkeypatch.setattr(topk, "TILE_CANDIDATES", 150)
    tiled_dfs, original_in_tiles = [], topk._in_tiles
    monkeypatch.setattr(
        topk,
        "_in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[0],
    )
    scale, spread = {"clusters": (500, 0.03), "ties": (3, 1), "huge": (1e9, 1e-8)}[kind]
    points = (scale * units(generate_clustered_points(0, 900, 6, 12, spread))).astype(
        np.int64
    )
    points[::3] = points[1]
    vectors = dict(enumerate(points.tolist()))

    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    actual = topk.top_k(vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5).collect()
    assert sorted(map(tuple, actual)) == reference_top_k(vectors, range(0, 900, 7), 5)
    if kind == "clusters":
        shuffled_candidates = (
            tiled_dfs[0]
            .filter("NOT is_query")
            .select("group", "vec_id")
            .distinct()
            .collect()
        )
        assert len(shuffled_candidates) < 0.4 * len(vectors) * len(
            {group for group, _ in shuffled_candidates}
        )


def test_tile_size_scales_with_workload_to_limit_replication(spark, monkeypatch):
    monkeypatch.setattr(topk, "TILE_QUERIES", 10)
    monkeypatch.setattr(topk, "TILE_CANDIDATES", 10)
    tiled_dfs, original_in_tiles = [], topk._in_tiles
    monkeypatch.setattr(
        topk,
        "_in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[0],
    )
    vectors = dict(
        enumerate(np.random.default_rng(0).integers(-99, 99, size=(400, 16)).tolist())
    )
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    assert sorted(
        map(tuple, topk.top_k(vectors_df, vectors_df, 3).collect())
    ) == reference_top_k(vectors, vectors, 3)
    assert tiled_dfs[0].count() < 25 * len(vectors)
    assert (
        topk._compute_tile_scale(10**20, 64, 1000) * topk.TILE_CANDIDATES * 64
        <= topk.TILE_COMPONENTS
    )


@pytest.mark.parametrize(("scale", "spread", "share"), [(500, 0.03, 0.3), (3, 1, 1)])
@pytest.mark.parametrize("number", [np.float64, np.int64])
def test_tile_search_prunes_distant_cells_and_breaks_ties_across_blocks(
    monkeypatch, scale, spread, share, number
):
    query_counts = []
    original_best = topk._CandidateBlock.best
    monkeypatch.setattr(
        topk._CandidateBlock,
        "best",
        lambda *args: query_counts.append(len(args[1])) or original_best(*args),
    )
    monkeypatch.setattr(topk, "_CANDIDATES_AT_ONCE", 20)
    monkeypatch.setattr(topk, "_QUERIES_AT_ONCE", 5)
    points = (scale * units(generate_clustered_points(4, 600, 6, 12, spread))).astype(
        np.int64
    )
    points[0] = 0
    ids = np.r_[:600, :600:7]
    is_query = np.arange(686) >= 600
    projection = topk._SphereProjection(6, np.linalg.norm(points, axis=1).max())
    vectors = pa.array(points[ids].tolist())
    pivots = fit_centres(projected := projection.lift(vectors, is_query), 40)
    cells = squared_distances(projected, pivots).argmin(axis=1)
    tile = pa.record_batch(
        {"is_query": is_query, "cell": cells, "vec_id": ids, "vector": vectors}
    )

    actual = [
        row
        for columns in topk._search_tile(iter([tile]), projection, pivots, number, 5)
        for row in zip(*columns)
    ]
    expected = reference_top_k(dict(enumerate(points.tolist())), range(0, 600, 7), 5)
    assert sorted(actual) == sorted(
        (query_id, n, score) for query_id, _, n, score in expected
    )
    assert 20 * sum(query_counts) <= share * 600 * is_query.sum()


def test_top_k_handles_edge_case_rows(spark):
    valid_embeddings = {
        0: [0.0, 0.0],
        1: [0.5, -0.001],
        2: [-3.0],
        3: [],
        4: [0.5, -0.001, 40.0],
        -9: [0.5, 0.25],
    }
    rows = [
        *valid_embeddings.items(),
        (1, valid_embeddings[1]),
        (None, [9.0]),
        *enumerate(INVALID_EMBEDDINGS, 10),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, "vec_id bigint, embedding array<float>", rows),
        "vector",
        "score",
    )
    vectors_df = with_conflicting_columns(
        topk.quantize(embeddings_df, 256), "is_query", "cell", "rank"
    )
    quantized = {
        n: [int(x * 256 // 1) for x in vector] for n, vector in valid_embeddings.items()
    }
    assert sorted(
        map(tuple, topk.top_k(vectors_df, vectors_df, 9).collect())
    ) == reference_top_k(quantized, quantized, 9)
    single_vector_df = vectors_df.filter("vec_id = 0")
    assert (
        topk.top_k(single_vector_df, single_vector_df, 5).collect()
        == topk.top_k(vectors_df, vectors_df.limit(0), 5).collect()
        == []
    )


def test_top_k_query_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    assert_same_rows(
        queries.nearest_embeddings(spark, sample_dir),
        run_duckdb_query(sample_dir, queries_sql.NEAREST_EMBEDDINGS),
    )


def test_traversal_visits_cells_within_margin_in_distance_order():
    points = units(generate_clustered_points(1, 300, 9, 300, 1))
    index = MultiIndex.fit(points, 6, 0.95, 0.99)
    left_codebook, right_codebook = index.codebooks
    centroids = np.array(
        [[*left, *right] for left in left_codebook for right in right_codebook]
    )
    for point, visited in zip(points, index.visits(points).to_pylist()):
        distances = ((centroids - point) ** 2).sum(axis=1)
        assert visited == [
            cell
            for cell in np.argsort(distances)
            if distances[cell] <= distances.min() + index.margin
        ]
    assert len(index.visits(points).flatten()) < 0.3 * len(points) * len(centroids)


def reference_adjacency_matrix(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    points = units(points.astype(np.float32).astype(float))
    return (
        (points @ points.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )


def collect_embedding_duplicates(
    spark, points: np.ndarray, labels: np.ndarray
) -> list[dict]:
    embeddings_df = create_df(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(points)), points.tolist(), labels.tolist()),
    )
    return [
        row
        for _, row in sorted(
            collect_by_key(
                duplicates.find_embedding_duplicates(embeddings_df), "vec_id"
            ).items()
        )
    ]


def test_pair_recall_near_similarity_threshold(spark):
    points = generate_clustered_points(2, 4000, 64, 1200, 0.14)
    labels = np.arange(4000) % 2
    expected_degrees = reference_adjacency_matrix(points, labels).sum(axis=1)
    degrees = np.array(
        [row["n_links"] for row in collect_embedding_duplicates(spark, points, labels)]
    )
    assert expected_degrees.sum() > 2000 and (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.99 * expected_degrees.sum()


def test_splitting_skewed_cell_counts_each_edge_once(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(duplicates, "TILE_SIDES", (40, 40))
    points = generate_clustered_points(3, 600, 16, 3, 0.02)
    labels = np.arange(600) % 2
    points[::3] = points[1]
    adjacency = reference_adjacency_matrix(points, labels)
    component_ids = reference_connected_components(
        range(600), zip(*np.nonzero(adjacency))
    )
    expected = [
        [n, adjacency[n].sum(), component_ids[n], component_ids[n] == n]
        for n in range(600)
    ]
    assert [
        list(row.values())
        for row in collect_embedding_duplicates(spark, points, labels)
    ] == expected


def make_near_duplicate_case(
    spread: float,
) -> tuple[np.ndarray, np.ndarray, list[list]]:
    """Return the points, labels and brute-force result for one cluster with two labels and exact duplicates."""
    points = generate_clustered_points(5, 1500, 16, 1, spread)
    labels = np.arange(1500) % 2
    points[::10] = points[1]
    adjacency = reference_adjacency_matrix(points, labels)
    component_ids = reference_connected_components(
        range(1500), zip(*np.nonzero(np.triu(adjacency)))
    )
    return (
        points,
        labels,
        [
            [n, adjacency[n].sum(), component_ids[n], component_ids[n] == n]
            for n in range(1500)
        ],
    )


def test_dense_cluster_is_grouped_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "TILE_SIDES", (40, 40))
    tiled_dfs = []
    original_in_tiles = duplicates._in_tiles
    monkeypatch.setattr(
        duplicates,
        "_in_tiles",
        lambda *args: tiled_dfs.append(original_in_tiles(*args)) or tiled_dfs[0],
    )
    points, labels, expected = make_near_duplicate_case(0.01)
    assert [
        list(row.values())
        for row in collect_embedding_duplicates(spark, points, labels)
    ] == expected
    assert tiled_dfs[0].count() <= 2 * len(points)


def test_edges_within_and_across_core_boundary_are_counted_once(
    spark, monkeypatch, as_if_large
):
    points, labels, expected = make_near_duplicate_case(0.1)
    total_degree = sum(
        row["n_links"] for row in collect_embedding_duplicates(spark, points, labels)
    )
    assert 0.99 <= total_degree / sum(row[1] for row in expected) <= 1

    # Probing every cell gives full recall, so any mismatch must come from cluster core handling or tile assignment.
    original_fit = MultiIndex.fit
    monkeypatch.setattr(
        MultiIndex, "fit", lambda *args: replace(original_fit(*args), margin=9)
    )
    monkeypatch.setattr(duplicates, "TILE_SIDES", (40, 40))
    assert [
        list(row.values())
        for row in collect_embedding_duplicates(spark, points, labels)
    ] == expected


def test_duplicate_grouping_handles_edge_case_rows(spark):
    chain = [(n, [np.cos(0.15 * n), np.sin(0.15 * n)], 1) for n in (1, 2, 3)]
    singletons = [(vector, 1) for vector in [*INVALID_EMBEDDINGS, [0.0, 0.0], []] * 2]
    singletons += [([1.0, 0.0], label) for label in (None, None, 2)]
    rows = [
        (0, [3e38], 1),
        *chain,
        chain[2],
        (None, [1.0, 0.0], 1),
        *((n, *row) for n, row in enumerate(singletons, 10)),
    ]
    source_df = with_conflicting_columns(
        create_df(spark, EMBEDDING_SCHEMA, rows), "digest", "node", "kept"
    )
    connected_rows = [
        (0, 1, 0, True),
        (1, 2, 0, False),
        (2, 3, 0, False),
        (3, 2, 0, False),
        (3, 2, 0, False),
    ]
    expected = connected_rows + [
        (n, 0, n, True) for n in range(10, 10 + len(singletons))
    ]
    assert (
        sorted(map(tuple, duplicates.find_embedding_duplicates(source_df).collect()))
        == expected
    )
    assert duplicates.find_embedding_duplicates(source_df.limit(0)).collect() == []
