"""Near-duplicate embedding detection: candidates from an inverted multi-index, verified by exact cosine similarity."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_size,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exists,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from patronage.errors import InvalidParameters
from patronage.llm.common.batches import Columns, map_batches, map_small_groups
from patronage.llm.common.components import DisjointSets, connected_components
from patronage.llm.common.frames import bounded_sample
from patronage.llm.vectors.cores import DenseCores
from patronage.llm.vectors.dense import is_finite, to_matrix
from patronage.llm.vectors.multi_index import MultiIndex
from patronage.operators.joins import skew_join
from patronage.session import get_shuffle_partitions
from patronage.sources.readers import create_literal_df
from patronage.sources.scratch import materialize

THRESHOLD = 0.98
TARGET_RECALL = 0.999
SAMPLE_SIZE = 16_384
VECTORS_PER_CELL = 64
# A tile's side length is the number of vectors per shuffle partition, clamped to these bounds.
TILE_SIDES = (256, 2048)

_SAMPLED_PER_CODEWORD = 16
_FOUND = "node bigint, partner bigint, links bigint"


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = THRESHOLD,
    *,
    target_recall: float = TARGET_RECALL,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether the two ids are equal). Links are verified in double precision, and recall is approximately
    ``target_recall`` or higher. The index is fitted on ``sample_size`` vectors but covers the full dataset. Exact
    duplicates are always linked and are indexed once. In the dense core of a large near-duplicate cluster, links are
    inferred from each vector's similarity to the centre.

    A row has no links if its label is null, or its vector is null, zero or has a null or non-finite component.
    Shorter vectors are zero-padded. Repeated rows count as duplicates, rows with a null id are dropped, and other
    columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < target_recall <= 1 and sample_size > 0):
        raise InvalidParameters(
            "threshold and target_recall must be above 0 and at most 1, and sample_size positive"
        )
    is_comparable = (
        is_finite("embedding")
        & exists("embedding", lambda x: x != 0)
        & isnotnull("label")
    )
    hash_parts = (F.hex(xxhash64(lit(seed), "label", "embedding")) for seed in range(2))
    hashed_df = embeddings_df.filter(isnotnull("vec_id")).select(
        col("vec_id").cast("bigint"),
        col("label").cast("string"),
        "embedding",
        when(is_comparable, concat_ws("-", *hash_parts)).alias("digest"),
    )
    distinct_df = materialize(
        hashed_df.filter(isnotnull("digest"))
        .groupBy("digest", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    links_df = materialize(
        _find_links(distinct_df, threshold, target_recall, sample_size)
    )
    components_df = connected_components(
        links_df.filter("node <> partner").select("node", "partner")
    )
    clusters_df = (
        distinct_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component_id, node) AS smallest",
        )
    )
    component_id = coalesce("smallest", "vec_id")
    return skew_join(
        hashed_df.select("vec_id", "digest"), clusters_df, ["digest"], small=False
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _find_links(
    distinct_df: DataFrame, threshold: float, target_recall: float, sample_size: int
) -> DataFrame:
    """Return each linked vector's link count per tile or core, with its component's root there as ``partner``."""
    count, dim = distinct_df.agg(
        F.count("*"), greatest(F.max(array_size("embedding")), lit(2))
    ).first()
    if not count:
        return create_literal_df(distinct_df.sparkSession, [], _FOUND)
    sample = bounded_sample(
        distinct_df.select("node", "embedding"), "node", sample_size, count
    ).toArrow()
    points = _l2_normalize(sample["embedding"].combine_chunks(), dim)
    cores = DenseCores.fit(points, threshold)
    points = cores.collapse(points)
    num_codewords = max(
        min(
            math.isqrt(count // VECTORS_PER_CELL), len(points) // _SAMPLED_PER_CODEWORD
        ),
        2,
    )
    index = MultiIndex.fit(points, num_codewords, threshold, target_recall)

    def assign_cores_and_cells(*columns: pa.Array) -> Columns:
        normalized = _l2_normalize(columns[-1], dim)
        return *columns, cores.of(normalized), index.visits(normalized)

    vectors_df = distinct_df.select("label", "node", "copies", "embedding")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in vectors_df.dtypes)
    indexed = materialize(
        map_batches(
            vectors_df,
            assign_cores_and_cells,
            f"{schema}, core int, cells array<bigint>",
        )
    )
    side = int(
        np.clip(count // get_shuffle_partitions(distinct_df.sparkSession), *TILE_SIDES)
    )
    verified_df = map_small_groups(
        _in_tiles(indexed, side),
        ["label", "cell", "resident_lane", "visitor_lane"],
        lambda *columns: _verify_candidate_pairs(*columns, dim, threshold),
        _FOUND,
    )
    return (
        verified_df.union(_build_core_links(indexed))
        if len(cores.centres)
        else verified_df
    )


def _build_core_links(indexed: DataFrame) -> DataFrame:
    """Link each vector in a core to all other vectors with the same core and label."""
    core_df = indexed.filter("core > 0").select("label", "core", "node", "copies")
    totals_df = core_df.groupBy("label", "core").agg(
        F.min("node").alias("partner"), F.sum("copies").alias("total")
    )
    return skew_join(core_df, materialize(totals_df), ["label", "core"]).selectExpr(
        "node", "partner", "total - copies"
    )


def _in_tiles(indexed: DataFrame, side: int) -> DataFrame:
    """Salt each cell's indexed vectors (``residents``) and probing vectors (``visitors``) to keep tiles small.

    Each pair is compared once: the vector that sorts first by cell and id probes the other's cell. A vector therefore
    skips lower-numbered cells, and appears in its own cell in both roles. The largest core of a skewed cell gets
    dedicated negative salts, which are never paired with each other.
    """
    in_core = col("core").eqNullSafe(col("largest_core"))

    def explode_salts(role: str, has_role: Column) -> Column:
        core_buckets = ceil(zeroifnull(f"core_{role}") / side)
        other_buckets = greatest(
            ceil((col(role) - zeroifnull(f"core_{role}")) / side), lit(1)
        )
        salt = pmod(
            xxhash64("node"),
            greatest(when(in_core, core_buckets).otherwise(other_buckets), lit(1)),
        )
        assigned_salt = array(when(in_core, -1 - salt).otherwise(salt))
        replica_salts = sequence(
            when(in_core, 0).otherwise(-core_buckets), other_buckets - 1
        )
        return explode(when(has_role, assigned_salt).otherwise(replica_salts))

    exploded_cells = posexplode(array_prepend("cells", col("cells")[0])).alias(
        "stop", "cell"
    )
    assignments_df = (
        indexed.select("*", exploded_cells)
        .filter("cell >= cells[0]")
        .withColumns({"resides": col("stop") == 0, "at_home": col("stop") <= 1})
        .drop("cells", "stop")
    )
    payload_cols = ["node", "copies", "core", "resides", "at_home", "embedding"]
    return (
        skew_join(
            assignments_df,
            materialize(_find_skewed_cells(assignments_df, side)),
            ["label", "cell"],
        )
        .withColumn("resident_lane", explode_salts("residents", col("resides")))
        .withColumn("visitor_lane", explode_salts("visitors", ~col("resides")))
        .select("label", "cell", "resident_lane", "visitor_lane", *payload_cols)
    )


def _find_skewed_cells(assignments_df: DataFrame, side: int) -> DataFrame:
    """Find cells that need multiple tiles, with indexed and probing vector counts overall and for the largest core."""
    core_counts_df = assignments_df.groupBy("label", "cell", "core").agg(
        count_if("resides").alias("residents"),
        count_if(~col("resides")).alias("visitors"),
    )
    largest_core = F.max(when(col("core") > 0, struct("visitors", "residents", "core")))
    return (
        core_counts_df.groupBy("label", "cell")
        .agg(
            *(F.sum(role).alias(role) for role in ("residents", "visitors")),
            *(
                largest_core[role].alias(f"core_{role}")
                for role in ("residents", "visitors")
            ),
            largest_core["core"].alias("largest_core"),
        )
        .filter(col("visitors") > side)
    )


def _verify_candidate_pairs(
    offsets: np.ndarray,
    nodes: pa.Array,
    copies: pa.Array,
    cores: pa.Array,
    resides: pa.Array,
    at_home: pa.Array,
    embeddings: pa.Array,
    dim: int,
    threshold: float,
) -> Columns:
    """Verify each tile's candidate pairs by cosine similarity, excluding pairs within the same core.

    Links are counted and merged locally with union-find, so individual pairs are never materialized as rows.
    """
    nodes, copies, cores, resides, at_home = map(
        np.asarray, (nodes, copies, cores, resides, at_home)
    )
    normalized = _l2_normalize(embeddings, dim)
    links = np.zeros(len(nodes), np.int64)
    sets = DisjointSets(len(nodes))
    for tile in np.split(np.arange(len(nodes)), offsets[1:-1]):
        index_rows = tile[resides[tile]]
        probe_rows = tile[~resides[tile]]
        linked = normalized[probe_rows] @ normalized[index_rows].T >= threshold
        linked &= ~at_home[probe_rows, None] | (
            nodes[probe_rows, None] < nodes[index_rows]
        )
        linked &= (cores[probe_rows, None] != cores[index_rows]) | (
            cores[index_rows] == 0
        )
        if linked.any():
            links[probe_rows], links[index_rows] = (
                linked @ copies[index_rows],
                copies[probe_rows] @ linked,
            )
            left, right = np.nonzero(linked)
            sets.unite(probe_rows[left], index_rows[right])
    return nodes[links > 0], nodes[sets.roots[links > 0]], links[links > 0]


def _l2_normalize(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Scale embeddings to unit length. Dividing by the largest magnitude first avoids overflow and underflow."""
    matrix = to_matrix(embeddings, dim)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
