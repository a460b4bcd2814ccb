"""Connected components: a distributed Spark algorithm and the in-memory union-find that each task runs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit

from patronage.llm.common.batches import Batches, Columns, map_partitions
from patronage.operators.joins import skew_join
from patronage.sources.scratch import materialize

LINKS = "node bigint, partner bigint"
LINKS_PER_TASK = 1_000_000


class DisjointSets:
    """Vectorized union-find over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component as ``component_id``.

    ``edges`` has the ``LINKS`` schema. The smallest node of each component is omitted from the result.

    Each task contracts its partition of the edges into stars centered on their smallest nodes. Until the stars are
    disjoint across tasks, each edge is redirected to its partner's smallest partner (pointer jumping), and the edges
    are repartitioned by node and contracted again. Each jump halves the length of a path. A node has at most one
    outgoing edge per task, so even a very large component is never concentrated in one partition.
    """
    edges = materialize(edges)
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    stars = materialize(
        map_partitions(edges.repartition(num_partitions), _contract_to_stars, LINKS)
    )
    while not _are_stars_disjoint(stars):
        next_hops = stars.groupBy(col("node").alias("partner")).agg(
            F.min("partner").alias("beyond")
        )
        redirected = skew_join(stars, next_hops, ["partner"], small=False).select(
            "node", coalesce("beyond", "partner")
        )
        stars = materialize(
            map_partitions(
                redirected.repartition(num_partitions, "node"),
                _contract_to_stars,
                LINKS,
            )
        )
    return stars.withColumnRenamed("partner", "component_id")


def _contract_to_stars(batches: Batches) -> Iterator[Columns]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, endpoints = np.unique(
            np.stack([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        components = DisjointSets(len(nodes))
        components.unite(*endpoints)
        centers = nodes[components.roots]
        yield nodes[nodes != centers], centers[nodes != centers]


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return True if no node has multiple outgoing edges or is both a leaf and a center."""
    endpoints = stars.select("node", lit(True).alias("points")).union(
        stars.select("partner", lit(False))
    )
    overlap_flags = endpoints.groupBy("node").agg(
        (bool_or("points") & (count("*") > 1)).alias("shared")
    )
    return not overlap_flags.agg(bool_or("shared")).first()[0]
