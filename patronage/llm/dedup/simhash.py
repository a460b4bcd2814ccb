"""Near-duplicate document detection using SimHash (Charikar, 2002) and a binary trie self-join."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    row_number,
    xxhash64,
)
from xxhash import xxh64_intdigest

from patronage.errors import InvalidParameters
from patronage.functions.text import column_named
from patronage.llm.common.arrays import lengths_to_row_indices, concat_ranges
from patronage.llm.common.batches import Columns, map_batches, map_small_groups
from patronage.llm.common.components import LINKS, connected_components
from patronage.llm.common.frames import select_texts_with_id, unique_column_name
from patronage.llm.common.words import WordSpans
from patronage.llm.dedup.hamming_trie import TrieForest
from patronage.operators.joins import skew_join
from patronage.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Tries with more leaves are split across tasks. The limit quadruples at each level to guarantee termination.
TRIE_LEAVES = 1024

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash ``fingerprint`` of the full ``text`` for rows with a non-null id.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, so ties resolve to 0. A text shorter
    than ``shingle_words`` is treated as a single shingle. Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidParameters("a shingle must have at least one word")
    return map_batches(
        select_texts_with_id(documents),
        lambda doc_ids, texts: (doc_ids, _compute_simhashes(texts, shingle_words)),
        "doc_id bigint, fingerprint bigint",
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's near-duplicate group.

    Null and blank texts are duplicates of each other. Duplicate input rows are preserved, rows with a null id are
    dropped, and other columns are ignored.
    """
    return group_fingerprints(
        materialize(fingerprint_documents(documents, shingle_words)), max_distance
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives. Identical fingerprints
    are deduplicated into one leaf before the first shuffle, and each task emits only a spanning forest of its edges,
    which avoids quadratic growth with group size.
    """
    if not 0 <= max_distance < 64:
        raise InvalidParameters("max_distance must lie between 0 and 63")

    def join_tries(
        offsets: np.ndarray, leaf_fingerprints: pa.Array, node_ids: pa.Array
    ) -> Columns:
        forest = TrieForest(leaf_fingerprints.to_numpy().view(np.uint64), offsets)
        nodes = node_ids.to_numpy()[forest.order]
        roots = nodes[forest.connect(max_distance)]
        return nodes[nodes != roots], roots[nodes != roots]

    leaves = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = map_small_groups(
        _partition_into_tries(leaves, max_distance),
        ["mask", "prefix"],
        join_tries,
        LINKS,
    )
    components = leaves.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    return skew_join(fingerprints, components, ["fingerprint"], small=False)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per group, with all columns. If rows share that id, keep only one."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical = documents.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "semi"
    )
    rank_col = unique_column_name(documents, "copy")
    ranked = canonical.withColumn(
        rank_col,
        row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("text"))),
    )
    return ranked.filter(col(rank_col) == 1).select(
        *map(column_named, documents.columns)
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordSpans(texts, lower=True)
    buffer, starts = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths, words.counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    spans = zip(
        starts[first_words].data,
        (starts[first_words + np.repeat(widths, shingle_counts)] - 1).data,
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(first_words),
    )

    # Per-byte histograms take eight passes over the hashes, whereas counting each bit would take 64.
    bin_offsets = lengths_to_row_indices(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    )


def _partition_into_tries(leaves: DataFrame, max_distance: int) -> DataFrame:
    """Replicate leaves into tries of bounded size so that any two within ``max_distance`` share at least one trie.

    By the pigeonhole principle, two such leaves match on at least one of ``max_distance + 1`` disjoint bit blocks.
    A trie holds the leaves with the same ``prefix`` under a block's ``mask``. Oversized tries are split again on their
    remaining bits.
    """

    def split_tries(
        masks: pa.Array, fingerprints: pa.Array, nodes: pa.Array
    ) -> Columns:
        parent_masks, parent_indices = np.unique(
            masks.to_numpy().view(np.uint64), return_inverse=True
        )
        child_masks = np.array(
            [_extend_mask(mask, max_distance + 1) for mask in parent_masks.tolist()],
            np.uint64,
        )
        extended_masks = child_masks[parent_indices].ravel().view(np.int64)
        values, node_ids = (
            np.repeat(column.to_numpy(), max_distance + 1)
            for column in (fingerprints, nodes)
        )
        return extended_masks, values & extended_masks, values, node_ids

    levels = []
    leaves_to_split = leaves.withColumn("mask", lit(0).cast("bigint"))
    while True:
        schema = "mask bigint, prefix bigint, fingerprint bigint, node bigint"
        level = materialize(
            map_batches(
                leaves_to_split.select("mask", "fingerprint", "node"),
                split_tries,
                schema,
            )
        )
        trie_sizes = level.groupBy("mask", "prefix").count()
        oversized = materialize(
            trie_sizes.filter(col("count") > TRIE_LEAVES * 4 ** len(levels))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, levels, level)
        flagged = skew_join(level, oversized, ["mask", "prefix"])
        levels.append(flagged.filter(isnull("count")).drop("count"))
        leaves_to_split = flagged.filter(isnotnull("count"))


def _extend_mask(mask: int, num_blocks: int) -> list[int]:
    unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unmasked_bits[block::num_blocks]) for block in range(num_blocks)]
