"""Hamming-distance self-join using binary tries."""

from __future__ import annotations

import numpy as np

from patronage.llm.common.arrays import lengths_to_offsets, lengths_to_row_indices
from patronage.llm.common.components import DisjointSets

# The depth-first traversal processes node pairs in chunks of this size to bound memory usage.
_PAIRS_AT_ONCE = 1 << 16


class TrieForest:
    """A path-compressed binary trie over each group of distinct 64-bit fingerprints.

    Leaves take the lowest node indices, sorted according to ``order``. The leaves of a node's subtree range from
    ``first`` to ``last`` and share all but their lowest ``height`` bits.
    """

    def __init__(self, fingerprints: np.ndarray, offsets: np.ndarray):
        num_leaves = len(fingerprints)
        self.order = np.lexsort(
            (fingerprints, lengths_to_row_indices(np.diff(offsets)))
        )
        leaves = fingerprints[self.order]

        # Each pair of adjacent leaves defines an internal node that branches at their highest differing bit.
        branch_heights = _bit_lengths(leaves[1:] ^ leaves[:-1])
        branch_heights[offsets[1:-1] - 1] = 0
        self.height = np.concatenate([np.zeros(num_leaves, np.uint8), branch_heights])
        self.left, self.right, self.first, self.last = np.tile(
            np.arange(len(self.height)), (4, 1)
        )
        root_by_first, root_by_last = np.tile(np.arange(num_leaves), (2, 1))
        for height in np.unique(branch_heights[branch_heights > 0]):
            splits = np.flatnonzero(branch_heights == height)
            nodes = num_leaves + splits
            self.left[nodes], self.right[nodes] = (
                root_by_last[splits],
                root_by_first[splits + 1],
            )
            self.first[nodes], self.last[nodes] = (
                self.first[self.left[nodes]],
                self.last[self.right[nodes]],
            )
            root_by_first[self.first[nodes]] = root_by_last[self.last[nodes]] = nodes
        self.bits = leaves.take(self.first, mode="clip")

    def connect(self, max_distance: int) -> np.ndarray:
        """Return the smallest leaf index in each leaf's component, linking leaves within ``max_distance`` bits.

        Any two leaves of a trie descend from opposite children of one internal node, so the traversal starts from
        these sibling pairs. A pair is pruned once its prefixes exceed the Hamming distance, or once all its leaves are
        already connected, which avoids quadratic cost on dense clusters.
        """
        components = DisjointSets(len(self.order))
        run_ids = lengths_to_offsets(np.diff(components.roots) != 0)
        internal_nodes = np.flatnonzero(self.height)
        stack = [np.stack([self.left[internal_nodes], self.right[internal_nodes]])]
        while stack:
            pairs = stack.pop()
            higher, lower = np.where(
                self.height[pairs[0]] >= self.height[pairs[1]], pairs, pairs[::-1]
            )
            distances = np.bitwise_count(
                (self.bits[higher] ^ self.bits[lower]) >> self.height[higher]
            )
            pairs = np.stack(
                [higher[distances <= max_distance], lower[distances <= max_distance]]
            )

            each_connected = (
                run_ids[self.first[pairs]] == run_ids[self.last[pairs]]
            ).all(axis=0)
            higher, lower = pairs[
                :, ~(each_connected & np.equal(*components.roots[self.first[pairs]]))
            ]
            if (is_leaf_pair := self.height[higher] == 0).any():
                components.unite(higher[is_leaf_pair], lower[is_leaf_pair])
                run_ids = lengths_to_offsets(np.diff(components.roots) != 0)

            higher = higher[~is_leaf_pair]
            lower = lower[~is_leaf_pair]
            child_pairs = np.stack(
                [
                    np.concatenate([self.left[higher], self.right[higher]]),
                    np.tile(lower, 2),
                ]
            )
            stack += (
                child_pairs[:, i : i + _PAIRS_AT_ONCE]
                for i in range(0, child_pairs.shape[1], _PAIRS_AT_ONCE)
            )
        return components.roots


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
