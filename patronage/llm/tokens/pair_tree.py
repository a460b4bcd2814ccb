"""Byte-pair merging driven by a segment tree over the ranks of adjacent pairs.

Each word is stored in a ring of ``width`` slots, a power of two, with at least the last slot empty. Leaf ``i`` of its
tree holds ``rank * width + i`` for the pair starting at slot ``i``, and each internal node holds the minimum of its
children, so the root is the leftmost lowest-rank pair. A merge updates three leaves, each in ``log2(width)`` steps.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from patronage.llm.common.arrays import concat_ranges

EMPTY = -1

# Words up to this width are merged in vectorized batches. Wider ones are too rare to amortize NumPy's per-step cost.
_MAX_SHARED_WIDTH = 256
_MAX_SLOTS_PER_BATCH = 1 << 16


class MergeRules:
    """BPE merge rules in rank order, each a ``(left, right, result)`` tuple of token ids."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self._no_rank = len(rules)
        self._results = np.array([result for _, _, result in rules], np.int64)
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(rules)
        }
        pairs = sorted(self._rank_of)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._ranks = np.array([*map(self._rank_of.get, pairs), self._no_rank])

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge within each word until no rule applies. Each token keeps its first slot; the rest become ``EMPTY``."""
        merged, lengths = symbols.copy(), np.diff(offsets)
        widths = 1 << np.frexp(lengths)[1]
        for width in np.unique(widths[lengths > 1]).tolist():
            word_indices = np.flatnonzero(widths == width)
            batch_size = max(_MAX_SLOTS_PER_BATCH // width, 1)
            for batch in np.split(
                word_indices, range(batch_size, len(word_indices), batch_size)
            ):
                source = concat_ranges(offsets[batch], lengths[batch])
                target = concat_ranges(np.arange(len(batch)) * width, lengths[batch])
                rings = np.full((len(batch), width), EMPTY)
                rings.ravel()[target] = symbols[source]
                if width <= _MAX_SHARED_WIDTH:
                    self._merge_side_by_side(
                        rings.ravel(), self._trees(rings).ravel(), width
                    )
                else:
                    rings[:] = list(
                        map(
                            self._merge_one, rings.tolist(), self._trees(rings).tolist()
                        )
                    )
                merged[source] = rings.ravel()[target]
        return merged

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
        )

    def _trees(self, rings: np.ndarray) -> np.ndarray:
        """Build a segment tree per ring, with the root at 1 and the children of node ``n`` at ``2n`` and ``2n + 1``."""
        level = width = rings.shape[1]
        trees = np.zeros((len(rings), 2 * width), np.int64)
        trees[:, width:] = self._ranks_of(
            rings, np.roll(rings, -1, axis=1)
        ) * width + np.arange(width)
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, 0::2], children[:, 1::2]
            )
        return trees

    def _merge_one(self, ring: list[int], tree: list[int]) -> list[int]:
        width = len(ring)
        next_slot = [*range(1, width), 0]
        prev_slot = [width - 1, *range(width - 1)]
        while tree[1] < self._no_rank * width:
            rank, slot = divmod(tree[1], width)
            right_slot = next_slot[slot]
            ring[slot], ring[right_slot] = int(self._results[rank]), EMPTY
            next_slot[slot] = next_slot[right_slot]
            prev_slot[next_slot[slot]] = slot
            for changed in (prev_slot[slot], slot, right_slot):
                rank = self._rank_of.get(
                    ring[changed] << 32 | ring[next_slot[changed]], self._no_rank
                )
                node = width + changed
                tree[node] = rank * width + changed
                while node := node // 2:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return ring

    def _merge_side_by_side(
        self, rings: np.ndarray, trees: np.ndarray, width: int
    ) -> None:
        """Run a vectorized ``_merge_one`` over a batch of words, updating the flattened rings and trees in place."""
        all_slots = np.arange(len(rings)).reshape(-1, width)
        next_slot = np.roll(all_slots, -1, axis=1).ravel()
        prev_slot = np.roll(all_slots, 1, axis=1).ravel()
        ring_starts = all_slots[:, 0]
        while len(
            ring_starts := ring_starts[
                trees[2 * ring_starts + 1] < self._no_rank * width
            ]
        ):
            tree_starts = 2 * ring_starts
            ranks, slots = np.divmod(trees[tree_starts + 1], width)
            slots += ring_starts
            right_slots = next_slot[slots]
            rings[slots], rings[right_slots] = self._results[ranks], EMPTY
            next_slot[slots] = next_slot[right_slots]
            prev_slot[next_slot[slots]] = slots
            for changed in (prev_slot[slots], slots, right_slots):
                leaves = changed - ring_starts
                ranks = self._ranks_of(rings[changed], rings[next_slot[changed]])
                nodes = width + leaves
                min_keys = ranks * width + leaves
                trees[tree_starts + nodes] = min_keys
                for _ in range(width.bit_length() - 1):
                    min_keys = np.minimum(min_keys, trees[tree_starts + (nodes ^ 1)])
                    nodes >>= 1
                    trees[tree_starts + nodes] = min_keys
