"""Exact nearest-neighbor search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from patronage.llm.common.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

BLOCK_ROWS = 128

# Each candidate is packed into one integer: the score in the high bits and the inverted row index in the low bits,
# so ties go to the earlier row.
_ROW_BITS = 24
MAX_ROWS = (1 << _ROW_BITS) - 1
_SCALE = 1 << 38
_MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``weights``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.sizes[rows]
        entries = concat_ranges(self.offsets[rows], sizes)
        return SparseRows(
            lengths_to_offsets(sizes), self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """An inverted index over unit vectors with positive weights, storing each term's maximum weight per row block."""

    def __init__(self, vectors: SparseRows, term_count: int):
        # Cluster rows by their highest-weighted term, which keeps the block maxima of most other terms low.
        weight_order = np.lexsort(
            (vectors.weights, lengths_to_row_indices(vectors.sizes))
        )
        rows = np.flatnonzero(vectors.sizes)
        top_entries = weight_order[vectors.offsets[rows + 1] - 1]
        rows = rows[
            np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        vectors = vectors.take(rows)

        self._blocks = -(-len(rows) // BLOCK_ROWS)
        self._rows = np.resize(rows, (self._blocks, BLOCK_ROWS))
        blocks, slots = np.divmod(lengths_to_row_indices(vectors.sizes), BLOCK_ROWS)
        posting_list_ids = vectors.terms * self._blocks + blocks
        order = np.argsort(posting_list_ids, kind="stable")
        self._slots = slots[order]
        self._weights = vectors.weights[order]
        self._offsets = lengths_to_offsets(
            np.bincount(posting_list_ids, minlength=term_count * self._blocks)
        )
        self._maxima = np.zeros((term_count, self._blocks))
        np.maximum.at(self._maxima.ravel(), posting_list_ids, vectors.weights)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows for each query and their cosine similarities. Ties go to the earlier row.

        Only rows that share a term with the query can match. Missing results are padded with row -1 and similarity 0.
        """
        top_k = np.zeros((len(queries.sizes), k), np.int64)
        nonempty_queries = np.flatnonzero(queries.sizes)
        batch_ids = (
            queries.offsets[nonempty_queries]
            * max(self._blocks, BLOCK_ROWS)
            // _MAX_CELLS_PER_BATCH
        )
        for query_indices in np.split(
            nonempty_queries, np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            top_k[query_indices] = self._search(queries.take(query_indices), k)
        scores = (top_k >> _ROW_BITS) / _SCALE
        return np.where(scores > 0, MAX_ROWS - (top_k & MAX_ROWS), -1), scores

    def _search(self, queries: SparseRows, k: int) -> np.ndarray:
        """Scan each query's blocks by descending upper bound, stopping once none can reach its k-th best score."""
        upper_bounds = np.add.reduceat(
            self._maxima[queries.terms] * queries.weights[:, None], queries.offsets[:-1]
        )
        top_k = np.zeros((len(upper_bounds), k), np.int64)
        active = np.arange(len(upper_bounds))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            upper_bound = upper_bounds[active, blocks[active]]
            active = active[
                (upper_bound > 0)
                & (upper_bound * _SCALE + 1 >= top_k[active, -1] >> _ROW_BITS)
            ]
            if not len(active):
                break
            scores = np.rint(
                self._score(queries.take(active), blocks[active]) * _SCALE
            ).astype(np.int64)
            candidates = np.hstack(
                [
                    top_k[active],
                    scores << _ROW_BITS | (MAX_ROWS - self._rows[blocks[active]]),
                ]
            )
            top_k[active] = np.sort(candidates, axis=1)[:, : -k - 1 : -1]
        return top_k

    def _score(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's cosine similarity to every row in its block from the posting lists of its terms."""
        query_indices = lengths_to_row_indices(queries.sizes)
        posting_list_ids = queries.terms * self._blocks + blocks[query_indices]
        sizes = self._offsets[posting_list_ids + 1] - self._offsets[posting_list_ids]
        postings = concat_ranges(self._offsets[posting_list_ids], sizes)
        score_indices = (
            np.repeat(query_indices * BLOCK_ROWS, sizes) + self._slots[postings]
        )
        products = np.repeat(queries.weights, sizes) * self._weights[postings]
        return np.bincount(score_indices, products, len(blocks) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
