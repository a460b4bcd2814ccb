"""An inverted multi-index (Babenko and Lempitsky, 2012) over unit vectors.

Each vector is split into two subvectors with separate codebooks, and a cell is a pair of codewords. The squared
distance to a cell is the sum over both subvectors, so cells can be probed in distance order without a full scan.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from patronage.llm.common.arrays import lengths_to_offsets, to_list_array
from patronage.llm.vectors.dense import fit_centres, squared_distances

_CALIBRATION_PAIRS = 16_384
# Number of sample vectors whose true neighbours within the sample are found by brute force.
_CALIBRATION_QUERIES = 512


@dataclass(frozen=True)
class MultiIndex:
    """An index that probes every cell whose squared distance exceeds the nearest cell's by at most ``margin``."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_codewords: int,
        threshold: float,
        target_recall: float,
    ) -> MultiIndex:
        """Train the codebooks and calibrate the smallest margin that achieves ``target_recall``.

        The target is met on two sets: true neighbour pairs in the sample, and synthetic pairs whose similarity is
        exactly ``threshold``. Synthetic pairs are the worst case and do not require duplicates in the sample.
        """
        index = cls(
            tuple(
                fit_centres(subvectors, num_codewords)
                for subvectors in _split_subvectors(sample)
            ),
            0.0,
        )

        anchors = np.resize(sample, (_CALIBRATION_PAIRS, sample.shape[1]))
        noise = np.random.default_rng(0).normal(size=anchors.shape)
        noise -= anchors * (noise * anchors).sum(axis=1, keepdims=True)
        noise *= np.sqrt(1 - threshold**2) / np.linalg.norm(
            noise, axis=1, keepdims=True
        )
        all_rows = np.arange(len(anchors))
        margin_sets = [
            index._detours(anchors, threshold * anchors + noise, all_rows, all_rows)
        ]

        queries = sample[:_CALIBRATION_QUERIES]
        if len((pairs := np.nonzero(np.triu(queries @ sample.T >= threshold, 1)))[0]):
            margin_sets.append(index._detours(queries, sample, *pairs))
        return replace(
            index,
            margin=max(
                np.quantile(m, target_recall, method="higher") for m in margin_sets
            )
            + 1e-9,
        )

    def _beyond_nearest(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return each subvector's squared distance to every codeword, minus that to its nearest codeword."""
        distances = map(squared_distances, _split_subvectors(vectors), self.codebooks)
        return [dist - dist.min(axis=1, keepdims=True) for dist in distances]

    def _detours(
        self,
        vectors: np.ndarray,
        others: np.ndarray,
        rows: np.ndarray,
        other_rows: np.ndarray,
    ) -> np.ndarray:
        """Return the margin each of ``vectors[rows]`` needs to probe the cell of the paired ``others[other_rows]``."""
        subspaces = zip(self._beyond_nearest(vectors), self._beyond_nearest(others))
        return sum(
            dist[rows, other_dist.argmin(axis=1)[other_rows]]
            for dist, other_dist in subspaces
        )

    def visits(self, vectors: np.ndarray) -> pa.ListArray:
        """Return the cells to probe for each vector in distance order, starting with its own cell.

        Runs the multi-sequence algorithm, vectorized over the input. With both codebooks sorted by distance, the
        frontier holds the next unprobed cell in each grid row, and the nearest of these is probed next.
        """
        first, second = self._beyond_nearest(vectors)
        first_order = np.argsort(first, axis=1)
        second_order = np.argsort(second, axis=1)
        first = np.take_along_axis(first, first_order, axis=1)
        second = np.pad(
            np.take_along_axis(second, second_order, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )

        frontier = first.copy()
        next_column = np.zeros(first.shape, np.int64)
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            rows = frontier[active].argmin(axis=1)
            within_margin = frontier[active, rows] <= self.margin
            active = active[within_margin]
            rows = rows[within_margin]
            columns = next_column[active, rows]
            vector_indices.append(active)
            cells.append(
                first_order[active, rows] * len(self.codebooks[1])
                + second_order[active, columns]
            )
            next_column[active, rows] += 1
            frontier[active, rows] = first[active, rows] + second[active, columns + 1]

        vector_indices = np.concatenate(vector_indices)
        sorted_cells = np.concatenate(cells)[np.argsort(vector_indices, kind="stable")]
        return to_list_array(
            sorted_cells, lengths_to_offsets(np.bincount(vector_indices))
        )


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)
