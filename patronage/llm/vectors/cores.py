"""Dense cores of large near-duplicate clusters, whose members are all linked without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centre are within the full angle of each other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Number of sampled vectors tried as core seeds, which also bounds the number of cores.
_NUM_SEEDS = 256
_MIN_SAMPLED_MEMBERS = 16
# Safety margin, well above the floating-point error of a cosine similarity.
_MARGIN = 1e-9


@dataclass(frozen=True)
class DenseCores:
    """Fitted dense cores. The choice of cores affects how many pairs are compared; pairs within a core always match."""

    centres: np.ndarray
    least_cosine: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float) -> DenseCores:
        """Compute the normalized centroid of each large cluster in a sample of unit vectors, largest cluster first."""
        is_neighbour = sample[:_NUM_SEEDS] @ sample.T >= threshold
        centres = []
        while (
            members := is_neighbour[is_neighbour.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_SAMPLED_MEMBERS:
            vector_sum = sample[members].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            is_neighbour[:, members] = False
        return cls(
            np.reshape(centres, (-1, sample.shape[1])),
            np.sqrt((1 + threshold) / 2) + _MARGIN,
        )

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 1-based core id of each unit vector, or 0 if it is outside every core."""
        return np.column_stack(
            [np.full(len(vectors), self.least_cosine), vectors @ self.centres.T]
        ).argmax(axis=1)

    def collapse(self, sample: np.ndarray) -> np.ndarray:
        """Replace each core's members in the sample with its centre.

        Otherwise the codewords would split a core into several cells that all of its members have to probe.
        """
        return np.vstack([sample[self.of(sample) == 0], self.centres])
