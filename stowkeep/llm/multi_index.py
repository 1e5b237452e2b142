"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector is quantized with its own codebook. A pair of codewords defines a cell, so
two small codebooks give a fine grid, and a vector's distance to a cell is the sum of two lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_LLOYD_STEPS = 10
_CALIBRATION_PAIRS = 2000
_DISTANCES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index defined by two codebooks of equal size."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codewords: int) -> Self:
        """Train the codebooks by running k-means on each half of the sampled vectors."""
        rng = np.random.default_rng(0)
        return cls(
            *(_k_means(half, n_codewords, rng) for half in np.array_split(sample, 2, 1))
        )

    def nearest_cells(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells by increasing distance, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The next cell is the nearest one on the frontier, which holds each row's first unvisited cell.
        """
        halves = np.array_split(vectors, 2, 1)
        distances = np.stack(
            list(map(_shifted_squared_distances, halves, (self.first, self.second)))
        )
        row_codes, column_codes = order = distances.argsort(axis=2, kind="stable")
        row_dists, column_dists = np.take_along_axis(distances, order, axis=2)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_indices = np.arange(len(vectors))
        n_codewords = len(self.first)
        n_visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        for step in range(n_codewords * n_codewords):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = n_visited[vector_indices, row]
            yield row_codes[vector_indices, row] * n_codewords + column_codes[
                vector_indices, column
            ]
            n_visited[vector_indices, row] = column + 1
            frontier[vector_indices, row] = (
                row_dists[vector_indices, row]
                + column_dists[vector_indices, column + 1]
            )

    def cells_for_recall(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Estimate how many cells to probe per vector to reach the target `recall`.

        A sample contains too few true neighbours to measure recall. Instead, each sampled vector
        gets a synthetic neighbour at exactly `min_cosine` (the hardest case), generated by
        rotating it in a direction in which the sample varies.
        """
        if recall >= 1:
            return len(self.first) ** 2
        rng = np.random.default_rng(0)
        vectors, sample_a, sample_b = rng.choice(sample, (3, _CALIBRATION_PAIRS))
        directions = (
            sample_a - sample_b + 0.1 * l2_normalize(rng.standard_normal(vectors.shape))
        )
        directions = l2_normalize(
            directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
        )
        target_cells = next(
            self.nearest_cells(
                min_cosine * vectors + np.sqrt(1 - min_cosine**2) * directions
            )
        )
        is_found = np.zeros(len(vectors), bool)
        for n_probes, cells in enumerate(self.nearest_cells(vectors), 1):
            is_found |= cells == target_cells
            if is_found.mean() >= recall:
                break
        return n_probes

    @property
    def vectors_at_once(self) -> int:
        """The batch size that keeps the intermediate arrays of `nearest_cells` small."""
        return max(_DISTANCES_PER_BATCH // (4 * len(self.first)), 1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, leaving zero rows unchanged."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _k_means(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = rng.choice(points, n_clusters, replace=False)
    batches = np.array_split(
        points, len(points) * n_clusters // _DISTANCES_PER_BATCH + 1
    )
    for _ in range(_LLOYD_STEPS):
        labels = np.concatenate(
            [
                _shifted_squared_distances(batch, centres).argmin(axis=1)
                for batch in batches
            ]
        )
        sums = np.zeros_like(centres)
        counts = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, points)
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _shifted_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared point-to-centre distances minus each point's squared norm."""
    return (centres * centres).sum(axis=1) - 2 * points @ centres.T
