"""Balanced k-means centroids for a vector index, and the in-memory neighbour graph that tasks use to search them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DEGREE = 24
REFINEMENT_ITERATIONS = 6

_NUM_ENTRY_POINTS = 32
_EXPANSION_BATCH_SIZE = 4
_MAX_BLOCK_CELLS = 1 << 21


def row_blocks(num_rows: int, cells_per_row: int) -> list[slice]:
    """Split rows into blocks to bound the size of temporary arrays."""
    block_size = max(1, _MAX_BLOCK_CELLS // max(cells_per_row, 1))
    return [
        slice(start, start + block_size) for start in range(0, num_rows, block_size)
    ]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, which is less precise than direct subtraction."""
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T,
        0,
    )


def _bisect_equal_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the means of ``num_clusters`` equal-sized clusters, found by size-constrained bisecting k-means."""
    if num_clusters == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(REFINEMENT_ITERATIONS):
        low, high = np.split(
            points[np.argsort(np.einsum("ij,j->i", points, direction), kind="stable")],
            [split_index],
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _bisect_equal_clusters(low, num_clusters // 2, rng) + _bisect_equal_clusters(
        high, num_clusters - num_clusters // 2, rng
    )


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, seed: int = 0
) -> np.ndarray:
    """Run k-means with a cluster-size penalty. Centroids that are not the nearest for any point are dropped."""
    centroids = np.unique(
        _bisect_equal_clusters(points, num_clusters, np.random.default_rng(seed)),
        axis=0,
    )
    blocks = row_blocks(len(points), len(centroids))
    penalties = np.zeros(len(centroids))

    def assign_clusters(penalty: np.ndarray | float) -> np.ndarray:
        return np.concatenate(
            [
                (squared_distances(points[rows], centroids) + penalty).argmin(1)
                for rows in blocks
            ]
        )

    for _ in range(REFINEMENT_ITERATIONS):
        labels = assign_clusters(penalties)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, component, len(centroids)) for component in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        mean_squared_error = np.square(points - centroids[labels]).sum(axis=1).mean()
        penalties = 0.02 * mean_squared_error * sizes / sizes.mean()
    return centroids[np.unique(assign_clusters(0.0))]


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph of centroids. ``edges`` also links each to the next index, so the graph is connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def connect(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph."""
        num_centroids, edges = len(centroids), []
        degree = min(DEGREE, num_centroids)
        for rows in row_blocks(num_centroids, num_centroids):
            distances = squared_distances(centroids[rows], centroids)
            indices = np.arange(num_centroids)[rows]
            distances[np.arange(len(indices)), (indices + 1) % num_centroids] = -1
            edges.append(np.argpartition(distances, degree - 1, axis=1)[:, :degree])
        return cls(centroids, np.concatenate(edges))

    def search(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and squared distances of the ``beam_width`` best centroids found per vector, nearest first."""
        beam_width = min(beam_width, len(self.centroids))
        cells_per_row = max(
            len(self.centroids) // 8,
            max(beam_width, _NUM_ENTRY_POINTS, _EXPANSION_BATCH_SIZE * DEGREE)
            * vectors.shape[1],
        )
        results = [
            self._best_first(vectors[rows], beam_width)
            for rows in row_blocks(len(vectors), cells_per_row)
        ]
        return np.concatenate([indices for indices, _ in results]), np.concatenate(
            [distances for _, distances in results]
        )

    def _best_first(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, expanding each vector's nearest unexpanded centroids until none remain in its beam."""
        num_centroids = len(self.centroids)
        rows = np.arange(len(vectors))[:, None]
        visited, expanded = np.zeros((2, len(vectors), num_centroids), bool)
        beam = np.zeros((len(vectors), 0), np.int64)
        distances = np.zeros((len(vectors), 0))
        num_entry_points = min(max(beam_width, _NUM_ENTRY_POINTS), num_centroids)
        frontier = np.tile(
            np.arange(num_entry_points) * num_centroids // num_entry_points,
            (len(vectors), 1),
        )
        while True:
            row, column = np.nonzero(
                ~visited[rows, frontier] & (np.diff(frontier, axis=1, prepend=-1) > 0)
            )
            visited[rows, frontier] = True
            deltas = vectors[row] - self.centroids[frontier[row, column]]
            frontier_distances = np.full(frontier.shape, np.inf)
            frontier_distances[row, column] = np.einsum("ij,ij->i", deltas, deltas)
            beam = np.hstack((beam, frontier))
            distances = np.hstack((distances, frontier_distances))
            nearest = np.argsort(distances, axis=1, kind="stable")[:, :beam_width]
            beam = beam[rows, nearest]
            distances = distances[rows, nearest]

            is_expanded = expanded[rows, beam]
            if is_expanded.all():
                return beam, distances
            to_expand = beam[
                rows,
                np.argsort(is_expanded, axis=1, kind="stable")[
                    :, :_EXPANSION_BATCH_SIZE
                ],
            ]
            expanded[rows, to_expand] = True
            frontier = np.sort(self.edges[to_expand].reshape(len(vectors), -1), axis=1)
