"""Nearest-centroid search with a pivot distance table: LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a vector's and a centroid's distances to any
pivot is a lower bound on the distance between them. Vector-to-pivot distances never change, so each
iteration only recomputes the centroid-to-pivot distances. A centroid is pruned if its lower bound
exceeds the best distance so far.
"""

from typing import NamedTuple

import numpy as np

# Bounds are differences of rounded square roots. Loosening them by this fraction of the distances
# involved, far more than any rounding error, ensures that tied centroids are never pruned.
_TOLERANCE = 1e-12


class NearestCentroids(NamedTuple):
    """Each vector's nearest centroid, squared distance, and number of exact distances computed."""

    cluster: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def choose_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Greedily select up to ``count`` rows, each maximizing its total distance to earlier ones."""
    selected = []
    distance_sums = np.zeros(len(candidates))
    for _ in range(min(count, len(candidates))):
        selected.append(distance_sums.argmax())
        distance_sums += np.sqrt(
            _squared_distances(candidates, candidates[selected[-1]])
        )
        distance_sums[selected[-1]] = -np.inf
    return candidates[selected]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with a row per vector and a column per pivot."""
    return np.sqrt(
        np.column_stack([_squared_distances(vectors, pivot) for pivot in pivots])
    )


def nearest_centroids(
    vectors: np.ndarray,
    vector_table: np.ndarray,
    centroids: np.ndarray,
    centroid_table: np.ndarray,
) -> NearestCentroids:
    """Find each vector's nearest centroid, breaking ties by the lowest centroid index.

    Both tables come from ``pivot_distances``. Each vector starts from the centroid with the
    smallest lower bound. Distances to the remaining unpruned centroids are computed exactly, in
    integer arithmetic, and each improvement prunes more of them.
    """
    lower_bounds = np.zeros((len(centroids), len(vectors)))
    for vector_to_pivot, centroid_to_pivot in zip(vector_table.T, centroid_table.T):
        np.maximum(
            lower_bounds,
            np.abs(centroid_to_pivot[:, None] - vector_to_pivot),
            out=lower_bounds,
        )
    lower_bounds -= _TOLERANCE * (vector_table.max(axis=1) + centroid_table.max())

    initial_cluster = lower_bounds.argmin(axis=0)
    cluster = initial_cluster.astype(np.int32)
    n_computed = np.ones(len(vectors), np.int32)
    distance = _squared_distances(vectors, centroids[initial_cluster])
    for index, centroid in enumerate(centroids):
        rows = np.flatnonzero(
            (lower_bounds[index] <= np.sqrt(distance)) & (initial_cluster != index)
        )
        n_computed[rows] += 1
        exact = _squared_distances(vectors[rows], centroid)
        is_better = np.where(
            index < cluster[rows], exact <= distance[rows], exact < distance[rows]
        )
        cluster[rows[is_better]], distance[rows[is_better]] = index, exact[is_better]
    return NearestCentroids(cluster, distance, n_computed)


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = vectors - others
    return np.einsum("ij,ij->i", diffs, diffs)
