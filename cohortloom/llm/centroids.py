"""Balanced clustering of a sample, and a small graph index for approximate centroid search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_GRAPH_DEGREE = 24
_BEAM_WIDTH = 8
_SPLIT_ITERATIONS = 4
_REFINEMENT_ITERATIONS = 3
_DISTANCE_BATCH_SIZE = 1 << 21


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return centroids of roughly equal-sized clusters, ordered so that nearby ones are adjacent.

    The points are recursively bisected with 2-means, placing each split to balance the cluster
    sizes. A few iterations of Lloyd's algorithm then refine the cluster boundaries.
    """
    centroids = np.array(list(_bisect(points, n_clusters)))
    for _ in range(_REFINEMENT_ITERATIONS):
        assignments = find_nearest_centroids(points, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
    return centroids


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, n_nearest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's nearest centroids, nearest first."""
    n_nearest = min(n_nearest, len(centroids))
    indices = np.empty((len(points), n_nearest), np.int32)
    distances = np.empty(indices.shape)
    sq_norms = squared_norms(centroids)
    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(centroids))
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        all_distances = (
            sq_norms - 2 * batch @ centroids.T + squared_norms(batch)[:, None]
        )
        top_indices = np.argpartition(all_distances, n_nearest - 1)[:, :n_nearest]
        top_distances = np.take_along_axis(all_distances, top_indices, 1).clip(0)
        order = np.argsort(top_distances)
        indices[start : start + batch_size] = np.take_along_axis(top_indices, order, 1)
        distances[start : start + batch_size] = np.take_along_axis(
            top_distances, order, 1
        )
    return indices, distances


def relative_neighbour_mask(
    centroids: np.ndarray, nearest: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Mark the nearest centroids that are at least as close to the point as to any nearer centroid.

    The rest are largely redundant: a query that reaches one usually also reaches the nearer
    centroid next to it.
    """
    keep_mask = np.ones(nearest.shape, bool)
    for nearer, farther in combinations(range(nearest.shape[1]), 2):
        pair_distances = squared_norms(
            centroids[nearest[:, nearer]] - centroids[nearest[:, farther]]
        )
        keep_mask[:, farther] &= pair_distances >= distances[:, farther]
    return keep_mask


@dataclass(frozen=True, eq=False)
class CentroidGraph:
    """Undirected k-nearest-neighbour graph of centroids, with ring edges to keep it connected."""

    centroids: np.ndarray
    neighbours: list[np.ndarray]

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph from the given centroids."""
        n = len(centroids)
        nearest = find_nearest_centroids(centroids, centroids, _GRAPH_DEGREE + 1)[0]
        sources = np.arange(n)[:, None]
        targets = np.hstack([nearest, (sources + 1) % n])
        sources, targets = np.divmod(
            np.union1d(sources * n + targets, targets * n + sources), n
        )
        bounds = np.searchsorted(sources, np.arange(1, n))
        return cls(centroids, np.split(targets.astype(np.int32), bounds))

    def within_ratio(self, point: np.ndarray, ratio: float) -> np.ndarray:
        """Find the centroids within ``ratio`` times the squared distance of the second nearest.

        The nearest centroid is a poor baseline, as it may be the mean of the point's duplicates.
        The beam search expands the closest few centroids visited so far, plus all within the ratio.
        """
        n = len(self.centroids)
        is_visited, is_expanded = np.zeros((2, n), bool)
        visited = np.empty(0, np.int32)
        distances = np.empty(0)
        new_nodes = np.arange(0, n, math.isqrt(n), np.int32)
        while True:
            is_visited[new_nodes] = True
            visited = np.append(visited, new_nodes)
            distances = np.append(
                distances, squared_norms(self.centroids[new_nodes] - point)
            )
            beam_distances = np.sort(distances)[:_BEAM_WIDTH]
            limit = ratio * max(beam_distances[:2][-1], np.finfo(np.float32).tiny)
            frontier = visited[
                (distances <= max(limit, beam_distances[-1])) & ~is_expanded[visited]
            ]
            if not len(frontier):
                return visited[distances <= limit]
            is_expanded[frontier] = True
            adjacent = np.concatenate([self.neighbours[node] for node in frontier])
            new_nodes = np.unique(adjacent[~is_visited[adjacent]])


def _bisect(points: np.ndarray, n_clusters: int) -> Iterator[np.ndarray]:
    if n_clusters == 1:
        yield points.mean(axis=0)
        return
    n_left = n_clusters // 2
    split_idx = len(points) * n_left // n_clusters
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _bisect(left, n_left)
    yield from _bisect(right, n_clusters - n_left)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
