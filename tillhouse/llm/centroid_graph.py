"""Balanced clustering and a proximity graph for approximate nearest-centroid search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of neighbors per centroid.
GRAPH_DEGREE = 24

# Number of vectors per batch, which bounds the memory used by a search.
_BATCH_SIZE = 512

# Approximate number of vector components a search step gathers at once, sized to fit in the CPU cache.
_GATHER_BATCH_SIZE = 1 << 15

_BISECTION_STEPS = 8
_KMEANS_STEPS = 3


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def ranking_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return squared distances minus the left vector's squared norm.

    These are cheaper to compute than true distances and give the same ranking within a row.
    """
    scores = (-2 * left) @ right.T
    scores += np.vecdot(right, right)
    return scores


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance between every left and right vector, subject to rounding error."""
    return np.sqrt(
        np.maximum(ranking_distances(left, right) + np.vecdot(left, left)[:, None], 0)
    )


def iter_batches(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        vectors[start : start + _BATCH_SIZE]
        for start in range(0, len(vectors), _BATCH_SIZE)
    )


def fit_balanced_centroids(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the centroids of `n_clusters` clusters of roughly equal size.

    Bisection produces equal-sized clusters. A few k-means iterations then refine them, stopping before
    the cluster sizes become skewed.
    """
    centroids = _bisecting_kmeans(sample, n_clusters)
    for _ in range(_KMEANS_STEPS):
        labels = np.concatenate(
            [
                ranking_distances(batch, centroids).argmin(axis=1)
                for batch in iter_batches(sample)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=n_clusters)[:, None]
        np.add.at(sums, labels, sample)
        centroids = np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _bisecting_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the centroids of `n_clusters` equal-sized clusters, using recursive 2-means splits at a quantile."""
    if n_clusters == 1:
        return sample.mean(axis=0, keepdims=True)
    split_index = len(sample) * (n_clusters // 2) // n_clusters
    direction = sample[0] - sample.mean(axis=0)
    for _ in range(_BISECTION_STEPS):
        low, high = np.split(
            sample[np.argsort(sample @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return np.vstack(
        [
            _bisecting_kmeans(low, n_clusters // 2),
            _bisecting_kmeans(high, n_clusters - n_clusters // 2),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbor graph of centroids, with extra `links` at fixed index strides to keep it connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        n_nodes, links = len(centroids), []
        strides = 8 ** np.arange(n_nodes.bit_length() // 3 + 1)
        for nodes in iter_batches(np.arange(n_nodes)):
            distances = pairwise_distances(centroids[nodes], centroids)
            np.put_along_axis(
                distances, (nodes[:, None] + strides) % n_nodes, -1, axis=1
            )
            np.put_along_axis(distances, nodes[:, None], np.inf, axis=1)
            links.append(
                np.argsort(distances, axis=1, kind="stable")[:, :GRAPH_DEGREE].copy()
            )
        return cls(centroids, np.vstack(links))

    def nearest(
        self, vectors: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `beam_width` nearest centroids found by a batched best-first search, and their distances.

        Each beam entry is packed into one integer: the order-preserving bits of a squared distance, with the
        lowest bits replaced by the node ID and an expanded flag. A plain sort therefore orders entries by distance.
        """
        n_nodes = len(self.centroids)
        rows = np.arange(len(vectors))
        label_mask = (2 << n_nodes.bit_length()) - 1
        sentinel = np.float64(np.inf).view(np.int64) | 1
        centroid_sq_norms = np.vecdot(self.centroids, self.centroids)
        query_sq_norms = np.vecdot(vectors, vectors)
        results, beams = np.full((2, len(rows), min(beam_width, n_nodes)), sentinel)
        visited = np.zeros(len(rows) * n_nodes, bool)
        candidates = np.tile(
            np.linspace(0, n_nodes, min(GRAPH_DEGREE, n_nodes), endpoint=False).astype(
                np.int64
            ),
            (len(rows), 1),
        )
        while len(rows):
            sq_distances = (
                centroid_sq_norms[candidates]
                + query_sq_norms[rows, None]
                - 2 * self._products(candidates, vectors[rows])
            )
            visit_idx = rows[:, None] * n_nodes + candidates
            entries = np.where(
                visited[visit_idx],
                sentinel,
                np.abs(sq_distances).view(np.int64) & ~label_mask | candidates << 1,
            )
            visited[visit_idx] = True
            beams = np.sort(np.hstack([beams, entries]), axis=1)[:, : beams.shape[1]]

            first_unexpanded = np.arange(len(rows)), (beams & 1).argmin(axis=1)
            selected = beams[first_unexpanded]
            beams[first_unexpanded] |= 1
            done = selected & 1 == 1
            results[rows[done]] = beams[done]
            rows = rows[~done]
            beams = beams[~done]
            candidates = self.links[(selected[~done] & label_mask) >> 1]
        return (results & label_mask) >> 1, np.sqrt(
            (results & ~label_mask).view(np.float64)
        )

    def _products(self, nodes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with the centroids in its row of `nodes`."""
        batch_size = _GATHER_BATCH_SIZE // (self.centroids[nodes[0]].size + 1) + 1
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        )
        return np.vstack(
            [
                (self.centroids.take(nodes[batch], 0) @ vectors[batch, :, None])[..., 0]
                for batch in batches
            ]
        )


def distance_ratios(distances: np.ndarray) -> np.ndarray:
    """Divide each distance by its row minimum. The minimum itself maps to 1, even if it is 0."""
    row_min = distances.min(axis=1, keepdims=True)
    return np.divide(
        distances,
        row_min,
        out=np.where(distances > row_min, np.inf, 1.0),
        where=(distances > row_min) & (row_min > 0),
    )
