"""A hierarchical k-means tree (Muja and Lowe, 2009), small enough to send to every task."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BRANCHING_FACTOR = 16
LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """Centroids and child lists indexed by node. Node 0 is the root; leaves have no children."""

    centres: np.ndarray
    children: list[list[int]]

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_rows: int, seed: int = 0) -> KMeansTree:
        """Recursively cluster a sample until each leaf fits in `leaf_rows` or cannot be split."""
        rng = np.random.default_rng(abs(seed))
        centroids, children = [sample.mean(axis=0)], [[]]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            labels = _cluster(
                points, min(BRANCHING_FACTOR, math.ceil(len(points) / leaf_rows)), rng
            )
            clusters = np.unique(labels)
            for cluster in clusters if len(clusters) > 1 else ():
                members = points[labels == cluster]
                children[node].append(len(centroids))
                stack.append((len(centroids), members))
                centroids.append(members.mean(axis=0))
                children.append([])
        return cls(np.array(centroids), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if (children := self.children[node]) and len(indices):
                labels = _find_nearest_centroids(
                    vectors[indices], self.centres[children]
                )
                stack += [
                    (child, indices[labels == n]) for n, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and adds its siblings to a priority queue keyed by
        distance. The next descent starts from the nearest queued node, regardless of depth.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                distances = np.square(self.centres[children] - query).sum(axis=1)
                (_, node), *siblings = sorted(zip(distances.tolist(), children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T, axis=1
    )


def _cluster(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each point's cluster label, using Lloyd's algorithm with k-means++ seeding."""
    seeds = [points[rng.integers(len(points))]]
    distances = np.square(points - seeds[0]).sum(axis=1)
    while len(seeds) < n_clusters and 0 < distances.sum() < np.inf:
        seeds.append(points[rng.choice(len(points), p=distances / distances.sum())])
        distances = np.minimum(distances, np.square(points - seeds[-1]).sum(axis=1))
    centroids = np.array(seeds)
    for _ in range(LLOYD_STEPS if len(seeds) > 1 else 0):
        labels = _find_nearest_centroids(points, centroids)
        centroids = np.array(
            [points[labels == n].mean(axis=0) for n in np.unique(labels)]
        )
    return _find_nearest_centroids(points, centroids)
