"""A hierarchical k-means tree over unit vectors (Muja and Lowe, 2009)."""

import heapq
from collections.abc import Iterator

import numpy as np

_LLOYD_ROUNDS = 10


class KMeansTree:
    """Recursively partitions a sample into up to ``branching`` clusters, down to ``leaf_size`` points.

    Each internal node stores its children's unit-length centroids. A child is encoded as an internal
    node index, or ``~leaf`` for a leaf. Leaves under the same node have nearby ids.
    """

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ):
        self._centres: list[np.ndarray] = []
        self._children: list[list[int]] = []
        self.leaves = 0
        rng = np.random.default_rng(seed)
        stack = [(sample, None, None)]
        while stack:
            points, siblings, sibling_index = stack.pop()
            if siblings is not None:
                siblings[sibling_index] = len(self._centres)
            centroids, labels = _cluster(
                points, min(branching, -(-len(points) // leaf_size)), rng
            )
            children = [0] * len(centroids)
            for child in range(len(centroids)):
                members = points[labels == child]
                if len(members) > leaf_size and len(centroids) > 1:
                    stack.append((members, children, child))
                else:
                    children[child], self.leaves = ~self.leaves, self.leaves + 1
            self._centres.append(centroids)
            self._children.append(children)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by following the nearest centroid at every level."""
        leaf_ids = np.empty(len(points), np.int64)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            next_nodes = np.take(
                self._children[node],
                (points[rows] @ self._centres[node].T).argmax(axis=1),
            )
            leaf_ids[rows] = ~next_nodes
            stack += [
                (child, rows[next_nodes == child])
                for child in np.unique(next_nodes[next_nodes > 0])
            ]
        return leaf_ids

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids, starting with the query's leaf and then descending the nearest unexplored branch."""
        heap = [(0.0, 0)]
        while heap:
            node = heapq.heappop(heap)[1]
            while node >= 0:
                distances = (1 - self._centres[node] @ query).tolist()
                nearest, *other_branches = sorted(zip(distances, self._children[node]))
                for branch in other_branches:
                    heapq.heappush(heap, branch)
                node = nearest[1]
            yield ~node


def _cluster(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means with k-means++ seeding. Return the non-empty clusters' centroids and each point's label."""
    centroids = [points[rng.integers(len(points))]]
    distances = np.full(len(points), np.inf)
    while len(centroids) < count:
        distances = np.minimum(distances, np.maximum(1 - points @ centroids[-1], 0))
        if distances.max() < 1e-12:
            break
        centroids.append(points[rng.choice(len(points), p=distances / distances.sum())])

    centroids = np.array(centroids)
    for _ in range(_LLOYD_ROUNDS):
        sums = (
            (points @ centroids.T).argmax(axis=1) == np.arange(len(centroids))[:, None]
        ) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    nonempty_clusters, labels = np.unique(
        (points @ centroids.T).argmax(axis=1), return_inverse=True
    )
    return centroids[nonempty_clusters], labels
