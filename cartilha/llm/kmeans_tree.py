"""A hierarchical k-means tree over unit vectors, with best-bin-first search."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0, where `centres[i]` holds the centroids of `children[i]`.

    A child `c < 0` encodes leaf id `~c`. Leaves are numbered depth first, so leaves with
    consecutive ids are close in vector space.
    """

    centres: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaf_ids = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if node < 0:
                leaf_ids[rows] = ~node
            elif len(rows):
                nearest = _distances(vectors[rows], self.centres[node]).argmin(axis=1)
                stack += [
                    (child, rows[nearest == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, using a priority queue of unexplored branches."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                distances = _distances(query, self.centres[node]).tolist()
                (_, node), *siblings = sorted(
                    zip(distances, self.children[node], strict=True)
                )
                for branch in siblings:
                    heapq.heappush(queue, branch)
            yield ~node


def fit_kmeans_tree(sample: np.ndarray, branching: int, leaf_rows: int) -> KMeansTree:
    """Recursively split a sample with k-means until no leaf has more than `leaf_rows` distinct vectors."""
    centroids, children, num_leaves = [], [], 0
    rng = np.random.default_rng(0)

    def build_subtree(vectors: np.ndarray) -> int:
        nonlocal num_leaves
        node = len(centroids)
        node_centroids, assignments = _kmeans(
            vectors, min(branching, -(-len(vectors) // leaf_rows)), rng
        )
        centroids.append(node_centroids)
        children.append([])
        for cluster in (vectors[assignments == i] for i in range(len(node_centroids))):
            if leaf_rows < len(cluster) < len(vectors):
                children[node].append(build_subtree(cluster))
            else:
                children[node].append(~num_leaves)
                num_leaves += 1
        return node

    build_subtree(np.unique(sample, axis=0))
    return KMeansTree(centroids, children, num_leaves)


def _kmeans(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most `k` centroids and each vector's cluster index. Empty clusters are dropped."""
    centroids = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        cluster_ids, assignments = np.unique(
            _distances(vectors, centroids).argmin(axis=1), return_inverse=True
        )
        membership = assignments == np.arange(len(cluster_ids))[:, None]
        centroids = membership @ vectors / membership.sum(axis=1, keepdims=True)
    return centroids, assignments


def _distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances from unit vectors to centroids, omitting the constant term 1."""
    return (centroids * centroids).sum(axis=1) - 2 * vectors @ centroids.T
