"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LLOYD_ITERATIONS = 10


class KMeansTree(NamedTuple):
    """An array-backed tree rooted at node 0. A node's ``child_count`` children start at index ``first_child``.

    ``leaf`` holds leaf ids assigned in depth-first order, so leaves with nearby ids tend to be close in space. It is
    -1 for internal nodes.
    """

    centres: np.ndarray
    first_child: np.ndarray
    child_count: np.ndarray
    leaf: np.ndarray

    @property
    def leaf_count(self) -> int:
        return int(self.leaf.max()) + 1

    def children(self, node: int) -> range:
        return range(
            self.first_child[node], self.first_child[node] + self.child_count[node]
        )

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centre at every level."""
        leaves = np.empty(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if self.leaf[node] >= 0:
                leaves[indices] = self.leaf[node]
            elif len(indices):
                nearest = find_nearest_centres(
                    vectors[indices], self.centres[self.children(node)]
                )
                stack += [
                    (child, indices[nearest == i])
                    for i, child in enumerate(self.children(node))
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest centres and pushes the unexplored branches onto a priority queue. The
        next descent starts from the queued branch whose centre is nearest to the query.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.leaf[node] < 0:
                children = self.children(node)
                deltas = self.centres[children.start : children.stop] - query
                (_, node), *unexplored = sorted(
                    zip(np.einsum("ij,ij->i", deltas, deltas).tolist(), children)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield int(self.leaf[node])


def fit_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> KMeansTree:
    """Recursively split ``sample`` into at most ``branching`` clusters per node while it exceeds ``leaf_size`` rows."""
    rng = np.random.default_rng(seed)
    centres, branches, leaves = [sample.mean(axis=0)], {}, []
    stack = [(0, sample)]
    while stack:
        node, vectors = stack.pop()
        clusters = _split_cluster(
            vectors, min(branching, -(-len(vectors) // leaf_size)), rng
        )
        if len(clusters) == 1:
            leaves.append(node)
        else:
            branches[node] = len(centres), len(clusters)
            stack += enumerate(clusters, len(centres))
            centres += [cluster.mean(axis=0) for cluster in clusters]

    first_child, child_count = np.array(
        [branches.get(node, (0, 0)) for node in range(len(centres))]
    ).T
    leaf = np.full(len(centres), -1)
    leaf[leaves] = np.arange(len(leaves))
    return KMeansTree(np.array(centres), first_child, child_count, leaf)


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Subtract one centre for numerical stability: it keeps the products small for data far from the origin.
    vectors = vectors - centres[0]
    centres = centres - centres[0]
    return np.argmin(
        np.einsum("ij,ij->i", centres, centres) - 2 * vectors @ centres.T, axis=1
    )


def _split_cluster(
    vectors: np.ndarray, count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with randomly sampled initial centres, dropping empty clusters."""
    clusters = [vectors]
    centres = vectors[rng.choice(len(vectors), count, replace=False)]
    for _ in range(LLOYD_ITERATIONS if count > 1 else 0):
        nearest = find_nearest_centres(vectors, centres)
        clusters = [vectors[nearest == i] for i in np.flatnonzero(np.bincount(nearest))]
        centres = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters
