"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

from rollbook.llm.vectors import k_means, nearest_centroid


@dataclass(frozen=True, eq=False)
class KMeansTree:
    """A k-means tree numbered depth-first from root 0, so leaves with nearby ids are close.

    `children` maps each internal node to its child ids, and `centres` maps it to their centroids.
    """

    children: dict[int, list[int]]
    centres: dict[int, np.ndarray]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching_factor: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Split the sample until each leaf has at most `leaf_size` points or cannot be split."""
        tree = cls({}, {})
        rng = np.random.default_rng(seed)
        stack, node = [([], sample)], 0
        while stack:
            siblings, points = stack.pop()
            siblings.append(node)
            if len(points) > leaf_size:
                centroids = k_means(
                    points, min(branching_factor, -(-len(points) // leaf_size)), rng
                )
                cluster_ids, labels = np.unique(
                    nearest_centroid(points, centroids), return_inverse=True
                )
                if len(cluster_ids) > 1:
                    tree.children[node], tree.centres[node] = [], centroids[cluster_ids]
                    clusters = [
                        points[labels == child] for child in range(len(cluster_ids))
                    ]
                    stack += [
                        (tree.children[node], cluster) for cluster in reversed(clusters)
                    ]
            node += 1
        return tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            leaves[indices] = node
            if node in self.children and len(indices):
                labels = nearest_centroid(points[indices], self.centres[node])
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(self.children[node])
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order: follow the nearest centroids to a leaf, queue
        unexplored branches by distance, then resume from the closest one."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heappop(queue)
            while node in self.children:
                distances = np.square(self.centres[node] - query).sum(axis=1).tolist()
                (_, node), *unexplored = sorted(zip(distances, self.children[node]))
                for branch in unexplored:
                    heappush(queue, branch)
            yield node
