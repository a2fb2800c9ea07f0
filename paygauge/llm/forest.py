"""Random projection forest with best-first leaf traversal for approximate nearest neighbor search."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_POINTS_PER_DIRECTION = 256
_REFINEMENT_ITERATIONS = 3


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees of splitting hyperplanes. The root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    Vectors are scaled by ``radius`` and projected onto a sphere with one extra dimension, which reduces maximum inner
    product search to nearest neighbor search (Bachrach et al., RecSys 2014). Leaf ids are consecutive across trees.
    """

    normals: np.ndarray
    thresholds: np.ndarray
    radius: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Build a forest, splitting each node at the median along a random direction biased towards high variance."""
        points = _project_to_sphere(sample, radius)
        rng = np.random.default_rng(seed)
        normals = np.zeros((trees, 1 << depth, points.shape[1]), np.float32)
        thresholds = np.zeros(normals.shape[:2], np.float32)
        for tree in range(trees):
            points_by_node = {1: points}
            for node in range(1, 1 << depth):
                node_points = points_by_node.pop(node)
                normals[tree, node] = _choose_split_direction(node_points, rng)
                projections = node_points @ normals[tree, node]
                thresholds[tree, node] = (
                    np.median(projections) if len(node_points) else 0
                )
                is_above = projections > thresholds[tree, node]
                points_by_node[2 * node], points_by_node[2 * node + 1] = (
                    node_points[~is_above],
                    node_points[is_above],
                )
        return cls(normals, thresholds, radius)

    @property
    def leaves_per_tree(self) -> int:
        return self.thresholds.shape[1]

    @property
    def leaves(self) -> int:
        return self.thresholds.size

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _project_to_sphere(vectors, self.radius)
        leaf_ids = []
        for tree, (normals, thresholds) in enumerate(
            zip(self.normals, self.thresholds)
        ):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    (points * normals[nodes]).sum(axis=1) > thresholds[nodes]
                )
            leaf_ids.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.column_stack(leaf_ids)

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order for ``query``.

        The trees share one priority queue of unexplored branches. The cost of a branch is the sum of squared
        distances to the hyperplanes that separate it from the query.
        """
        point = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        first_leaf = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(self.normals))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < first_leaf:
                margin = float(
                    self.normals[tree, node].dot(point) - self.thresholds[tree, node]
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * first_leaf


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / np.float64(radius)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    ).astype(np.float32)


def _choose_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    direction = rng.normal(size=points.shape[1])
    if len(points) > 1:
        sample = points[
            rng.integers(len(points), size=min(len(points), _POINTS_PER_DIRECTION))
        ].astype(np.float64)
        sample -= sample.mean(axis=0)
        for _ in range(_REFINEMENT_ITERATIONS):
            refined = sample.T @ (sample @ direction)
            direction = refined / np.abs(refined).max() if refined.any() else direction
    return direction / np.linalg.norm(direction)
