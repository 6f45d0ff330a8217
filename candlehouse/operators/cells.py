"""A hierarchical k-means tree that partitions the unit sphere into cells for radius search.

A vector is assigned to a cell by descending to the nearest child at each level, so it lies on its centroid's side of
the bisecting hyperplane with every sibling. A cell can be pruned if the query ball lies entirely on the other side of
any such hyperplane.
"""

import math
from dataclasses import dataclass, field

import numpy as np

from candlehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CHILDREN = 48

_PASSES = 4
_BLOCK_ROWS = 4096

# Tolerance that prevents floating-point error from pruning a candidate cell.
_EPSILON = 1e-9


@dataclass
class CellTree:
    """A k-means tree with centroids at ``levels[depth][node, child]``. Children with no training vectors are all NaN."""

    levels: list[np.ndarray] = field(default_factory=list)

    @classmethod
    def fit(cls, sample: np.ndarray, num_cells: int) -> "CellTree":
        """Fit a tree with roughly ``num_cells`` cells. The sample affects only cell balance, not search correctness."""
        tree = cls()
        rng = np.random.default_rng(0)
        nodes = np.zeros(len(sample), np.int64)
        depth = (
            math.ceil(math.log(num_cells, MAX_CHILDREN))
            if num_cells > 1 and len(sample)
            else 0
        )
        for level in range(depth):
            num_children = math.ceil(num_cells ** (1 / depth))
            centroids = np.full(
                (num_children**level, num_children, sample.shape[1]), np.nan
            )
            centroids[nodes, rng.integers(num_children, size=len(sample))] = sample
            for _ in range(_PASSES):
                sums = np.zeros_like(centroids)
                np.add.at(
                    sums,
                    (nodes, _find_nearest_children(centroids, nodes, sample)),
                    sample,
                )
                with np.errstate(invalid="ignore"):
                    new_centroids = sums / np.linalg.norm(sums, axis=2, keepdims=True)
                centroids = np.where(np.isnan(new_centroids), centroids, new_centroids)
            nodes = nodes * num_children + _find_nearest_children(
                centroids, nodes, sample
            )
            centroids[
                np.bincount(nodes, minlength=num_children ** (level + 1)).reshape(
                    -1, num_children
                )
                == 0
            ] = np.nan
            tree.levels.append(centroids)
        return tree

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(vectors), np.int64)
        for centroids in self.levels:
            nodes = nodes * centroids.shape[1] + _find_nearest_children(
                centroids, nodes, vectors
            )
        return nodes

    def cells_near(self, vector: np.ndarray, radius: float) -> np.ndarray:
        """Return every cell that may contain a point within ``radius`` of ``vector``."""
        nodes = np.zeros(1, np.int64)
        for centroids in self.levels:
            children = centroids[nodes]
            scores = children @ vector
            best_index = np.arange(len(nodes)), np.nanargmax(scores, axis=1)
            centroid_distances = np.linalg.norm(
                children - children[best_index][:, None], axis=2
            )
            parent, child = np.nonzero(
                scores[best_index][:, None] - scores
                <= radius * centroid_distances + _EPSILON
            )
            nodes = nodes[parent] * centroids.shape[1] + child
        return nodes


def _find_nearest_children(
    centroids: np.ndarray, nodes: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the index of the nearest child of each vector's current node."""
    nearest = np.empty(len(vectors), np.int64)
    for block in (
        slice(start, start + _BLOCK_ROWS)
        for start in range(0, len(vectors), _BLOCK_ROWS)
    ):
        nearest[block] = np.nanargmax(
            (centroids[nodes[block]] @ vectors[block, :, None])[:, :, 0], axis=1
        )
    return nearest
