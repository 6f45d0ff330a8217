"""Vantage-point trees (Yianilos, 1993) that find all 64-bit fingerprints within a Hamming distance of each other.

Each node partitions fingerprints by their distance to a vantage point. By the triangle inequality, this distance
differs by at most ``radius`` for two fingerprints within ``radius`` of each other. The inner child therefore extends
``radius`` past the boundary, so every close pair shares a child and the two children never need to be compared.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

ALL_BITS = 2**64 - 1
HALF_MASKS = (2**32 - 1, ALL_BITS - (2**32 - 1))

_CANDIDATES = 8
_LEAF_POINTS = 256
_TILE_CELLS = 2**20


class Metric(NamedTuple):
    """Hamming distance over the bits in ``mask``, with the search ``radius`` for matching pairs."""

    mask: int
    radius: int


class Split(NamedTuple):
    metric: Metric
    vantage: int
    boundary: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return membership masks for the inner and outer children. Points near the boundary belong to both."""
        distances = np.bitwise_count(
            (points ^ np.uint64(self.vantage)) & np.uint64(self.metric.mask)
        )
        return (
            distances < self.boundary + self.metric.radius,
            distances >= self.boundary,
        )


class Node(NamedTuple):
    split: Split
    inner: "Node | Leaf"
    outer: "Node | Leaf"


class Leaf(NamedTuple):
    """A shard. If it is too large for one task and no vantage point can split it, it is searched in ``parts``."""

    number: int
    parts: int


def find_best_split(
    points: np.ndarray, metrics: Sequence[Metric], rng: np.random.Generator
) -> Split | None:
    """Return the split that minimises pairwise comparisons, using the first metric that prunes at least 10% of them."""
    for metric in metrics:
        vantage_points = rng.choice(points, _CANDIDATES)
        distances = np.bitwise_count(
            (vantage_points[:, None] ^ points) & np.uint64(metric.mask)
        )
        cum_counts = np.stack(
            [np.bincount(row, minlength=65 + metric.radius) for row in distances]
        ).cumsum(axis=1)
        cdf = cum_counts / len(points)
        pair_fractions = cdf[:, metric.radius :] ** 2 + (1 - cdf[:, :65]) ** 2
        best_candidate, cutoff = np.unravel_index(
            pair_fractions.argmin(), pair_fractions.shape
        )
        if pair_fractions.min() <= 0.9:
            return Split(metric, int(vantage_points[best_candidate]), int(cutoff) + 1)
    return None


def fit_tree(
    sample: np.ndarray, metrics: Sequence[Metric], leaf_size: int, points_per_task: int
) -> Node | Leaf:
    """Split a sample down to ``leaf_size``. The tree is correct for any input, and balanced for similar data."""
    rng, leaf_ids = np.random.default_rng(0), count()

    def build_subtree(points: np.ndarray) -> Node | Leaf:
        split = (
            find_best_split(points, metrics, rng) if len(points) > leaf_size else None
        )
        if split is None:
            return Leaf(next(leaf_ids), max(1, -(-len(points) // points_per_task)))
        return Node(
            split, *(build_subtree(points[mask]) for mask in split.sides(points))
        )

    return build_subtree(sample)


def route(tree: Node | Leaf, points: np.ndarray) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each non-empty leaf with the points routed to it."""
    if not len(points):
        return
    if isinstance(tree, Leaf):
        yield tree, points
    else:
        for child, mask in zip((tree.inner, tree.outer), tree.split.sides(points)):
            yield from route(child, points[mask])


def find_connected_components(
    points: np.ndarray, metrics: Sequence[Metric], max_distance: int
) -> np.ndarray:
    """Return the lowest index in each point's component, where edges link points at most ``max_distance`` bits apart.

    Only edges within the radius of the metrics are guaranteed to be found. Components are merged incrementally, so
    the full set of pairs in a dense cluster is never materialised.
    """
    rng = np.random.default_rng(0)
    roots = np.arange(len(points))
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        values = points[indices]
        split = (
            find_best_split(values, metrics, rng)
            if len(indices) > _LEAF_POINTS
            else None
        )
        if split:
            stack += [indices[mask] for mask in split.sides(values)]
            continue
        tile_rows = max(1, _TILE_CELLS // max(len(indices), 1))
        for start in range(0, len(indices), tile_rows):
            is_match = (
                np.bitwise_count(
                    values[start : start + tile_rows, None] ^ values[start:]
                )
                <= max_distance
            )
            left, right = np.nonzero(is_match)
            _union_sets(roots, indices[start + left], indices[start + right])
    return roots


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, compressing paths so every point maps to the lowest index in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
