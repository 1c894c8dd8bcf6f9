"""Cover trees over blocks of unit vectors, and dual-tree traversal for similarity search.

See Beygelzimer, Kakade and Langford, "Cover Trees for Nearest Neighbor" (2006), and Curtin et
al., "Tree-Independent Dual-Tree Algorithms" (2013). For unit vectors, cosine similarity is a
function of Euclidean distance, so the triangle inequality bounds it for entire nodes.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Margin for floating-point error. Bounds prune or accept a pair only beyond this tolerance.
DISTANCE_TOLERANCE = 1e-6


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in double precision, avoiding overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def farthest_first_traversal(
    cosines: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select ``count`` points, each farthest from those before it; return indices and distances.

    For any radius, the points selected at a greater distance cover all others within that radius.
    """
    max_cosines = np.full(len(cosines), -np.inf)
    order = np.empty(count, np.int64)
    insertion_cosines = np.empty(count)
    for step in range(count):
        order[step] = point = max_cosines.argmin()
        insertion_cosines[step] = max_cosines[point]
        np.maximum(max_cosines, cosines[point], out=max_cosines)
        max_cosines[point] = np.inf
    return order, chord_distance(insertion_cosines)


def find_dense_centre(points: np.ndarray, radius: float) -> np.ndarray | None:
    """Return a unit vector with over 25% of the points within ``radius``, or None if not found."""
    neighbours = chord_distance(points @ points.T) <= 2 * radius
    vector_sum = points[neighbours[neighbours.sum(axis=1).argmax()]].sum(axis=0)
    if not vector_sum.any():
        return None
    centroid = l2_normalize(vector_sum[None])[0]
    return (
        centroid
        if (chord_distance(points @ centroid) <= radius - DISTANCE_TOLERANCE).mean()
        > 1 / 4
        else None
    )


class TreeLevel(NamedTuple):
    """One level of a cover tree. Node ``i`` is centred on point ``i``, so levels are nested.

    ``owner`` maps each point to its node; ``radius`` is each node's maximum centre-to-point distance.
    """

    owner: np.ndarray
    radius: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """A cover tree with unit vectors in farthest-first ``order`` and levels from root to leaves."""

    points: np.ndarray
    order: np.ndarray
    levels: tuple[TreeLevel, ...]

    @classmethod
    def build(cls, points: np.ndarray, finest_radius: float) -> "CoverTree":
        """Build levels at radius 2, 1, 1/2, ... down to ``finest_radius``, then one leaf per point."""
        cosines = points @ points.T
        order, insertion_distances = farthest_first_traversal(cosines, len(points))
        num_halvings = math.ceil(math.log2(2 / max(finest_radius, DISTANCE_TOLERANCE)))
        node_counts = [
            1,
            *(
                int((insertion_distances > 0.5**step).sum())
                for step in range(num_halvings)
            ),
        ]

        indices = np.arange(len(points), dtype=np.int32)
        levels = [TreeLevel(indices, np.zeros(len(points)))]
        for num_nodes in reversed(node_counts):
            centres_to_merge = order[num_nodes : len(levels[-1].radius)]
            if not len(centres_to_merge):
                levels.append(levels[-1])
                continue
            nearest = cosines[np.ix_(centres_to_merge, order[:num_nodes])].argmax(
                axis=1
            )
            owner = np.concatenate([indices[:num_nodes], nearest], dtype=np.int32)[
                levels[-1].owner
            ]
            radius = np.zeros(num_nodes)
            np.maximum.at(radius, owner, chord_distance(cosines[order, order[owner]]))
            levels.append(TreeLevel(owner, radius))
        return cls(points[order], order, tuple(reversed(levels)))


class _Pairs(NamedTuple):
    """Node pairs as a mask, ``chosen``, over sorted left (``rows``) and right (``columns``) node IDs."""

    rows: np.ndarray
    columns: np.ndarray
    chosen: np.ndarray

    def where(self, condition: np.ndarray) -> "_Pairs":
        """Filter the pairs by ``condition`` and drop any nodes left unpaired."""
        mask = self.chosen & condition
        row_mask = mask.any(axis=1)
        column_mask = mask.any(axis=0)
        return _Pairs(
            self.rows[row_mask],
            self.columns[column_mask],
            mask[row_mask].compress(column_mask, 1),
        )

    def without(self, subset: "_Pairs") -> "_Pairs":
        """Return the pairs that remain after removing ``subset``."""
        mask = self.chosen.copy()
        indices = np.ix_(
            self.rows.searchsorted(subset.rows),
            self.columns.searchsorted(subset.columns),
        )
        mask[indices] &= ~subset.chosen
        return self._replace(chosen=mask)

    def below(self, left_owner: np.ndarray, right_owner: np.ndarray) -> "_Pairs":
        """Expand each node pair into all pairs of its descendants, using the given owner mappings."""
        rows = np.flatnonzero(np.isin(left_owner, self.rows))
        columns = np.flatnonzero(np.isin(right_owner, self.columns))
        mask = self.chosen.take(self.columns.searchsorted(right_owner[columns]), axis=1)
        return _Pairs(rows, columns, mask[self.rows.searchsorted(left_owner[rows])])

    def mark(self, matrix: np.ndarray) -> None:
        matrix[np.ix_(self.rows, self.columns)] |= self.chosen


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the point pairs with cosine similarity of at least ``min_cosine``.

    The trees must have equal depth and are traversed together. A node pair is pruned if its lower
    distance bound exceeds the threshold, and accepted in full if its upper bound is within it.
    """

    def filter_by_distance(
        pairs: _Pairs, left_radii: np.ndarray, right_radii: np.ndarray
    ) -> _Pairs:
        """Keep the pairs whose centre distance is at most the sum of the given radii."""
        a = left_radii[pairs.rows]
        b = right_radii[pairs.columns]
        # Expand 2 - 2 cos <= (a + b) ** 2 so that a single matrix multiplication evaluates it.
        left_matrix = np.column_stack(
            [left.points[pairs.rows], a, a**2 / 2, np.ones_like(a)]
        )
        right_matrix = np.column_stack(
            [right.points[pairs.columns], b, np.ones_like(b), b**2 / 2]
        )
        return pairs.where(left_matrix @ right_matrix.T >= 1)

    max_distance = chord_distance(min_cosine)
    root = np.zeros(1, np.int64)
    is_similar = np.zeros((len(left.points), len(right.points)), bool)
    frontier = [_Pairs(root, root, np.ones((1, 1), bool))]
    for (left_level, right_level), child_levels in pairwise(
        zip(left.levels, right.levels, strict=True)
    ):
        parents = (
            left_level.owner[: len(child_levels[0].radius)],
            right_level.owner[: len(child_levels[1].radius)],
        )
        slack, undecided = max_distance - DISTANCE_TOLERANCE - left_level.radius, []
        for pairs in frontier:
            candidates = filter_by_distance(
                pairs,
                max_distance + DISTANCE_TOLERANCE + left_level.radius,
                right_level.radius,
            )
            small_radius_pairs = candidates.where(
                slack[candidates.rows, None] > right_level.radius[candidates.columns]
            )
            accepted = filter_by_distance(
                small_radius_pairs, slack, -right_level.radius
            )
            accepted.below(left_level.owner, right_level.owner).mark(is_similar)
            # A few wide nodes pair with almost all others. Splitting them out gives two thin matrices.
            candidates, is_wide = (
                candidates.without(accepted),
                left_level.radius[candidates.rows, None] > DISTANCE_TOLERANCE,
            )
            undecided += [candidates.where(is_wide), candidates.where(~is_wide)]
        frontier = [pairs.below(*parents) for pairs in undecided if len(pairs.rows)]
    for pairs in frontier:
        cosines = left.points[pairs.rows] @ right.points[pairs.columns].T
        pairs.where(cosines >= min_cosine).mark(is_similar)
    return is_similar
