"""A cover tree over one task's block of integer points, for nearest-entry assignment by subtree.

Each node is a ball centred on one of its points, and its children cover it with smaller balls
whose centres are well separated. A candidate entry is pruned if it is more than two radii further
from the centre than the nearest entry, since it cannot be nearest to any point in the ball. A node
with one candidate left is assigned as a whole, and prefix sums give its total without visiting its
points (Lang and Schubert, "Accelerating k-Means Clustering with Cover Trees", 2023).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from notesift.llm.words import lengths_to_offsets, concat_ranges

_SHRINK = 1.5
_LEAF_POINTS = 8
_MAX_CHILDREN = 32
# Tolerance so that square root rounding may keep an extra candidate but never prunes a valid one.
_SLACK = 1 + 1e-9


class AssignedRanges(NamedTuple):
    """Ranges of a tree's points, each with the entry that is nearest to all of its points."""

    starts: np.ndarray
    sizes: np.ndarray
    entries: np.ndarray


class CoverTree(NamedTuple):
    """An array-backed cover tree.

    Node `n` holds `sizes[n]` of the `points` starting at `starts[n]`; the first is its centre.
    Node 0 is the root, and the children of `n` are the nodes `children[n]:children[n + 1]`.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    def assign(self, entries: np.ndarray) -> AssignedRanges:
        """Assign each point to its nearest entry, in point order. Ties go to the lowest index."""
        starts, sizes, nearest = map(np.concatenate, zip(*self._settled(entries)))
        order = np.argsort(starts)
        return AssignedRanges(starts[order], sizes[order], nearest[order])

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and sum of the points assigned to each entry."""
        runs = self.assign(entries)
        cum_sums = np.cumsum(
            np.pad(self.points, ((1, 0), (0, 0))), axis=0, dtype=np.int64
        )
        counts = np.zeros(len(entries), np.int64)
        sums = np.zeros(entries.shape, np.int64)
        np.add.at(counts, runs.entries, runs.sizes)
        np.add.at(
            sums,
            runs.entries,
            cum_sums[runs.starts + runs.sizes] - cum_sums[runs.starts],
        )
        return counts, sums

    def _settled(self, entries: np.ndarray) -> Iterator[AssignedRanges]:
        """Yield assignments breadth-first. Nodes inherit their parent's remaining candidates."""
        nodes = np.zeros(1, np.int64)
        cands = _Rivals(np.array([len(entries)]), np.arange(len(entries)))
        while nodes.size:
            starts = self.starts[nodes]
            sizes = self.sizes[nodes]
            radii = self.radii[nodes]
            cands = cands.within_reach(self.points[starts], radii, entries)
            resolved = (cands.counts == 1) | (radii == 0)
            yield AssignedRanges(
                starts[resolved], sizes[resolved], cands.firsts()[resolved]
            )

            fan_out = np.where(
                resolved, 0, self.children[nodes + 1] - self.children[nodes]
            )
            scan_sizes = np.where(resolved | (fan_out > 0), 0, sizes)
            idx = concat_ranges(starts, scan_sizes)
            exact = cands.repeated(scan_sizes).within_reach(
                self.points[idx], 0 * idx, entries
            )
            yield AssignedRanges(idx, np.ones_like(idx), exact.firsts())
            nodes = concat_ranges(self.children[nodes], fan_out)
            cands = cands.repeated(fan_out)


class _Rivals(NamedTuple):
    """Candidate nearest entries as a ragged array: ball `i` has `counts[i]` ascending indexes."""

    counts: np.ndarray
    indexes: np.ndarray

    def firsts(self) -> np.ndarray:
        return self.indexes[lengths_to_offsets(self.counts)[:-1]]

    def repeated(self, repeats: np.ndarray) -> "_Rivals":
        counts = np.repeat(self.counts, repeats)
        starts = np.repeat(lengths_to_offsets(self.counts)[:-1], repeats)
        return _Rivals(counts, self.indexes[concat_ranges(starts, counts)])

    def within_reach(
        self, centres: np.ndarray, radii: np.ndarray, entries: np.ndarray
    ) -> "_Rivals":
        """Prune by the triangle inequality. Zero-radius balls use exact integer comparison."""
        balls = np.repeat(np.arange(len(self.counts)), self.counts)
        sq_dists = squared_distances(centres[balls], entries[self.indexes])
        min_sq = np.minimum.reduceat(sq_dists, lengths_to_offsets(self.counts)[:-1])
        bound = (np.sqrt(min_sq) + 2 * radii) ** 2 * _SLACK
        keep = np.where(
            radii[balls] > 0, sq_dists <= bound[balls], sq_dists == min_sq[balls]
        )
        return _Rivals(
            np.bincount(balls[keep], minlength=len(self.counts)), self.indexes[keep]
        )


def build_tree(points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """Build a tree from non-empty `points`. Also return each tree point's index in the input."""
    order, levels = np.arange(len(points)), []
    starts = np.array([0])
    sizes = np.array([len(points)])
    while starts.size:
        idx = concat_ranges(starts, sizes)
        nodes = np.repeat(np.arange(len(starts)), sizes)
        sq_dists = squared_distances(points[order[idx]], points[order[starts]][nodes])
        sq_radii = np.maximum.reduceat(sq_dists, lengths_to_offsets(sizes)[:-1])
        should_split = ((sizes > _LEAF_POINTS) & (sq_radii > 0))[nodes]
        idx = idx[should_split]
        nodes = nodes[should_split]
        child, sq_dists = _assign_children(
            points[order[idx]], nodes, sq_dists[should_split], sq_radii / _SHRINK**2
        )

        child_order = np.lexsort((sq_dists, child))
        order[idx] = order[idx[child_order]]
        child_starts = np.flatnonzero(np.diff(child[child_order], prepend=-1))
        fan_out = np.bincount(nodes[child_starts], minlength=len(starts))
        levels.append((starts, sizes, np.sqrt(sq_radii), fan_out))
        starts = idx[child_starts]
        sizes = np.diff(child_starts, append=len(idx))
    starts, sizes, radii, fan_out = map(np.concatenate, zip(*levels))
    return (
        CoverTree(points[order], starts, sizes, radii, 1 + lengths_to_offsets(fan_out)),
        order,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise squared Euclidean distances."""
    differences = np.subtract(left, right, dtype=np.int64)
    return np.einsum("ij,ij->i", differences, differences)


def _assign_children(
    points: np.ndarray, nodes: np.ndarray, sq_dists: np.ndarray, sq_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's child node and its squared distance to that child's centre.

    A node's first child shares the node's centre; `sq_dists` holds the squared distances to it.
    The first point beyond the node's limit from all existing children becomes the next centre.
    High-dimensional data could produce very many children, so their number is capped and any
    remaining points join the nearest child.
    """
    child = nodes * _MAX_CHILDREN
    uncovered = np.arange(len(nodes))
    for i in range(1, _MAX_CHILDREN):
        uncovered = uncovered[sq_dists[uncovered] > sq_limits[nodes[uncovered]]]
        if not uncovered.size:
            break
        is_centre = np.diff(nodes[uncovered], prepend=-1) != 0
        centres = uncovered[is_centre][np.cumsum(is_centre) - 1]
        new_sq_dists = squared_distances(points[uncovered], points[centres])
        is_nearer = new_sq_dists < sq_dists[uncovered]
        moved = uncovered[is_nearer]
        child[moved], sq_dists[moved] = (
            nodes[moved] * _MAX_CHILDREN + i,
            new_sq_dists[is_nearer],
        )
    return child, sq_dists
