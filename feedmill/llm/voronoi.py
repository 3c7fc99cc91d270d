"""Exact Jaccard similarity join for a region that fits in one task, and Voronoi partitioning.

A region holds primary members and replicas, and must find every match with at least one primary.
Jaccard distance is a metric, so distances to a few pivots can be used to prune candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from feedmill.llm.shingles import OverlapCounter, Similarity

NUM_PIVOTS = 4

# Cap the cell radius: most texts are equidistant from all pivots and would fall in every window.
_CELL_RADIUS = 0.5
_MEMBERS_PER_PIVOT = 3


def voronoi_cells(
    distances: np.ndarray, is_primary: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the member indices and primary mask of each pivot's cell, then of the outlier cell.

    ``distances`` has a row per member and a column per pivot. A primary stays primary in the cell
    of its nearest pivot. By the triangle inequality, a member within ``radius`` of it is at most
    ``2 * radius`` farther from this pivot than from its own, so members in that window are
    replicated into the cell. Of two primaries in different cells, only one needs to be replicated.
    """
    min_distances = distances.min(axis=1)
    num_pivots = distances.shape[1]
    assigned_cells = np.where(
        min_distances <= _CELL_RADIUS, distances.argmin(axis=1), num_pivots
    )
    window_limits = np.minimum(min_distances + 2 * radius, _CELL_RADIUS + radius)
    in_outlier_window = min_distances > _CELL_RADIUS - radius
    for cell in range(num_pivots + 1):
        in_window = (
            distances[:, cell] <= window_limits
            if cell < num_pivots
            else in_outlier_window
        )
        members = np.flatnonzero(in_window & (~is_primary | (assigned_cells >= cell)))
        yield members, (is_primary & (assigned_cells == cell))[members]


class Region:
    """A group of non-empty shingle sets, indexed from 0, and the matches found between them.

    With ``spanning``, sets that are already connected are not compared. The resulting edges give
    the same connected components, and a dense cluster of near-duplicates needs few comparisons.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], similarity: Similarity, spanning: bool
    ):
        self._similarity = similarity
        self._spanning = spanning
        self._overlaps = OverlapCounter(sets)
        self._sizes = self._overlaps.sizes
        self._components = np.arange(len(sets))
        self._links: set[tuple[int, int]] = set()

    def join(self, is_primary: np.ndarray) -> np.ndarray:
        """Run the similarity join and return this region's edges as rows of two set indices."""
        set_ids = np.arange(len(self._sizes))
        is_candidate = self._similarity.links(
            self._overlaps.with_any_other, self._sizes
        )
        pending = [(set_ids[is_candidate], is_primary[is_candidate])]
        while pending:
            pending += self._divide(*pending.pop())
        if self._spanning:
            return np.column_stack([self._components, set_ids])[
                self._components != set_ids
            ]
        return np.array(sorted(self._links), np.int64).reshape(-1, 2)

    def measure(
        self, set_id: int, other_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the Jaccard distances from ``set_id`` to ``other_ids``, and a mask of matches."""
        intersection_sizes = self._overlaps.between(set_id, other_ids)
        union_sizes = self._sizes[set_id] + self._sizes[other_ids] - intersection_sizes
        return 1 - intersection_sizes / union_sizes, self._similarity.links(
            intersection_sizes, union_sizes
        )

    def _divide(
        self, members: np.ndarray, is_primary: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Pick primaries as pivots, record their matches, and return the cells still to join.

        If replication would add more pairs than partitioning saves, scan the members directly.
        """
        if not self._is_open(members, is_primary):
            return []
        primaries = np.flatnonzero(is_primary)
        max_pivots = min(NUM_PIVOTS, len(members) // _MEMBERS_PER_PIVOT + 1)
        pivots = primaries[:: -(-len(primaries) // max_pivots)]
        distances = np.column_stack(
            [self._compare(pivot, members) for pivot in members[pivots]]
        )
        members, is_primary, distances = (
            np.delete(values, pivots, axis=0)
            for values in (members, is_primary, distances)
        )
        if not self._is_open(members, is_primary):
            return []
        cells = list(voronoi_cells(distances, is_primary, self._similarity.radius))
        partitioned_cost = sum(
            len(indices) * primary_mask.sum() for indices, primary_mask in cells
        )
        if partitioned_cost <= len(members) * is_primary.sum():
            return [(members[indices], primary_mask) for indices, primary_mask in cells]
        self._scan(members, is_primary, distances)
        return []

    def _is_open(self, members: np.ndarray, is_primary: np.ndarray) -> bool:
        components = self._components[members]
        return is_primary.any() and (components != components[0]).any()

    def _scan(
        self, members: np.ndarray, is_primary: np.ndarray, distances: np.ndarray
    ) -> None:
        """Compare each primary with the members that remain after pruning by pivot distance."""
        by_pivot = np.ascontiguousarray(distances.T)
        is_pending = np.ones(len(members), bool)
        for primary in np.flatnonzero(is_primary):
            is_pending[primary] = False
            is_disconnected = (
                self._components[members] != self._components[members[primary]]
            )
            in_range = (
                np.abs(by_pivot - by_pivot[:, [primary]]).max(axis=0)
                <= self._similarity.radius
            )
            if (is_candidate := is_pending & is_disconnected & in_range).any():
                self._compare(members[primary], members[is_candidate])

    def _compare(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        distances, is_match = self.measure(set_id, other_ids)
        matches = other_ids[is_match & (other_ids != set_id)]
        if not self._spanning:
            self._links.update(
                (min(set_id, other), max(set_id, other)) for other in matches.tolist()
            )
        elif len(matches):
            is_merged = np.zeros(len(self._components), bool)
            is_merged[self._components[np.append(matches, set_id)]] = True
            self._components[is_merged[self._components]] = is_merged.argmax()
        return distances
