"""A ball tree over one block of integer points, for exact nearest-neighbour search against a codebook.

Based on Moore, "The Anchors Hierarchy: Using the Triangle Inequality to Survive High Dimensional Data", 2000.
The tree is built middle-out: the n points are partitioned among roughly sqrt(n) anchors, the anchors are
merged bottom-up into a single node, and each anchor is then split recursively in the same way.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 48
# Prune a candidate only if it exceeds the bound by more than floating-point rounding error.
_TOLERANCE_FACTOR = 1 + 1e-9


class Codebook:
    """Integer codebook entries, one per row, with pairwise distances and distinct indices precomputed for search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.places = entries.astype(float)
        self.gaps = np.stack(
            [_distances(self.places, vector) for vector in self.places]
        )
        # Ties go to the lower index, so only the first occurrence of a duplicate entry can be selected.
        self.distinct = np.sort(np.unique(entries, axis=0, return_index=True)[1])


@dataclass(frozen=True)
class BallTree:
    """An array-backed ball tree rooted at node 0.

    Node `b` covers `counts[b]` rows of `points` starting at `starts[b]`, all within `radii[b]` of their
    centroid, and caches their sum in `sums[b]`. Its children are `children[b]` and `children[b] + 1`;
    `children[b]` is 0 for a leaf. `order` maps each point to its index in the input.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def over(cls, points: np.ndarray, leaf_points: int = LEAF_SIZE) -> "BallTree":
        vectors = points.astype(float)
        order = np.arange(len(points), dtype=np.int32)
        nodes = []
        queue = [(_BallNode(order.copy()), 0)]
        for (members, children), start in queue:
            subset = vectors[members]
            sums = points[members].sum(axis=0)
            if not children and len(members) > leaf_points:
                anchors = _build_anchors(
                    subset,
                    max(
                        2, min(math.isqrt(len(subset)), 2 * len(subset) // leaf_points)
                    ),
                )
                children = _merge_nodes(
                    [_BallNode(members[anchor]) for anchor in anchors], vectors
                ).halves
            radius = _distances(subset, sums / len(members)).max()
            nodes.append(
                (start, len(members), sums, radius, len(queue) if children else 0)
            )
            if children:
                queue += [
                    (children[0], start),
                    (children[1], start + len(children[0].members)),
                ]
            else:
                order[start : start + len(members)] = members
        min_dtype = np.min_scalar_type(-np.abs(points).max() - 1)
        return cls(points[order].astype(min_dtype), order, *map(np.array, zip(*nodes)))

    @classmethod
    def from_bytes(cls, content: bytes) -> "BallTree":
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def owners(self, codebook: Codebook) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (node, nearest entry indices) covering all points, with one index per node or one per point.

        Each node inherits its parent's candidates. A candidate is pruned if the bisector between it and the
        candidate nearest the centroid does not intersect the node's ball. Individual points are compared
        only in leaves that still have multiple candidates.
        """
        centroids = self.sums / self.counts[:, None]
        points, entries = _cast_for_exact_products(self.points, codebook.entries)
        sq_norms = np.einsum("ij,ij->i", entries, entries)
        stack = [(0, codebook.distinct)]
        while stack:
            node, candidates = stack.pop()
            deltas = codebook.places.take(candidates, axis=0) - centroids[node]
            sq_distances = np.einsum("ij,ij->i", deltas, deltas)
            nearest = sq_distances.argmin()
            bound = sq_distances[nearest] + 2 * self.radii[node] * codebook.gaps[
                candidates[nearest]
            ].take(candidates)
            candidates = candidates[sq_distances <= bound * _TOLERANCE_FACTOR]
            if len(candidates) == 1:
                yield node, candidates
            elif child := self.children[node]:
                stack += [(child, candidates), (child + 1, candidates)]
            else:
                dot_products = (
                    points[self._span(node)] @ entries.take(candidates, axis=0).T
                )
                yield node, candidates[
                    (sq_norms.take(candidates) - 2 * dot_products).argmin(axis=1)
                ]

    def tally(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and count of each entry's points, using cached totals for nodes assigned to one entry."""
        entry_indices, sums, counts = [], [], []
        for node, assignments in self.owners(codebook):
            has_single_entry = len(assignments) == 1
            entry_indices.append(assignments)
            sums.append(
                self.sums[node : node + 1]
                if has_single_entry
                else self.points[self._span(node)]
            )
            counts.append(
                self.counts[node : node + 1]
                if has_single_entry
                else np.ones_like(assignments)
            )
        totals = np.zeros_like(codebook.entries), np.zeros(
            len(codebook.entries), np.int64
        )
        for total, partials in zip(totals, (sums, counts)):
            np.add.at(
                total,
                np.concatenate(entry_indices),
                np.concatenate(partials, dtype=np.int64),
            )
        return totals

    def assign(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry index and squared distance to that entry, in input order."""
        nearest = np.empty(len(self.points), np.int64)
        for node, assignments in self.owners(codebook):
            nearest[self._span(node)] = assignments
        sq_distances = ((self.points - codebook.entries[nearest]) ** 2).sum(axis=1)
        inverse_order = np.argsort(self.order)
        return nearest[inverse_order], sq_distances[inverse_order]

    def _span(self, node: int) -> slice:
        return slice(self.starts[node], self.starts[node] + self.counts[node])


class _BallNode(NamedTuple):
    members: np.ndarray
    halves: tuple = ()


def _build_anchors(vectors: np.ndarray, max_anchors: int) -> list[np.ndarray]:
    """Choose pivots by farthest-first traversal and return the point indices grouped by nearest pivot."""
    pivots = [0]
    assignments = np.zeros(len(vectors), np.intp)
    distances = _distances(vectors, vectors[0])
    while len(pivots) < max_anchors and distances[pivot := distances.argmax()] > 0:
        # By the triangle inequality, a point within half the distance from its pivot to the new one keeps its pivot.
        candidates = np.flatnonzero(
            2 * distances > _distances(vectors[pivots], vectors[pivot])[assignments]
        )
        new_distances = _distances(vectors[candidates], vectors[pivot])
        is_nearer = new_distances < distances[candidates]
        assignments[candidates[is_nearer]], distances[candidates[is_nearer]] = (
            len(pivots),
            new_distances[is_nearer],
        )
        pivots.append(pivot)
    return np.split(
        np.argsort(assignments, kind="stable"), np.cumsum(np.bincount(assignments))[:-1]
    )


def _merge_nodes(nodes: list[_BallNode], vectors: np.ndarray) -> _BallNode:
    """Repeatedly merge the pair of nodes with the smallest enclosing ball and return the root."""
    centroids = np.stack([vectors[node.members].mean(axis=0) for node in nodes])
    radii = np.array(
        [
            _distances(vectors[node.members], centroid).max()
            for node, centroid in zip(nodes, centroids)
        ]
    )

    def compute_merge_costs(i: int) -> np.ndarray:
        merged_radii = np.maximum(
            (_distances(centroids, centroids[i]) + radii + radii[i]) / 2,
            np.maximum(radii, radii[i]),
        )
        merged_radii[i] = np.inf
        return merged_radii

    costs = np.stack([compute_merge_costs(i) for i in range(len(nodes))])
    dst = 0
    for _ in nodes[1:]:
        dst, src = divmod(costs.argmin(), len(nodes))
        children = nodes[dst], nodes[src]
        nodes[dst] = _BallNode(
            np.concatenate([child.members for child in children]), children
        )
        centroids[dst] += (
            (centroids[src] - centroids[dst])
            * len(children[1].members)
            / len(nodes[dst].members)
        )
        radii[dst], radii[src] = costs[dst, src], np.inf
        costs[src] = costs[:, src] = np.inf
        costs[dst] = costs[:, dst] = compute_merge_costs(dst)
    return nodes[dst]


def _distances(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    deltas = vectors - centre
    return np.sqrt(np.einsum("ij,ij->i", deltas, deltas))


def _cast_for_exact_products(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to float64 for fast multiplication, or to int64 if the products could lose precision."""
    max_abs = max(int(np.abs(points).max()), int(np.abs(entries).max()))
    dtype = float if 3 * points.shape[1] * max_abs**2 < 2**53 else np.int64
    return points.astype(dtype), entries.astype(dtype)
