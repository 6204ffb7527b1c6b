"""Cover trees for exact inner-product search within score ranges, over one shard of integer vectors.

Vectors are augmented with an extra dimension that equalizes their norms without changing their scores, so a score
depends only on an angle. Each node covers the points within an angular radius of its centre. Its children's centres
are separated by more than the next smaller power of ``EXPANSION_BASE``, and each covers its own points within that
angle. The angle between a node and a query, plus or minus the node's radius, therefore bounds every score in its
subtree.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rosterlens.llm.arrays import run_offsets

# In high dimensions most angles are similar, so halving the radius at each level would produce only singletons.
EXPANSION_BASE = 1.15

NO_SCORE = np.iinfo(np.int64).min

_CANDIDATE_CENTRES = 64
_MIN_RADIUS = 1e-4

# Tolerance added to every radius, well above the floating-point error of an angle.
_MARGIN = 1e-6


class CoverTree(NamedTuple):
    """Array-backed cover tree with node 0 as its root.

    Node ``n`` holds the points in ``starts[n]:ends[n]``, the first of which is its centre. Its children are the nodes
    in ``children[n]:children[n + 1]``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float
    starts: np.ndarray
    ends: np.ndarray
    radii: np.ndarray
    children: np.ndarray


class QueryBatch(NamedTuple):
    """Queries that each match other ids scoring in ``[lows, highs]``, with the same or a different label."""

    ids: np.ndarray
    labels: np.ndarray
    same_label: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    vectors: np.ndarray


def build_tree(
    ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_size: int = 128
) -> CoverTree:
    """Build a tree over one or more vectors. Duplicates, and children too small to be worth pruning, share leaves."""
    sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    max_sq_norm = max(sq_norms.max(), 1.0)
    points = np.column_stack([vectors, np.sqrt(max_sq_norm - sq_norms)]) / math.sqrt(
        max_sq_norm
    )

    order = np.arange(len(ids))
    nodes = [(0, len(ids))]
    radii = []
    children = []
    for start, end in nodes:
        members = points[order[start:end]]
        radii.append(math.acos(np.clip((members @ members[0]).min(), -1, 1)))
        children.append(len(nodes))
        if len(members) > leaf_size:
            groups = _group_into_children(
                _assign_cover_centres(members, radii[-1]), leaf_size
            )
            group_order = np.argsort(groups, kind="stable")
            order[start:end] = order[start:end][group_order]
            nodes += pairwise(start + run_offsets(groups[group_order]))
    node_arrays = (
        *np.array(nodes).T,
        np.array(radii) + _MARGIN,
        np.array([*children, len(nodes)]),
    )
    return CoverTree(
        ids[order], labels[order], vectors[order], math.sqrt(max_sq_norm), *node_arrays
    )


def _assign_cover_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point a covering centre at the highest level below ``radius``. The first point is its own centre."""
    assignments = remaining = np.arange(len(points))
    if radius < _MIN_RADIUS:
        return assignments
    assignments = remaining.copy()
    min_cosine = math.cos(
        EXPANSION_BASE ** math.floor(math.log(0.999 * radius, EXPANSION_BASE))
    )
    while len(remaining):
        candidates = remaining[:_CANDIDATE_CENTRES]
        centres = candidates[
            ~np.tril(points[candidates] @ points[candidates].T >= min_cosine, -1).any(
                axis=1
            )
        ]
        cosines = points[remaining] @ points[centres].T
        covered = cosines.max(axis=1) >= min_cosine
        assignments[remaining[covered]] = centres[cosines[covered].argmax(axis=1)]
        remaining = remaining[~covered]
    return assignments


def _group_into_children(assignments: np.ndarray, leaf_size: int) -> np.ndarray:
    """Map each point to a child: its centre if that covers at least ``leaf_size / 4`` points, else a shared leaf."""
    groups = assignments.copy()
    outliers = np.flatnonzero(
        4 * np.bincount(assignments)[assignments] < max(leaf_size, 4)
    )
    groups[outliers[np.argsort(assignments[outliers], kind="stable")]] = (
        len(groups) + np.arange(len(outliers)) // leaf_size
    )
    return groups


class TopKSearch:
    """Track the top ``k`` ``scores`` and their ``ids`` for each query across the trees visited so far.

    Results are sorted by descending score, then ascending id. Empty slots hold ``NO_SCORE``.
    """

    def __init__(self, queries: QueryBatch, k: int):
        self.queries, self.n_verified = queries, 0
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def visit(self, tree: CoverTree) -> None:
        """Search the tree best-first, pruning at each node the queries whose results it cannot improve."""
        vectors = _pad_or_truncate(self.queries.vectors, tree.vectors.shape[1])
        max_scores = np.linalg.norm(vectors, axis=1) * tree.norm
        # Matrix multiplication is much faster in float64 than int64, and exact while all sums stay below 2 ** 53.
        vectors = vectors.astype(np.float64 if max_scores.max() < 2**52 else np.int64)

        labels = np.unique(tree.labels)
        label_in_tree = np.isin(self.queries.labels, labels)
        query_idx = np.flatnonzero(
            np.where(
                self.queries.same_label,
                label_in_tree,
                ~label_in_tree | (len(labels) > 1),
            )
        )
        heap = [(0.0, 0, query_idx, np.full(len(query_idx), np.inf))]
        while heap:
            _, node, query_idx, upper_bounds = heappop(heap)
            if not len(query_idx := query_idx[upper_bounds >= self._floors(query_idx)]):
                continue
            if not len(
                children := np.arange(tree.children[node], tree.children[node + 1])
            ):
                self._verify(
                    tree,
                    slice(tree.starts[node], tree.ends[node]),
                    query_idx,
                    vectors[query_idx],
                )
                continue
            lower_bounds, upper_bounds = _score_bounds(
                tree, children, vectors[query_idx], max_scores[query_idx]
            )
            highs = self.queries.highs[query_idx]
            for child, upper, overlaps in zip(
                children,
                upper_bounds,
                (upper_bounds >= self._floors(query_idx)) & (lower_bounds <= highs),
            ):
                if overlaps.any():
                    heappush(
                        heap,
                        (
                            -np.minimum(upper, highs)[overlaps].max(),
                            child,
                            query_idx[overlaps],
                            upper[overlaps],
                        ),
                    )

    def _floors(self, query_idx: np.ndarray) -> np.ndarray:
        return np.maximum(self.queries.lows[query_idx], self.scores[query_idx, -1])

    def _verify(
        self, tree: CoverTree, leaf: slice, query_idx: np.ndarray, vectors: np.ndarray
    ) -> None:
        scores = (vectors @ tree.vectors[leaf].T.astype(vectors.dtype)).astype(np.int64)
        self.n_verified += scores.size
        in_range = (scores >= self._floors(query_idx)[:, None]) & (
            scores <= self.queries.highs[query_idx, None]
        )
        rows, columns = np.nonzero(in_range)
        query_idx = query_idx[rows]
        ids = tree.ids[leaf][columns]
        labels = tree.labels[leaf][columns]
        is_match = (
            labels == self.queries.labels[query_idx]
        ) == self.queries.same_label[query_idx]
        is_match &= ids != self.queries.ids[query_idx]
        self._offer(query_idx[is_match], scores[rows, columns][is_match], ids[is_match])

    def _offer(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        updated = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, updated.repeat(k)])
        scores = np.append(scores, self.scores[updated])
        ids = np.append(ids, self.ids[updated])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], updated)[:, None] + np.arange(k)
        ]
        self.scores[updated], self.ids[updated] = scores[top_k], ids[top_k]


def _score_bounds(
    tree: CoverTree, nodes: np.ndarray, vectors: np.ndarray, max_scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return lower and upper score bounds per node and query, given each query's maximum possible score."""
    cosines = (
        tree.vectors[tree.starts[nodes]].astype(np.float64)
        @ vectors.T
        / np.maximum(max_scores, 1)
    )
    angles = np.arccos(cosines.clip(-1, 1))
    radii = tree.radii[nodes, None]
    min_cosines = np.cos(np.minimum(angles + radii, np.pi))
    max_cosines = np.cos(np.maximum(angles - radii, 0))
    return max_scores * (min_cosines - _MARGIN), max_scores * (max_cosines + _MARGIN)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    return np.pad(vectors[:, :dim], [(0, 0), (0, max(dim - vectors.shape[1], 0))])
