"""Locality-sensitive hashing with the E8 lattice (Jégou et al., 2008).

A unit vector is randomly projected onto blocks of eight coordinates, and each block is quantized to the nearest E8
point. E8's Voronoi cells are more spherical than cubes, so they separate fewer close pairs. Together, the lattice
points identify the vector's cell (its hash bucket).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

# The fraction of pairs at exactly the distance threshold that should collide under a tuned hash.
TARGET_RECALL = 0.999

# Approximate cost of shuffling a vector to a cell, relative to probing a cell that has no other vectors.
_SHUFFLE_COST = 10


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` independent hashes of ``blocks`` lattice points each.

    Each table also probes ``probes`` neighbouring cells. Two vectors at the distance threshold are projected about
    ``reach`` apart in each block, where lattice points are √2 apart. Increasing ``blocks`` or ``reach`` gives
    smaller cells; increasing ``tables`` or ``probes`` improves recall.
    """

    tables: int = 10
    blocks: int = 2
    probes: int = 4
    reach: float = 0.4
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, distance: float) -> np.ndarray:
        """Return 64-bit cell keys by vector, table and probe: the home cell at probe 0, then its nearest neighbours."""
        rng = np.random.default_rng(self.seed)
        # A key is a random linear function of the cell's coordinates, so a neighbour's key is a constant offset away.
        weights = rng.integers(-(1 << 63), 1 << 63, (self.tables, self.blocks, 8)) | 1
        salts = rng.integers(-(1 << 63), 1 << 63, self.tables)
        projection = rng.normal(
            0,
            self.reach / (distance * np.sqrt(8)),
            (unit_vectors.shape[1], weights.size),
        )
        projected = (
            unit_vectors @ projection + rng.uniform(0, 2, weights.size)
        ).reshape(-1, *weights.shape)

        points = nearest_lattice_points(projected)
        offsets = minimal_vectors()
        keys = ((2 * points).astype(np.int64) * weights).sum(axis=(2, 3)) + salts
        key_offsets = (weights @ (2 * offsets).astype(np.int64).T).reshape(
            1, self.tables, -1
        )
        probe_scores = ((points - projected).reshape(-1, 8) @ offsets.T).reshape(
            len(keys), self.tables, -1
        )
        nearest = np.argpartition(probe_scores, self.probes, axis=2)[
            :, :, : self.probes
        ]
        return np.concatenate(
            [
                keys[:, :, None],
                keys[:, :, None] + np.take_along_axis(key_offsets, nearest, 2),
            ],
            axis=2,
        )

    def tuned(
        self, n_vectors: int, distance_ratios: np.ndarray, tile_rows: int
    ) -> LatticeHash:
        """Return this hash, or one with more blocks and tables if that lowers the estimated cost for ``n_vectors``.

        ``distance_ratios`` are the distances of sampled pairs divided by the distance threshold, and are infinite for
        pairs that are never compared. Blocks are added until distant pairs rarely collide, so the number of blocks
        grows with log(n).
        """
        # No lattice can separate pairs just beyond the threshold, so they do not justify a finer hash.
        far_ratios = distance_ratios[distance_ratios > 2]
        # A cell has volume 1, so this approximates the probability that a pair collides in one block.
        collision_prob = (1 + math.pi / 4 * np.square(self.reach * far_ratios)) ** -4
        options, candidate = [], self
        while True:
            collisions = (
                n_vectors
                * np.sum(collision_prob**candidate.blocks)
                / max(len(distance_ratios), 1)
            )
            options.append(
                (
                    candidate.tables
                    * (
                        1
                        + _SHUFFLE_COST
                        * (collisions / tile_rows - math.expm1(-collisions))
                    ),
                    candidate,
                )
            )
            if _SHUFFLE_COST * collisions < 0.5 or candidate.tables > min(
                cost for cost, _ in options
            ):
                return min(options, key=lambda option: option[0])[1]
            candidate = replace(candidate, blocks=candidate.blocks + 1)
            candidate = replace(
                candidate,
                tables=math.ceil(
                    math.log1p(-TARGET_RECALL) / math.log1p(-candidate._table_recall())
                ),
            )

    def _table_recall(self, n_pairs: int = 8000) -> float:
        """Estimate by simulation the probability that a pair at the distance threshold collides in one table."""
        rng = np.random.default_rng(self.seed)
        collisions = 1
        for seed in range(n_pairs // 200):
            left, direction = rng.normal(size=(2, 200, 64))
            right = left + direction / np.linalg.norm(direction, axis=1, keepdims=True)
            a, b = (
                replace(self, tables=1, seed=seed).cells(vectors, 1)
                for vectors in (left, right)
            )
            collisions += (
                ((a == b[:, :, :1]) | (b == a[:, :, :1])).any(axis=(1, 2)).sum()
            )
        return collisions / (n_pairs + 2)


def nearest_lattice_points(values: np.ndarray) -> np.ndarray:
    """Find the nearest E8 points along the last axis (Conway and Sloane, 1982), as the union of D8 and D8 + 1/2."""
    int_points = _nearest_d8_points(values)
    half_points = _nearest_d8_points(values - 0.5) + 0.5
    int_dist, half_dist = (
        np.square(values - points).sum(axis=-1, keepdims=True)
        for points in (int_points, half_points)
    )
    return np.where(int_dist <= half_dist, int_points, half_points)


def minimal_vectors() -> np.ndarray:
    """Return the 240 offsets from a lattice point to the neighbours whose Voronoi cells share a face with its own."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[(np.square(points).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def _nearest_d8_points(values: np.ndarray) -> np.ndarray:
    """Round every coordinate, and if the sum is odd, round the one with the largest error in the opposite direction."""
    points = np.rint(values)
    errors = values - points
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return points + is_max_error * (points.sum(axis=-1, keepdims=True) % 2) * np.where(
        errors >= 0, 1, -1
    )
