"""Brute-force reference implementation of connected components."""

import numpy as np


def min_reachable_ids(ids: list[int], adjacency: np.ndarray) -> dict[int, int]:
    """Map each ID to the smallest ID reachable from it in the adjacency matrix."""
    labels = np.array(ids)
    while (
        (
            new_labels := np.where(adjacency, labels, labels[:, None])
            .min(axis=1)
            .clip(max=labels)
        )
        != labels
    ).any():
        labels = new_labels
    return dict(zip(ids, labels.tolist()))
