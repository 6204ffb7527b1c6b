"""Link 64-bit fingerprints within a given Hamming distance using a self-join of binary tries.

Trie nodes are traversed in pairs. The distance between their prefixes can only grow with depth, so a pair is pruned
as soon as it exceeds the maximum distance. A work ``unit`` is either one trie joined with itself or a pair of tries
(``side`` 0 and 1). Each trie is limited to approximately ``MAX_TRIE_ROWS`` fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.arrays import run_offsets, align_batches_by_key
from rosterlens.llm.staging import MaterializeFn, cluster_by_keys
from rosterlens.operators.components import min_component_labels

MAX_TRIE_ROWS = 25_000

_PAIR_BATCH_SIZE = 1 << 16


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    store: MaterializeFn,
    max_trie_rows: int = MAX_TRIE_ROWS,
) -> DataFrame:
    """Return edges (``a``, ``b``) that link distinct ``fingerprint`` values into connected components.

    Two values share a component exactly when a chain of pairs within ``max_distance`` joins them. Each unit emits a
    spanning forest rather than all matching pairs, so a dense cluster produces about one edge per member.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("the distance must be from 0 to 62")
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in _root_masks(max_distance)
    ]
    bucketed = fingerprints.select(
        F.explode(F.array(*bucket_keys)).alias("unit"), "fingerprint"
    )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_by_key(batches, "unit"):
            yield _spanning_forest(batch, max_distance)

    return cluster_by_keys(
        _split_skewed_partitions(bucketed, max_trie_rows, store), "unit"
    ).mapInArrow(link_partition, "a long, b long")


def _root_masks(max_distance: int) -> list[int]:
    """Return the bitmasks that select each trie's root prefix.

    Fingerprints within ``max_distance`` agree on at least two of ``max_distance + 2`` bands. With one trie per pair
    of bands, traversal can start below those bands at distance zero, skipping the top levels where nothing could be
    pruned.
    """
    bands = [
        sum(1 << bit for bit in range(band, 64, max_distance + 2))
        for band in range(max_distance + 2)
    ]
    return (
        np.array(
            [band_a | band_b for band_a, band_b in combinations(bands, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_skewed_partitions(
    df: DataFrame, max_trie_rows: int, store: MaterializeFn
) -> DataFrame:
    """Hash-partition each oversized unit into several tries, and create a unit for each pair of them.

    Splitting at trie nodes would not fix the skew: in a dense cluster, one child holds nearly all rows at every level.
    """
    part_counts = df.groupBy("unit").agg(
        F.ceil(F.count("*") / max_trie_rows).alias("parts")
    )
    with_parts = df.join(store(part_counts.filter("parts > 1")), "unit", "left").fillna(
        1, "parts"
    )
    own_part = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_part = F.col("other")
    return with_parts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    ).select(
        F.xxhash64(
            "unit", F.least(own_part, other_part), F.greatest(own_part, other_part)
        ).alias("unit"),
        (own_part > other_part).cast("byte").alias("side"),
        "fingerprint",
    )


def _spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    unit = batch["unit"].to_numpy()
    side = batch["side"].to_numpy()
    keys = batch["fingerprint"].to_numpy()
    order = np.lexsort((keys.view(np.uint64), side, unit))
    unit = unit[order]
    side = side[order]
    keys = keys[order]
    trie_offsets = run_offsets(unit, side)
    unit_offsets = run_offsets(unit[trie_offsets[:-1]])

    root = np.arange(len(keys))
    for a, b in _find_close_pairs(
        keys.view(np.uint64),
        trie_offsets,
        unit_offsets[:-1],
        unit_offsets[1:] - 1,
        max_distance,
    ):
        root = min_component_labels(root[a], root[b], len(keys))[root]
    has_edge = keys != keys[root]
    return pa.record_batch({"a": keys[root[has_edge]], "b": keys[has_edge]})


def _find_close_pairs(
    keys: np.ndarray,
    trie_offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within ``max_distance`` for each pair of tries. Batched depth-first traversal bounds memory."""
    first_row, suffix_mask, first_child = _build_tries(keys, trie_offsets)
    prefix, stack = keys[first_row], [(left, right)]
    while stack:
        a, b = stack.pop()
        pending_bits = suffix_mask[a] | suffix_mask[b]
        in_range = (
            np.bitwise_count((prefix[a] ^ prefix[b]) & ~pending_bits) <= max_distance
        )
        if (is_match := in_range & (pending_bits == 0) & (a != b)).any():
            yield first_row[a[is_match]], first_row[b[is_match]]

        a = a[in_range & (pending_bits != 0)]
        b = b[in_range & (pending_bits != 0)]
        self_child, a, b = first_child[a[a == b]], a[a != b], b[a != b]
        expand_a = suffix_mask[a] >= suffix_mask[b]
        child = first_child[np.where(expand_a, a, b)]
        other = np.where(expand_a, b, a)
        a = np.concatenate([self_child, self_child, self_child + 1, child, child + 1])
        b = np.concatenate([self_child, self_child + 1, self_child + 1, other, other])
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            stack.append(
                (
                    a[start : start + _PAIR_BATCH_SIZE],
                    b[start : start + _PAIR_BATCH_SIZE],
                )
            )


def _build_tries(keys: np.ndarray, trie_offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Build a path-compressed trie for each run of sorted keys. The roots come first in node order.

    Returns each node's first row, the mask of its branching bit and all lower bits, and the first of its two children.
    """
    start = trie_offsets[:-1]
    end = trie_offsets[1:]
    levels = []
    n_nodes = 0
    while len(start):
        suffix_mask = keys[start] ^ keys[end - 1]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_internal = suffix_mask != 0
        n_nodes = n_nodes + len(start)
        levels.append((start, suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1)))

        start = start[is_internal]
        end = end[is_internal]
        branch_bit = (suffix_mask[is_internal] >> 1) + 1
        low, high = start, end - 1
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_set = keys[middle] & branch_bit != 0
            low = np.where(is_set, low, middle)
            high = np.where(is_set, middle, high)
        start = np.column_stack([start, high]).ravel()
        end = np.column_stack([high, end]).ravel()
    return tuple(np.concatenate(column) for column in zip(*levels))
