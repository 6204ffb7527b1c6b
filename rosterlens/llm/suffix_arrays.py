"""Suffix array construction for one shard using SA-IS (Nong, Zhang and Chan, 2009), and the permuted LCP array
(Kärkkäinen, Manzini and Puglisi, 2009).

A text is an array of symbols terminated by a unique 0 sentinel. A suffix is *S-type* if it sorts before the next
suffix and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type one.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from rosterlens.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Below this batch size, a Python loop is faster than a dozen NumPy calls.
_MIN_VECTORIZED_BATCH = 100


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = np.append(text[:-1] < text[1:], True)
    # In a run of equal symbols, every suffix has the same type as the last one.
    repeats = np.flatnonzero(text[:-1] == text[1:])
    runs = run_offsets(repeats - np.arange(len(repeats)))
    is_s_type[repeats] = is_s_type[repeats[runs[1:] - 1] + 1].repeat(np.diff(runs))
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    return _induced_sort(
        text,
        is_s_type,
        lms_starts.take(_sort_lms_suffixes(_rank_lms_substrings(text, lms_starts))),
    )


def permuted_lcp(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each text position, the LCP length of its suffix and the previous suffix in sorted order.

    If both suffixes are preceded by the same symbol, the value is one less than at the previous position. Only the
    remaining (irreducible) positions are compared directly.
    """
    phi = np.empty_like(suffix_array)
    phi[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    positions = np.flatnonzero(prev_symbols != prev_symbols[phi])
    # Compare eight bytes at a time. The trailing zero bits of the XOR give the number of matching symbols.
    words = np.ndarray(
        len(text),
        "<u8",
        np.append(text, np.zeros(8, text.dtype)),
        strides=text.itemsize,
    )
    match_ends = np.arange(len(text))
    predecessors = phi[positions]
    offset = 0
    while len(positions):
        xor = words[offset:][positions] ^ words[offset:][predecessors]
        match_ends[positions] = (
            positions
            + offset
            + np.bitwise_count((xor - 1) & ~xor) // (8 * text.itemsize)
        )
        matching = np.flatnonzero(xor == 0)
        positions = positions[matching]
        predecessors = predecessors[matching]
        offset = offset + 8 // text.itemsize
    return np.maximum.accumulate(match_ends) - np.arange(len(text))


def _rank_lms_substrings(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the rank of each LMS substring, i.e. the number of LMS substrings that sort before it.

    Each round compares as many symbols as fit into a machine word, and only ties advance to the next round. An LMS
    substring ends on an S-type suffix, so it sorts after any longer substring that it is a prefix of.
    """
    ends = np.append(starts[1:], starts[-1])
    pad_symbol = np.int64(text.max()) + 1
    symbol_bits = int(pad_symbol).bit_length()
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        prev_ranks = ranks.take(tied)
        tied_starts = starts.take(tied)
        tied_ends = ends.take(tied)
        keys = prev_ranks.copy()
        for _ in range((63 - int(prev_ranks[-1]).bit_length()) // symbol_bits):
            positions, depth = tied_starts + depth, depth + 1
            keys <<= symbol_bits
            keys |= np.maximum(
                text.take(positions, mode="clip"), (positions > tied_ends) * pad_symbol
            )
        order = keys.argsort()
        tied, keys = tied.take(order), keys.take(order)
        old_runs = run_offsets(prev_ranks)
        new_runs = run_offsets(keys)
        run_lengths = np.diff(new_runs)
        ranks[tied] = (
            prev_ranks
            - old_runs[:-1].repeat(np.diff(old_runs))
            + new_runs[:-1].repeat(run_lengths)
        )
        tied = tied[
            (run_lengths > 1).repeat(run_lengths)
            & (keys & (1 << symbol_bits) - 1 != pad_symbol)
        ]
    return ranks


def _sort_lms_suffixes(ranks: np.ndarray) -> np.ndarray:
    """Return the sort order of the LMS suffixes by recursing on the ranks of their substrings.

    A unique rank decides any comparison, so only the first of several consecutive unique ranks enters the recursion.
    """
    order = np.empty_like(ranks)
    order[ranks] = np.arange(len(ranks))
    counts = np.bincount(ranks, minlength=len(ranks))
    if (is_tied := counts.take(ranks) > 1).any():
        needs_recursion = is_tied | np.roll(is_tied, 1) | (ranks == 0)
        reduced_positions = np.flatnonzero(needs_recursion)
        is_unresolved = np.ones(len(ranks), bool)
        is_unresolved[ranks[~needs_recursion]] = False
        dense_ranks = lengths_to_offsets(is_unresolved & (counts > 0))
        order[is_unresolved] = reduced_positions.take(
            build_suffix_array(dense_ranks.take(ranks.take(reduced_positions)))
        )
    return order


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the full suffix array from the sorted LMS suffixes in two linear scans.

    Each bucket holds the suffixes that start with one symbol, L-type first. With the LMS suffixes at the bucket
    tails, a forward scan places the L-type suffixes. A backward scan, implemented as a forward scan over reversed
    views, then places the S-type suffixes.
    """
    symbols = text.astype(np.int32)
    suffix_types = is_s_type.view(np.int8)
    sub_bucket_sizes = np.bincount(
        2 * symbols + suffix_types, minlength=2 * int(text.max()) + 2
    )
    bucket_offsets = lengths_to_offsets(sub_bucket_sizes)[::2]
    is_s_slot = np.repeat(np.arange(len(sub_bucket_sizes)) % 2 == 1, sub_bucket_sizes)
    # Suffix 0 has no predecessor, so it doubles as the placeholder for slots that should induce nothing.
    forward_targets, backward_targets = np.full(
        (2, len(text)), -1, np.min_scalar_type(-len(bucket_offsets))
    )
    forward_targets[1:] = symbols[:-1] | -suffix_types[:-1]
    backward_targets[1:] = (len(bucket_offsets) - 2 - symbols[:-1]) | (
        suffix_types[:-1] - 1
    )

    lms_counts = np.bincount(text.take(sorted_lms), minlength=len(bucket_offsets) - 1)
    suffix_array = np.zeros(len(text), np.int64)
    suffix_array[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        sorted_lms
    )
    _scan(suffix_array, ~is_s_slot, forward_targets, bucket_offsets.copy())
    _scan(
        suffix_array[:0:-1],
        is_s_slot[:0:-1],
        backward_targets,
        len(text) - bucket_offsets[::-1],
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray,
    fill_mask: np.ndarray,
    targets: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Scan the slots in order, appending each suffix's predecessor to its bucket in ``targets`` (-1 means skip).

    All slots before the next unfilled one are final, so they are processed as a single batch.
    """
    unfilled = bytearray(np.append(fill_mask, True))
    unfilled_view = np.frombuffer(unfilled, np.uint8)
    cursor = 0
    suffix_view, target_view, head_view = map(
        memoryview, (suffix_array, targets, heads)
    )
    while cursor < len(suffix_array):
        start = cursor
        cursor = unfilled.index(1, cursor + 1)
        if cursor - start < _MIN_VECTORIZED_BATCH:
            for suffix in suffix_view[start:cursor]:
                if (bucket := target_view[suffix]) >= 0:
                    slot = head_view[bucket]
                    suffix_view[slot], unfilled[slot], head_view[bucket] = (
                        suffix - 1,
                        0,
                        slot + 1,
                    )
            continue
        batch = suffix_array[start:cursor]
        buckets = targets.take(batch)
        indices = (buckets >= 0).nonzero()[0]
        # NumPy radix-sorts 16-bit keys. Wider keys sort faster with the batch index packed into their low bits.
        if len(heads) <= 1 << 16:
            indices = indices.take(
                buckets.take(indices).astype(np.uint16).argsort(kind="stable")
            )
        else:
            indices = (
                np.sort(buckets.take(indices).astype(np.int64) << 32 | indices)
                & 0xFFFFFFFF
            )
        buckets = buckets.take(indices)
        runs = run_offsets(buckets)
        unique_buckets = buckets[runs[:-1]]
        counts = runs[1:] - runs[:-1]
        slots = (heads[unique_buckets] - runs[:-1]).repeat(counts) + np.arange(
            len(buckets)
        )
        suffix_array[slots], unfilled_view[slots] = batch.take(indices) - 1, 0
        heads[unique_buckets] += counts
