"""Bin-pack tokenized documents into training sequences, using exact fits first and then best-fit decreasing.

Pieces of equal length are interchangeable, so the packing plan is computed from the length histogram, whose size
depends on the capacity rather than the corpus. The plan is global and independent of partitioning. Each piece's
position follows from its rank among pieces of the same length. Positions are joined back to the materialized pieces
with a bucketed join, so token ids are shuffled only once, when the sequences are assembled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import product
from math import comb
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.lots import ROW_ID, join_by_row_id, materialize_with_row_ids
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.sources.tables import create_literal_df

SEQUENCE_CAPACITY = 2048

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


class SequenceLayout(NamedTuple):
    """An ordered list of ``(length, copies)`` runs, and the number of ``sequences`` that use this layout."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the output of ``tokens.tokenize``, replacing columns of those names.

    Sequences are numbered from 0, filled contiguously from offset 0, and hold at most ``capacity`` tokens. Pieces of
    equal length are placed in order of ``doc_id`` and ``piece``. Empty pieces are dropped, a piece longer than the
    capacity raises ``ValueError``, and duplicate rows are each assigned their own position.
    """
    pieces = materialize_with_row_ids(
        pieces.drop("sequence_id", "offset").filter(F.col("length") > 0), "pieces"
    )
    histogram = dict(
        pieces.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(f"a piece is longer than the capacity of {capacity}")
    slots = create_literal_df(
        pieces.sparkSession,
        _generate_slots(plan_layouts(histogram, capacity)),
        _SLOT_SCHEMA,
    )

    sort_cols = ["doc_id", "piece", ROW_ID]
    ranked = add_row_numbers(
        pieces.select(*sort_cols, "length"), sort_cols, "rank", within=["length"]
    )
    positions = (
        ranked.join(F.broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            ROW_ID,
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )
    return join_by_row_id(pieces, positions)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
        "ids"
    )
    boundaries = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id").agg(parts).select("sequence_id", ids, *boundaries)
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Plan the sequence layouts for a histogram of piece lengths.

    In descending order of length, each piece is combined with up to three others that fill a sequence exactly, as
    many times as the remaining counts allow. Best-fit decreasing places the rest. Each step nearly exhausts one
    length, so there are at most a few layouts per length. Filling a gap with two or three pieces can consume pieces
    that would have filled later gaps on their own, so such combinations are tried early, late and not at all, and the
    plan with the fewest sequences is returned.
    """

    def build_plan(filler_limits: tuple[int, ...]) -> list[SequenceLayout]:
        unplaced = _UnplacedPieces(histogram, capacity)
        layouts = []
        for limit, length in product(filler_limits, sorted(histogram, reverse=True)):
            while unplaced.counts[length] and (
                combination := unplaced.complete(length, limit)
            ):
                layouts.append(unplaced.consume(combination))
        return layouts + _best_fit_decreasing(unplaced.counts.tolist(), capacity)

    plans = map(build_plan, [(3,), (1, 3), (1,), (0,)])
    return min(plans, key=lambda layouts: sum(layout.sequences for layout in layouts))


class _UnplacedPieces:
    """Counts of unplaced pieces by length, with an index of the sums of those lengths.

    ``sums[k][total]`` is the number of ways to write ``total`` as a sum of ``k`` available lengths.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.array(
            [histogram.get(length, 0) for length in range(capacity + 1)], np.int64
        )
        self.sums = np.zeros((4, capacity + 1), np.int64)
        self.sums[0, 0] = 1
        for length in histogram:
            self._index(length, +1)

    def complete(self, length: int, max_fillers: int = 3) -> tuple[int, ...] | None:
        """Return ``length`` with the fewest other available lengths that fill a sequence exactly, or ``None``."""
        for n_fillers in range(max_fillers + 1):
            for combination in self._extend(
                (length,), self.capacity - length, n_fillers
            ):
                return combination
        return None

    def consume(self, combination: tuple[int, ...]) -> SequenceLayout:
        """Remove the combination as many times as the remaining counts allow, and return the resulting layout."""
        copies = Counter(combination)
        n_sequences = min(
            int(self.counts[length]) // n_copies for length, n_copies in copies.items()
        )
        for length, n_copies in copies.items():
            self.counts[length] -= n_sequences * n_copies
            if not self.counts[length]:
                self._index(length, -1)
        return SequenceLayout(tuple(copies.items()), n_sequences)

    def _extend(
        self, chosen: tuple[int, ...], gap: int, n_fillers: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield ways to fill ``gap`` with ``n_fillers`` more pieces, even splits first to conserve short pieces."""
        if not self.sums[n_fillers, gap]:
            return
        if not n_fillers:
            yield chosen
            return
        lengths = np.arange(gap // n_fillers, 0, -1)
        for length in lengths[
            (self.counts[lengths] > 0) & (self.sums[n_fillers - 1, gap - lengths] > 0)
        ].tolist():
            if self.counts[length] > chosen.count(length):
                yield from self._extend((*chosen, length), gap - length, n_fillers - 1)

    def _index(self, length: int, sign: int) -> None:
        """Add or remove a length in ``sums``, counting each way it can occur ``repeats`` times among ``n_terms``."""
        for n_terms in (3, 2, 1):
            for repeats in range(1, min(n_terms, self.capacity // length) + 1):
                partial_sums = self.sums[
                    n_terms - repeats, : self.capacity + 1 - repeats * length
                ]
                self.sums[n_terms, repeats * length :] += (
                    comb(n_terms, repeats) * sign**repeats * partial_sums
                )


def _best_fit_decreasing(counts: list[int], capacity: int) -> list[SequenceLayout]:
    """Pack pieces by best-fit decreasing, processing all sequences with the same layout as one batch."""
    bins: list[tuple[int, SequenceLayout]] = []
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            best_idx = bisect_left(bins, (length,))
            free_space, layout = (
                bins.pop(best_idx)
                if best_idx < len(bins)
                else (capacity, SequenceLayout((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_filled = min(layout.sequences, remaining // copies)
            insort(
                bins,
                (
                    free_space - copies * length,
                    SequenceLayout((*layout.runs, (length, copies)), n_filled),
                ),
            )
            if layout.runs and n_filled < layout.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        SequenceLayout(layout.runs, layout.sequences - n_filled),
                    ),
                )
            remaining -= n_filled * copies
    return [layout for _, layout in bins]


def _generate_slots(layouts: list[SequenceLayout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each run of each layout, with its rank range and first piece's position."""
    placed_counts, first_sequence = Counter(), 0
    for runs, n_sequences in layouts:
        offset = 0
        for length, copies in runs:
            first_rank = placed_counts[length] + 1
            placed_counts[length] += copies * n_sequences
            yield length, first_rank, placed_counts[
                length
            ] + 1, copies, first_sequence, offset
            offset += copies * length
        first_sequence += n_sequences
