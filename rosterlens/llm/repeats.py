"""Exact substring deduplication (Lee et al., 2022) using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A shard's suffix array finds the first occurrence of each window in
that shard, so the text is partitioned by content to co-locate all copies of a window. A window's *anchor* is its
minimizer: the minimum hash of its fixed-width substrings. Consecutive windows with the same anchor form a *segment*.

1. Discard segments with a unique anchor, which cannot contain duplicates. All other segments are candidates.
2. Partition the candidate segments into shards by anchor.
3. Use each shard's suffix array and longest common prefix (LCP) array to find the windows that occur earlier.

Hashes are only used for partitioning; duplicates are confirmed by comparing bytes. For a *hot* anchor, one with too
many segments for a shard, identical segments are first deduplicated, keeping the earliest. If too many distinct
segments remain, as with a line quoted by many documents, they are repartitioned by whole-window hash to remove skew.

Segments overlap, so each byte is sorted about four times. To reduce that cost, a first suffix array pass runs on
long *chunks* that share a prefix and barely overlap. Only windows not found to be duplicates go to the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.arrays import (
    GOLDEN_RATIO_64,
    split_batches,
    to_row_arrays,
    slice_bytes,
    flatten,
    to_list_array,
    concat_ranges,
    run_offsets,
    align_batches_by_key,
)
from rosterlens.llm.corpus import select_texts
from rosterlens.llm.staging import (
    MaterializeFn,
    broadcast_if_small,
    cluster_by_keys,
    keep,
    scratch_tables,
)
from rosterlens.llm.suffix_arrays import permuted_lcp, build_suffix_array
from rosterlens.operators.joins import union_all

_BLOCK_BYTES = 4 << 20
_SHARD_BYTES = 1 << 20
_CUT_BYTES = 1 << 18
_STRETCH_BYTES = 1 << 10
_WINDOWS_AT_ONCE = 1 << 15
_SEGMENT_BATCH_SIZE = 1 << 11
_MARK_BATCH_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)

_RUN_SCHEMA = "doc_id long, start long, end long, text binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 100, crowd: int = 2000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every document.

    A byte of the UTF-8 text is removed if it is in a window that also occurs earlier, either in a document with a
    smaller id or at a smaller offset in the same document. Spans are maximal, have a ``start`` and an exclusive
    ``end``, and may split a multi-byte character. Null, empty and short texts have no spans. An anchor is treated
    as hot if it occurs more than ``crowd`` times; this threshold does not affect the result.
    """
    pieces = select_texts(docs).select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("text").cast("binary")
    )
    with scratch_tables(docs.sparkSession, "repeats") as store:
        duplicate_runs, remaining = _deduplicate_prefix_chunks(pieces, min_bytes, store)
        marks = union_all(
            [
                duplicate_runs.withColumn("sign", F.lit(1)),
                *_mark_duplicate_windows(remaining, min_bytes, crowd, store),
            ]
        )
        marks_by_doc = marks.groupBy("doc_id").agg(
            *[F.collect_list(name).alias(name) for name in marks.columns[1:]]
        )
        schema = "doc_id long, starts array<long>, ends array<long>"
        spans = keep(
            marks_by_doc.mapInArrow(
                lambda batches: _merge_marks_into_spans(batches, min_bytes), schema
            ),
            "repeat-spans",
        )

    span_bounds = {name: F.coalesce(name, F.array()) for name in ("starts", "ends")}
    return (
        pieces.join(spans, "doc_id", "left")
        .withColumns(span_bounds)
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_bytes"),
            F.arrays_zip("starts", "ends")
            .cast("array<struct<start: long, end: long>>")
            .alias("spans"),
            F.arrow_udf(_remove_spans, "binary")("text", "starts", "ends").alias(
                "kept"
            ),
        )
    )


def _deduplicate_prefix_chunks(
    pieces: DataFrame, window_size: int, store: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return runs of duplicate windows among chunks that share a prefix, and text pieces covering all other windows."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", _CUT_BYTES):
            data, offsets = flatten(block["text"])
            byte_8grams = np.ndarray(
                len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
            )
            boundaries = np.flatnonzero(
                byte_8grams * np.uint64(GOLDEN_RATIO_64) < (1 << 64) // _STRETCH_BYTES
            )
            starts = np.union1d(
                boundaries[np.diff(boundaries, prepend=0) > window_size], offsets[:-1]
            )
            row = np.searchsorted(offsets, starts, side="right") - 1
            lengths = (
                np.minimum(
                    np.append(starts[1:], len(data)) + window_size - 1, offsets[row + 1]
                )
                - starts
            )
            starts, row, lengths = (
                column[lengths >= window_size] for column in (starts, row, lengths)
            )
            text = slice_bytes(data, starts, lengths)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row),
                    "start": starts - offsets[row],
                    "text": text,
                }
            )

    with scratch_tables(pieces.sparkSession, "stretches") as store_temp:
        chunks = pieces.filter(F.length("text") >= window_size).mapInArrow(
            split_into_chunks, "doc_id long, start long, text binary"
        )
        prefix_hash = F.xxhash64(F.substring("text", 1, window_size // 3 + 1))
        chunks = store_temp(
            chunks.withColumns({"anchor": prefix_hash, "size": F.length("text")})
        )
        is_eligible = (F.count("*") > 1) & (F.sum("size") <= _SHARD_BYTES)
        shared_prefixes = store_temp(
            chunks.groupBy("anchor")
            .agg(is_eligible.alias("fits"))
            .filter("fits")
            .select("anchor")
        )
        shared_prefixes = broadcast_if_small(shared_prefixes, 16)

        shards = cluster_by_keys(
            chunks.join(shared_prefixes, "anchor", "semi"), "anchor"
        )
        runs = store(
            shards.mapInArrow(
                lambda batches: _find_duplicate_window_runs(
                    batches, window_size, with_firsts=True
                ),
                _RUN_SCHEMA,
            )
        )
        remaining = [
            chunks.join(shared_prefixes, "anchor", "anti"),
            runs.filter(F.length("text") > 0),
        ]
        return runs.filter(F.length("text") == 0).drop("text"), store(
            union_all(remaining).select(pieces.columns)
        )


def _mark_duplicate_windows(
    pieces: DataFrame, window_size: int, crowd: int, store: MaterializeFn
) -> Iterator[DataFrame]:
    """Yield runs of window starts with a ``sign``. The signs sum to 1 for a duplicate window and to 0 otherwise."""

    def with_sign(runs: DataFrame, sign: int) -> DataFrame:
        return runs.select("doc_id", "start", "end", F.lit(sign).alias("sign"))

    for anchor_width in sorted({max(window_size // 3 - 1, 1), window_size}):
        with scratch_tables(pieces.sparkSession, "anchors") as store_temp:
            segments = store_temp(
                _split_into_segments(pieces, window_size, anchor_width)
            )
            needs_dedup = (
                ((F.col("times") > crowd) | F.lit(anchor_width == window_size))
                .cast("long")
                .alias("merge")
            )
            # Distinct hashes are evenly distributed across partitions, so a hash join is safe and avoids a sort.
            candidate_anchors = store_temp(
                _find_shared_anchors(segments).select("anchor", needs_dedup)
            ).hint("shuffle_hash")
            candidates = store(segments.join(candidate_anchors, "anchor"))
        candidate_texts = store(
            _attach_candidate_texts(pieces, candidates, window_size)
        )
        distinct_segments = store(
            _deduplicate_segments(candidate_texts.filter("merge = 1"), window_size)
        )
        yield with_sign(candidates.filter("merge = 1"), +1)
        yield with_sign(distinct_segments, -1)

        shared_anchors = store(_find_shared_anchors(distinct_segments))
        is_hot = (F.col("times") > crowd) & F.lit(anchor_width < window_size)
        texts = distinct_segments.select("anchor", *pieces.columns)
        non_hot_segments = texts.join(shared_anchors.filter(~is_hot), "anchor", "semi")
        shards = cluster_by_keys(
            candidate_texts.filter("merge = 0")
            .select(texts.columns)
            .union(non_hot_segments),
            "anchor",
        )
        yield with_sign(
            store(
                shards.mapInArrow(
                    lambda batches: _find_duplicate_window_runs(batches, window_size),
                    _RUN_SCHEMA,
                )
            ),
            +1,
        )

        if (hot_anchors := shared_anchors.filter(is_hot)).isEmpty():
            return
        hot_segments = texts.join(
            broadcast_if_small(hot_anchors, 16), "anchor", "semi"
        ).drop("anchor")
        pieces = store(hot_segments.repartition("doc_id", "start"))


def _find_shared_anchors(segments: DataFrame) -> DataFrame:
    """Return anchors that occur more than once, with their count in ``times``.

    Identical windows have the same anchor at the same offset.
    """
    return (
        segments.groupBy("anchor")
        .agg(F.sum("times").alias("times"))
        .filter(F.col("times") > 1)
    )


def _split_into_segments(
    pieces: DataFrame, window_size: int, anchor_width: int
) -> DataFrame:
    """Split each piece into segments, as runs of window starts. ``times`` is 2 if the anchor recurs in the segment."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Hash short pieces together, then drop the windows that cross a piece boundary.
        for block in split_batches(batches, "text", _WINDOWS_AT_ONCE // 2):
            data, offsets = flatten(block["text"])
            doc_ids = block["doc_id"].to_numpy()
            piece_starts = block["start"].to_numpy()
            window_ends = offsets[1:] - window_size + 1
            for slice_start in range(0, len(data) - window_size + 1, _WINDOWS_AT_ONCE):
                data_slice = data[
                    slice_start : slice_start + _WINDOWS_AT_ONCE + window_size - 1
                ]
                boundaries = np.append(offsets, window_ends)
                runs = _anchor_runs(
                    data_slice, window_size, anchor_width, boundaries - slice_start
                )
                row = np.searchsorted(offsets, slice_start + runs[1], side="right") - 1
                in_bounds = slice_start + runs[1] < window_ends[row]
                anchor, start, end, counts, row = (
                    column[in_bounds] for column in (*runs, row)
                )
                shift = piece_starts[row] + slice_start - offsets[row]
                columns = [
                    anchor.view(np.int64),
                    doc_ids[row],
                    piece_starts[row],
                    start + shift,
                    end + shift,
                    counts,
                ]
                yield pa.record_batch(
                    columns, ["anchor", "doc_id", "piece", "start", "end", "times"]
                )

    return pieces.mapInArrow(
        segment_batches,
        "anchor long, doc_id long, piece long, start long, end long, times long",
    )


def _anchor_runs(
    data: np.ndarray, window_size: int, anchor_width: int, boundaries: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the anchor, start, end and ``times`` of each run of windows sharing an anchor, split at ``boundaries``."""
    hashes = (data + np.uint64(1)) * np.uint64(GOLDEN_RATIO_64)
    for current_width, step in _doubling_steps(anchor_width):
        hashes = (
            hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, current_width, 1 << 64))
            + hashes[step:]
        )
    # Pack the position into the low bits so that each window's minimum also gives the first occurrence of that hash.
    hashes_per_window = window_size - anchor_width + 1
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for _, step in _doubling_steps(hashes_per_window):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    position = (min_hashes & _POSITION_MASK).view(np.int64)

    anchors = hashes[position]
    is_run_bound = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
    is_run_bound.put(boundaries, True, mode="clip")
    run_bounds = np.flatnonzero(is_run_bound)
    # Only periodic text produces longer runs. Split them to bound the segment length.
    if (lengths := run_bounds[1:] - run_bounds[:-1]).max() > hashes_per_window:
        n_parts = -(-lengths // hashes_per_window)
        run_bounds = np.append(
            np.repeat(run_bounds[:-1], n_parts)
            + hashes_per_window * concat_ranges(0, n_parts),
            run_bounds[-1],
        )
    start, end = run_bounds[:-1], run_bounds[1:]
    return anchors[start], start, end, 1 + (position[start] != position[end - 1])


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    """Yield ``(current_width, increment)`` pairs that grow a sliding aggregate from one item to ``width``."""
    current_width = 1
    while current_width < width:
        yield current_width, min(current_width, width - current_width)
        current_width *= 2


def _attach_candidate_texts(
    pieces: DataFrame, candidates: DataFrame, window_size: int
) -> DataFrame:
    """Return the candidate segments with their ``text``."""
    fields = ("anchor", "start", "end", "times", "merge")

    def extract_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "text", _BLOCK_BYTES):
            data, offsets = flatten(block["text"])
            (anchor, start, end, counts, needs_dedup), (list_offsets, *_) = zip(
                *(flatten(block[name]) for name in fields)
            )
            row = np.repeat(np.arange(len(block)), np.diff(list_offsets))
            lengths = end - start + window_size - 1
            doc_id = block["doc_id"].to_numpy()[row]
            first_byte = offsets[row] + start - block["piece"].to_numpy()[row]
            for batch_start in range(0, len(row), _SEGMENT_BATCH_SIZE):
                batch_slice = slice(batch_start, batch_start + _SEGMENT_BATCH_SIZE)
                text = slice_bytes(data, first_byte[batch_slice], lengths[batch_slice])
                columns = [
                    anchor[batch_slice],
                    text,
                    counts[batch_slice],
                    needs_dedup[batch_slice],
                    doc_id[batch_slice],
                    start[batch_slice],
                ]
                yield pa.record_batch(
                    columns, ["anchor", "text", "times", "merge", "doc_id", "start"]
                )

    list_aggs = [F.collect_list(name).alias(name) for name in fields]
    return (
        pieces.withColumnRenamed("start", "piece")
        .join(
            candidates.groupBy("doc_id", "piece").agg(*list_aggs), ["doc_id", "piece"]
        )
        .mapInArrow(
            extract_texts,
            "anchor long, text binary, times long, merge long, doc_id long, start long",
        )
    )


def _deduplicate_segments(segments: DataFrame, window_size: int) -> DataFrame:
    return (
        segments.groupBy("anchor", "text", "times")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .select("anchor", "times", "first.*", "text")
        .withColumn("end", F.col("start") + F.length("text") - window_size + 1)
    )


def _find_duplicate_window_runs(
    batches: Iterator[pa.RecordBatch], window_size: int, with_firsts: bool = False
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that also occur earlier in their shard, with empty ``text``.

    If ``with_firsts`` is set, also yield the runs of first occurrences, with their text.
    """
    for shard in align_batches_by_key(
        split_batches(batches, "text", _SHARD_BYTES), "anchor"
    ):
        # Sort so that the order of windows in the shard's text matches their order in the corpus.
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = flatten(shard["text"])
        # UTF-8 never contains byte 255, so reserving 0 for the sentinel rarely requires a wider dtype.
        text = np.pad(data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1, (0, 1))
        suffix_array = build_suffix_array(text)
        group_starts = np.flatnonzero(
            permuted_lcp(text, suffix_array)[suffix_array] < window_size
        )

        is_window = np.zeros(len(text), bool)
        is_window[concat_ranges(offsets[:-1], np.diff(offsets) - window_size + 1)] = (
            True
        )
        is_first = np.zeros(len(text), bool)
        is_first[
            np.minimum.reduceat(
                np.where(is_window[suffix_array], suffix_array, len(data)), group_starts
            )
        ] = True
        # Pad each segment with one position so that runs cannot cross segment boundaries.
        padded_offsets = offsets + np.arange(len(offsets))
        for emit_firsts in range(1 + with_firsts):
            start, end = _true_runs(
                np.insert(is_window & (is_first == emit_firsts), offsets[1:], False)
            )
            row = np.searchsorted(padded_offsets, start, side="right") - 1
            lengths = (end - start + window_size - 1) * emit_firsts
            shift = shard["start"].to_numpy()[row] - padded_offsets[row]
            location = {
                "doc_id": shard["doc_id"].take(row),
                "start": start + shift,
                "end": end + shift,
            }
            yield pa.record_batch(
                location | {"text": slice_bytes(data, start - row, lengths)}
            )


def _merge_marks_into_spans(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the maximal byte spans covered by each document's duplicate windows."""
    for block in split_batches(batches, "start", _MARK_BATCH_SIZE):
        (start, list_offsets), (end, _), (sign, _) = map(flatten, block.columns[1:])
        # Pack each sweep-line event as (row, 32-bit position, direction bit) so that one sort covers all documents.
        row_bits = np.repeat(np.arange(len(block)) << 32, np.diff(list_offsets))
        events = np.sort(
            np.append(
                (row_bits | start) << 1 | (sign > 0), (row_bits | end) << 1 | (sign < 0)
            )
        )
        last_event_idx = run_offsets(events >> 1)[1:] - 1
        positions = events[last_event_idx] >> 1
        run_starts, run_ends = _true_runs(
            np.cumsum(2 * (events & 1) - 1)[last_event_idx] > 0
        )
        byte_starts = positions[run_starts]
        byte_ends = positions[run_ends] + window_size - 1
        has_gap = byte_starts[1:] > byte_ends[:-1]
        starts, ends = np.append(byte_starts[:1], byte_starts[1:][has_gap]), np.append(
            byte_ends[:-1][has_gap], byte_ends[-1:]
        )
        offsets = np.searchsorted(starts >> 32, np.arange(len(block) + 1))
        columns = [
            to_list_array(bounds & 0xFFFFFFFF, offsets) for bounds in (starts, ends)
        ]
        yield pa.record_batch([block["doc_id"], *columns], ["doc_id", "starts", "ends"])


def _true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    deduplicated_texts = (
        b"".join(
            data[keep_start:keep_end]
            for keep_start, keep_end in zip([0, *span_ends], [*span_starts, len(data)])
        )
        for data, span_starts, span_ends in zip(
            to_row_arrays(texts), to_row_arrays(starts), to_row_arrays(ends)
        )
    )
    return pa.array(deduplicated_texts, pa.binary(), size=len(texts))
