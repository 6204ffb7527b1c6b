"""Conversions between Arrow batches and flat NumPy arrays inside executor tasks.

Variable-length rows are stored as one flat array plus ``offsets``: row ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

# An odd constant with well-distributed bits (2^64 divided by the golden ratio), for multiplicative hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    offsets = run_offsets(values)
    return values[offsets[:-1]], offsets[1:] - offsets[:-1]


def extend_hashes(prefix_hashes: np.ndarray, item_hashes: np.ndarray) -> np.ndarray:
    """Compute 64-bit sequence hashes by combining each prefix hash with the hash of the last item."""
    mixed = prefix_hashes * np.uint64(GOLDEN_RATIO_64)
    return (mixed ^ (mixed >> 29)) * np.uint64(GOLDEN_RATIO_64) + item_hashes


def flatten(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, or the bytes and offsets of a string or binary column."""
    if isinstance(rows, pa.ListArray):
        offsets = rows.offsets.to_numpy().astype(np.int64)
        return rows.flatten().to_numpy(), offsets - offsets[0]
    rows = rows.cast(pa.large_binary())
    offsets = np.frombuffer(rows.buffers()[1], np.int64, len(rows) + 1, 8 * rows.offset)
    return (
        np.frombuffer(rows.buffers()[2], np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_row_arrays(rows: pa.Array) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each row of a list, string or binary column."""
    values, offsets = flatten(rows)
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each row's values."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column with one slice of ``data`` per start and length. Slices may overlap."""
    view = memoryview(data)
    joined = b"".join(
        [
            view[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
    )
    return to_binary_array(np.frombuffer(joined, np.uint8), lengths_to_offsets(lengths))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly on row boundaries, with up to about ``target_size`` values or bytes of a column each."""
    for batch in filter(len, batches):
        offsets = flatten(batch[column])[1]
        n_splits = offsets[-1] // target_size + 1
        for start, end in pairwise(
            run_offsets(offsets[:-1] * n_splits // (offsets[-1] + 1))
        ):
            yield batch.slice(start, end - start)


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def batches_to_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row as a tuple, for logic that can't be vectorized."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def tuples_to_batches(
    rows: Iterator[tuple], batch_size: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Convert tuples without nulls to record batches. Integers are inferred as longs."""
    while chunk := list(islice(rows, batch_size)):
        yield pa.record_batch(
            {str(index): column for index, column in enumerate(zip(*chunk))}
        )


def returns_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a task to release freed memory to the OS when it ends. Spark's reused workers would otherwise retain it."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return wrapper
