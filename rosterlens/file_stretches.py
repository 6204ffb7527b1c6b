"""Parallel writes from many tasks to a single file on a mounted file system.

Each partition of the sorted lines maps to a contiguous byte range of the file. Once the partitions are materialized as
blocks, their sizes determine every block's file offset, so task retries are idempotent.

This module runs in executor tasks and is pickled by value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import accumulate, pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Use small row groups, with size checks from the first row, so readers don't hold many blocks in memory at once.
BLOCK_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
}

_BLOCK_BYTES = 1 << 20


def pack_lines(lines: DataFrame) -> DataFrame:
    """Pack lines into ``data`` blocks, each with its ``size``, partition ID (``stretch``) and ``offset`` within it."""
    terminated_lines = lines.select(
        F.concat(lines[0], F.lit("\n")).cast("binary").alias("line")
    )
    return terminated_lines.mapInArrow(
        _pack_batches, "stretch long, offset long, size long, data binary"
    )


def write_blocks(blocks: DataFrame, path: str) -> bool:
    """Write materialized blocks at their offsets in a new file, and return whether all pass read-back verification.

    Returns False if the mount rejects or drops random-access writes, as an object store mount may.
    """
    sizes = dict(sorted(blocks.groupBy("stretch").sum("size").collect()))
    starts = dict(zip(sizes, accumulate(sizes.values(), initial=0)))
    try:
        with open(path, "xb") as file:
            file.truncate(sum(sizes.values()))
    except OSError:
        return False

    def run_step(step: Callable[[BinaryIO, bytes], bool]) -> bool:
        results = blocks.mapInArrow(
            partial(_apply_to_blocks, step=step, path=path, starts=starts),
            "is_done boolean",
        )
        return results.filter(~F.col("is_done")).count() == 0

    return run_step(_write) and run_step(_block_matches)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for batch in filter(len, batches):
        lines = batch["line"].cast(pa.large_binary())
        line_offsets = np.frombuffer(
            lines.buffers()[1], np.int64, len(lines) + 1, 8 * lines.offset
        )
        split_indices = np.flatnonzero(np.diff(line_offsets[:-1] // _BLOCK_BYTES)) + 1
        for start, end in pairwise(line_offsets[[0, *split_indices, len(lines)]]):
            data = lines.buffers()[2][start:end].to_pybytes()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "stretch": partition_id,
                        "offset": offset,
                        "size": len(data),
                        "data": data,
                    }
                ]
            )
            offset += len(data)


def _apply_to_blocks(
    batches: Iterator[pa.RecordBatch],
    step: Callable[[BinaryIO, bytes], bool],
    path: str,
    starts: Mapping[int, int],
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        try:
            with open(path, "r+b") as file:
                file.seek(starts[block["stretch"]] + block["offset"])
                succeeded = step(file, block["data"])
        except OSError:
            succeeded = False
        yield pa.record_batch([[succeeded]], ["is_done"])


def _write(file: BinaryIO, data: bytes) -> bool:
    return file.write(data) == len(data)


def _block_matches(file: BinaryIO, data: bytes) -> bool:
    return file.read(len(data)) == data
