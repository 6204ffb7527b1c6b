"""Read large files in parallel as blocks of bytes, from any file system that Spark supports.

Spark can't split binary files, but it splits text files by byte range and leaves the bytes of each line unchanged.
Any recurring byte can therefore serve as the line delimiter, and the lines can be concatenated back into blocks.

This module runs on executors and is pickled by value.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Sort key for the blocks within a file.
BLOCK_ORDER = ("range_start", "number")


class FileBlock(NamedTuple):
    """A contiguous byte range that begins at a delimiter or the start of the file and ends before a later delimiter."""

    file: str
    file_size: int
    range_start: int
    number: int
    data: bytes


def read_fragments(spark: SparkSession, path: str, delimiter: bytes) -> DataFrame:
    """Read the files under a path, split before every ``delimiter`` byte, as input for :func:`merge_fragments`.

    A leading UTF-8 byte order mark is dropped, as is a delimiter that is the last byte of a file.
    """
    reader = spark.read.format("text").options(
        encoding="ISO-8859-1", lineSep=delimiter.decode("latin-1")
    )
    return reader.load(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.concat(F.lit(delimiter), F.col("value").cast("binary")).alias("fragment"),
    )


def merge_fragments(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[FileBlock]:
    """Merge a partition's fragments into blocks of up to about ``block_bytes``. Larger fragments are not split."""
    chunks = (
        chunk
        for batch in batches
        if len(batch)
        for chunk in _iter_contiguous_chunks(batch, block_bytes)
    )
    for (file, file_size, range_start), range_chunks in groupby(chunks, itemgetter(0)):
        for block_index, (_, data) in enumerate(range_chunks):
            # Strip the prepended delimiter from a file's first line, which has none in the source.
            yield FileBlock(
                file,
                file_size,
                range_start,
                block_index,
                data[range_start == block_index == 0 :],
            )


def _iter_contiguous_chunks(
    batch: pa.RecordBatch, block_bytes: int
) -> Iterator[tuple[list, bytes]]:
    *metadata_columns, fragments = batch.columns
    fragments = fragments.cast(pa.large_binary())
    offsets = np.frombuffer(
        fragments.buffers()[1], np.int64, len(batch) + 1, 8 * fragments.offset
    )
    is_boundary = np.diff(offsets[:-1] // block_bytes) > 0
    for column in metadata_columns:
        is_boundary |= pc.not_equal(column[1:], column[:-1]).to_numpy(
            zero_copy_only=False
        )
    for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(batch)]):
        data = fragments.buffers()[2][offsets[start] : offsets[end]]
        yield [column[start].as_py() for column in metadata_columns], data.to_pybytes()
