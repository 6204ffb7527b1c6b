"""Split a file containing a single JSON array into its elements in parallel, regardless of line breaks.

A task doesn't know the nesting depth at the start of a block, or whether the block starts inside a string, so it
summarizes each block for both string states. A prefix scan over the summaries gives each block's actual parser state
and first element position. Blocks are then split independently, and only elements that span blocks are shuffled.

This module runs on executors and is pickled by value.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlens.session import register_pickle_by_value
from rosterlens.sources.file_blocks import BLOCK_ORDER, merge_fragments, read_fragments
from rosterlens.storage import measured

register_pickle_by_value(__name__)

_WHITESPACE = " \t\n\r"

# ``readings`` summarizes the structural characters (``marks``: brackets, braces and commas) for two cases: the block
# starts outside a string, or inside one.
_BLOCK_SUMMARY_SCHEMA = """
    file string, file_size long, range_start long, number long, data binary, size long, first int, last int,
    quotes long, readings array<struct<deeper: long, level: long, marks: long, commas: long>>
"""

# Use small row groups, with size checks from the first row, so that readers don't hold many blocks in memory.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


def read_array_elements(
    spark: SparkSession, path: str, block_bytes: int = 1 << 20
) -> DataFrame:
    """Return each element's 1-based ``position`` and unparsed ``text``, including surrounding whitespace.

    Raises ``ValueError`` eagerly unless the file contains exactly one complete array. Blocks are split at closing
    braces, so a task holds one block in memory, or the span between two closing braces if that is larger.
    """
    schema = StructType.fromDDL(_BLOCK_SUMMARY_SCHEMA)
    summarize = partial(
        _summarize_blocks, block_bytes=block_bytes, schema=to_arrow_schema(schema)
    )
    # Materialize the blocks, since a second scan may split the file into different byte ranges.
    blocks = measured(
        read_fragments(spark, path, b"}").mapInArrow(summarize, schema),
        **_BLOCK_WRITE_OPTIONS,
    )
    states = measured(_add_parser_states(blocks.drop("data")))
    n_elements = _count_elements(states, path)

    joined = blocks.join(states, list(BLOCK_ORDER)).select(
        *BLOCK_ORDER, "data", "in_string", "depth", "position"
    )
    ddl = "position long, range_start long, number long, text binary"
    inner, edges = (
        joined.mapInArrow(partial(_split_blocks, at_edges=at_edges), ddl)
        for at_edges in (False, True)
    )
    segments = F.sort_array(
        F.collect_list(
            F.struct(*BLOCK_ORDER, F.col("text").cast("string").alias("text"))
        )
    )
    reassembled = edges.groupBy("position").agg(
        F.array_join(segments["text"], "").alias("text")
    )
    reassembled = reassembled.where(F.col("position").between(1, n_elements))
    elements = inner.select("position", F.col("text").cast("string")).union(reassembled)
    # An empty array yields a single blank element, so filter it out.
    return (
        elements.where(F.col("text").rlike(f"[^{_WHITESPACE}]"))
        if n_elements == 1
        else elements
    )


def _add_parser_states(summaries: DataFrame) -> DataFrame:
    """Add each block's initial parser state and its ``cuts``: a summary of the top-level brackets and commas."""

    def sum_preceding(column: Column | str) -> Column:
        window = (
            Window.partitionBy("file")
            .orderBy(*BLOCK_ORDER)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    stats = F.col("readings")[F.col("in_string").cast("int")]
    min_depth = F.when(stats["marks"] > 0, F.col("depth") + stats["level"])
    return (
        summaries.withColumn("in_string", sum_preceding("quotes") % 2 == 1)
        .withColumns(
            {"depth": sum_preceding(stats["deeper"]), "deeper": stats["deeper"]}
        )
        .withColumns({"level": min_depth, "cuts": F.when(min_depth == 1, stats)})
        .withColumn("position", sum_preceding("cuts.marks"))
    )


def _count_elements(states: DataFrame, path: str) -> int:
    sort_key = F.when(F.col("first").isNotNull(), F.struct(*BLOCK_ORDER))
    has_trailing_brace = (F.max("file_size") - F.sum("size")).isin(1, 1 + len(BOM_UTF8))
    checks = {
        "is not a single file": F.count_distinct("file") <= 1,
        "does not begin with an array": F.min_by("first", sort_key) == ord("["),
        "is cut off": (F.sum("quotes") % 2 == 0) & (F.sum("deeper") <= 0),
        "goes on after its array": (F.min("level") == 1)
        & (F.sum("cuts.marks") - F.sum("cuts.commas") == 2),
        "does not end with its array": (F.max_by("last", sort_key) == ord("]"))
        & ~has_trailing_brace,
    }
    n_commas, *results = states.agg(F.sum("cuts.commas"), *checks.values()).first()
    for message, passed in zip(checks, results):
        if not passed:
            raise ValueError(f"{path} {message}")
    return n_commas + 1


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in merge_fragments(batches, block_bytes):
        _, chars, is_quoted, n_quotes = _find_structural_chars(block.data)
        stats = []
        for in_string in (False, True):
            unquoted_chars = chars[is_quoted == in_string]
            depths, depth_delta = _nesting_depths(unquoted_chars)
            min_depth = depths.min() if len(depths) else 0
            outermost_chars = unquoted_chars[depths == min_depth]
            n_commas = np.count_nonzero(outermost_chars == ord(","))
            stats.append(
                {
                    "deeper": depth_delta,
                    "level": min_depth,
                    "marks": len(outermost_chars),
                    "commas": n_commas,
                }
            )
        stripped = block.data.strip(_WHITESPACE.encode()) or [None]
        summary = {
            "size": len(block.data),
            "first": stripped[0],
            "last": stripped[-1],
            "quotes": n_quotes,
        }
        yield pa.RecordBatch.from_pylist(
            [{**block._asdict(), **summary, "readings": stats}], schema
        )


def _split_blocks(
    batches: Iterator[pa.RecordBatch], at_edges: bool
) -> Iterator[pa.RecordBatch]:
    """Split each block at its top-level delimiters.

    With ``at_edges``, yield the first and last segments, which may continue in adjacent blocks. Otherwise, yield the
    complete elements between them.
    """
    for row in (row for batch in batches for row in zip(*batch.columns)):
        *block_key, data, in_string, depth, position = (value.as_py() for value in row)
        offsets, chars, is_quoted, _ = _find_structural_chars(data)
        is_unquoted = is_quoted == in_string
        splits = offsets[is_unquoted][
            depth + _nesting_depths(chars[is_unquoted])[0] == 1
        ]
        # Slices alternate between segments (even indices) and delimiters (odd indices).
        bounds = np.concatenate(
            [[0], np.column_stack([splits, splits + 1]).ravel(), [len(data)]]
        ).astype(np.int32)
        slices = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        indices = np.unique([0, len(splits)]) if at_edges else np.arange(1, len(splits))
        columns = [
            position + indices,
            *(np.full(len(indices), value) for value in block_key),
            slices.take(2 * indices),
        ]
        yield pa.record_batch(columns, ["position", *BLOCK_ORDER, "text"])


def _find_structural_chars(
    data: bytes,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each structural character's offset, byte value and preceding quote parity, plus the total quote count."""
    # Escape sequences never span blocks, since a brace can't be escaped.
    masked = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(np.isin(np.arange(256), list(b'"[]{},'))[masked])
    is_quote = masked[offsets] == ord('"')
    char_offsets = offsets[~is_quote]
    return (
        char_offsets,
        masked[char_offsets],
        np.logical_xor.accumulate(is_quote)[~is_quote],
        np.count_nonzero(is_quote),
    )


def _nesting_depths(chars: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the depth of each structural character's array or object, and the final depth, starting from 0."""
    is_open = np.isin(chars, list(b"[{"))
    is_close = np.isin(chars, list(b"]}"))
    deltas = is_open.astype(np.int64) - is_close
    return deltas.cumsum() + is_close, deltas.sum()
