"""Flat token files: the raw token ids of many documents, each followed by a separator id, with no index.

Token counting splits the files into blocks that are scanned independently. A document can span many blocks, so its
start offset and document number come from cumulative window aggregates over one summary row per block.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlens.llm.arrays import to_list_array
from rosterlens.llm.staging import keep
from rosterlens.sources.file_blocks import BLOCK_ORDER, merge_fragments, read_fragments
from rosterlens.storage import exists

_BLOCK_KEYS = ["file", *BLOCK_ORDER]
_ID_BYTES = 8


def write_token_files(
    df: DataFrame,
    path: str,
    separator: int,
    dtype: str = "<u2",
    partition_by: list[str] | None = None,
) -> None:
    """Write the ``ids`` column from ``tokens.tokenize`` to new flat files. Null ids become an empty document.

    The text writer passes bytes through unchanged, ends each row with the separator and uses Spark's commit protocol.
    """
    line_sep = np.array(separator, dtype).tobytes().decode("latin-1")
    raw_df = df.select(
        F.coalesce("ids", F.lit(b"")).cast("string"), *partition_by or []
    )
    raw_df.write.format("text").options(encoding="ISO-8859-1", lineSep=line_sep).save(
        path, partitionBy=partition_by
    )


def write_token_corpus(
    df: DataFrame, path: str, separator: int, dtype: str = "<u2"
) -> None:
    """Write token files under ``kind=tokens``, each with a sidecar file of the same name under ``kind=doc_ids``.

    Sidecars list only document ids. One task writes both files, so they stay aligned under any partitioning.
    """
    payloads = {
        "tokens": F.col("ids"),
        "doc_ids": F.unhex(F.lpad(F.hex("doc_id"), 2 * _ID_BYTES, "0")),
    }
    records = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), ids.alias("ids"))
            for kind, ids in payloads.items()
        ]
    )
    exploded_df = df.withColumn("place", F.monotonically_increasing_id()).select(
        "place", F.inline(records)
    )
    write_token_files(
        exploded_df.sortWithinPartitions("kind", "place"),
        path,
        separator,
        dtype,
        partition_by=["kind"],
    )


def count_corpus_tokens(
    spark: SparkSession, path: str, separator: int, dtype: str = "<u2"
) -> DataFrame:
    """Run ``count_tokens`` on the output of ``write_token_corpus`` and prepend a ``doc_id`` column."""
    # An empty corpus has neither partition directory.
    tokens_path, doc_ids_path = (
        f"{path}/kind={kind}" for kind in ("tokens", "doc_ids")
    )
    tokens_path, doc_ids_path = (
        (tokens_path, doc_ids_path) if exists(spark, tokens_path) else (path, path)
    )

    def decode_doc_id(position: Column) -> Column:
        return F.conv(
            F.hex(F.substr("content", position, F.lit(_ID_BYTES))), 16, -10
        ).cast("long")

    id_positions = F.sequence(
        F.lit(1), F.length("content"), F.lit(_ID_BYTES + np.dtype(dtype).itemsize)
    )
    ids = F.posexplode(F.transform(id_positions, decode_doc_id)).alias(
        "number", "doc_id"
    )
    doc_ids_df = (
        spark.read.format("binaryFile")
        .load(doc_ids_path)
        .select(F.substring_index("path", "/", -1).alias("name"), ids)
    )
    counts_df = count_tokens(spark, tokens_path, separator, dtype)
    keyed_df = counts_df.withColumn("name", F.substring_index("file", "/", -1))
    return keyed_df.join(doc_ids_df, ["name", "number"], "left").select(
        "doc_id", *counts_df.columns
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Return one row per document under ``path``: ``file``, ``number``, ``start``, ``n_tokens``, ``terminated``.

    ``number`` and ``start`` are the zero-based document index and token offset within the file. ``n_tokens`` excludes
    the separator, so consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false. Empty files yield no rows; compressed files and files truncated mid-id
    raise an error. Spark reads the files by byte range, so any file size works on any file system it supports.
    """
    token_bytes = np.dtype(dtype).itemsize
    offsets_df = keep(
        _find_separator_offsets(
            spark, path, np.array(separator, dtype), block_tokens * token_bytes
        ),
        "token-blocks",
    )
    blocks_df = keep(_find_document_ends(offsets_df, token_bytes), "token-ends")

    cumulative_df = blocks_df.select(
        *_BLOCK_KEYS,
        F.coalesce(F.sum("n_ends").over(_preceding_blocks_window()), F.lit(0)).alias(
            "first_number"
        ),
        F.coalesce(F.max("last_end").over(_preceding_blocks_window()), F.lit(-1)).alias(
            "end_before"
        ),
    )
    start = F.col("span.previous") + 1
    spans = F.arrays_zip(
        F.col("ends").alias("end"),
        F.array_prepend("ends", F.col("end_before")).alias("previous"),
    )
    spans_df = blocks_df.join(cumulative_df, _BLOCK_KEYS).select(
        "*", F.posexplode(spans).alias("place", "span")
    )
    return spans_df.filter(F.col("place") < F.col("n_ends")).select(
        F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))).alias("file"),
        (F.col("first_number") + F.col("place")).alias("number"),
        start.alias("start"),
        (F.col("span.end") - start).alias("n_tokens"),
        (F.col("span.end") < F.col("file_tokens")).alias("terminated"),
    )


def _find_separator_offsets(
    spark: SparkSession, path: str, separator: np.ndarray, block_bytes: int
) -> DataFrame:
    """Return one row per block with the block-relative byte ``offsets`` of all separator matches, aligned or not."""
    pattern = separator.tobytes()
    token_bytes = separator.itemsize
    # Blocks start at this byte. Prefer the separator's first byte, which occurs in every document; using any of its
    # other bytes would split the separator.
    delimiter = next(
        byte
        for byte in (pattern[0], *range(1, 256))
        if byte not in (pattern[1:] or pattern)
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *metadata, data in merge_fragments(batches, block_bytes):
            file, file_size, range_start, block_index = metadata
            if file_size % token_bytes:
                raise ValueError(f"{file} ends inside a token id")
            # The reader strips leading ids that look like a BOM. If there were none, negative offsets are dropped later.
            bom = BOM_UTF8 if range_start == block_index == 0 else b""
            padded, offsets = memoryview(bom + data), []
            for shift in range(token_bytes):
                ids = np.frombuffer(
                    padded[shift:], separator.dtype, len(padded[shift:]) // token_bytes
                )
                offsets.append(
                    np.flatnonzero(ids == separator) * token_bytes + shift - len(bom)
                )
            offsets = np.sort(np.concatenate(offsets))
            columns = [
                *([value] for value in metadata),
                [len(data)],
                to_list_array(offsets, np.array([0, len(offsets)])),
            ]
            yield pa.record_batch(
                columns, ["file", "file_size", *BLOCK_ORDER, "size", "offsets"]
            )

    schema = "file string, file_size long, range_start long, number long, size long, offsets array<long>"
    return read_fragments(spark, path, bytes([delimiter])).mapInArrow(
        scan_blocks, schema
    )


def _find_document_ends(offsets_df: DataFrame, token_bytes: int) -> DataFrame:
    """Compute each block's ``ends``: the file-level token offsets of its separators, plus EOF if unterminated."""
    file_window = Window.partitionBy("file")
    missing_bytes = F.col("file_size") - F.sum("size").over(file_window)
    read_error = F.raise_error(
        F.concat("file", F.lit(" is compressed, or changed while it was read"))
    )
    bom_bytes = (
        F.when(missing_bytes.isin(0, 1), 0)
        .when((missing_bytes - len(BOM_UTF8)).isin(0, 1), len(BOM_UTF8))
        .otherwise(read_error)
    )
    positions_df = offsets_df.select(
        *_BLOCK_KEYS,
        (
            bom_bytes
            + F.coalesce(F.sum("size").over(_preceding_blocks_window()), F.lit(0))
        ).alias("first_byte"),
        F.lead("size")
        .over(file_window.orderBy(*BLOCK_ORDER))
        .isNull()
        .alias("is_last"),
    )
    file_offsets = F.transform("offsets", lambda offset: F.col("first_byte") + offset)
    aligned_offsets = F.filter(
        file_offsets, lambda offset: (offset >= 0) & (offset % token_bytes == 0)
    )
    blocks_df = offsets_df.join(positions_df, _BLOCK_KEYS).select(
        *_BLOCK_KEYS,
        "is_last",
        F.expr(f"file_size DIV {token_bytes}").alias("file_tokens"),
        F.transform(
            aligned_offsets,
            lambda offset: F.call_function("div", offset, F.lit(token_bytes)),
        ).alias("ends"),
    )
    is_unterminated = F.col("is_last") & ~F.array_contains(
        "ends", F.col("file_tokens") - 1
    )
    ends_df = blocks_df.withColumn(
        "ends",
        F.array_compact(
            F.array_append("ends", F.when(is_unterminated, F.col("file_tokens")))
        ),
    )
    return ends_df.withColumns(
        {"n_ends": F.size("ends"), "last_end": F.array_max("ends")}
    ).drop("is_last")


def _preceding_blocks_window() -> WindowSpec:
    return (
        Window.partitionBy("file")
        .orderBy(*BLOCK_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
