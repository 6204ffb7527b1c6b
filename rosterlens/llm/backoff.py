"""Document scoring with a stupid-backoff n-gram model (Brants et al., 2007), implemented as a join.

1. Each block of documents is exploded into its distinct n-grams, as 64-bit hashes, with their counts.
2. These counts are summed per n-gram into a count table, partitioned into buckets by hash.
3. The exploded n-grams are joined to the count table, bucket by bucket.
4. The joined counts are regrouped by block, where word scores are computed and summed per document.

Each row stores all n-grams of one block and bucket as arrays, which avoids most of the per-row shuffle overhead. An
n-gram appears once per block regardless of its frequency. If that is still too much for one task, the blocks are
*salted*: each salt is counted and joined separately, and only the per-salt subtotals are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import lower_case
from rosterlens.llm.arrays import (
    split_batches,
    extend_hashes,
    flatten,
    to_list_array,
    concat_ranges,
    run_offsets,
    value_counts,
)
from rosterlens.llm.corpus import select_texts
from rosterlens.llm.staging import keep, scratch_tables, get_shuffle_partitions
from rosterlens.operators.joins import union_all

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_BLOCK_WORDS = 1_000_000
_NGRAMS_PER_BUCKET = 1_000_000
_BLOCKS_PER_SALT = 100_000

_PARTITION_KEYS = ["bucket", "salt"]


def score_documents(
    docs: DataFrame,
    train: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score`` and ``perplexity`` for every document.

    Words are lowercased runs of letters and digits. A word scores count(context, word) / count(context) for the
    longest context that was seen with it, times ``backoff`` for each word dropped from the context. An unseen word
    backs off once more, to 1 / (training word count + 1). Contexts never cross document boundaries.

    Counts come from ``train``. If it is omitted, they come from ``docs`` with the scored document left out, since it
    would otherwise match all of its own n-grams. A document without words has score 0 and a null perplexity.

    The buckets are counted and joined over ``passes`` passes, which reduces scratch disk usage without changing results.
    """
    spark = docs.sparkSession
    leave_one_out = train is None
    with scratch_tables(spark, "backoff") as materialize:
        doc_blocks = materialize(_build_word_blocks(docs))
        train_blocks = (
            doc_blocks if leave_one_out else materialize(_build_word_blocks(train))
        )
        n_doc_words, n_train_words = (
            blocks.agg(F.sum("n_words")).first()[0] or 0
            for blocks in (doc_blocks, train_blocks)
        )
        per_pass = max(
            order * max(n_doc_words, n_train_words) // (passes * _NGRAMS_PER_BUCKET),
            2 * get_shuffle_partitions(spark),
        )
        salts = max(doc_blocks.count(), train_blocks.count()) // _BLOCKS_PER_SALT + 1

        joined = []
        for pass_idx in range(passes):
            explode = partial(
                _explode_ngrams,
                order=order,
                first=pass_idx * per_pass,
                count=per_pass,
                total=passes * per_pass,
            )
            exploded = explode(doc_blocks, salts=salts)
            # An n-gram that occurs once is in no other document, so its leave-one-out count would be zero anyway.
            train_ngrams, min_count = (
                (exploded, 2)
                if leave_one_out
                else (explode(train_blocks, salts=salts), 1)
            )
            count_table = (
                _count_table(train_ngrams, min_count)
                if salts == 1
                else _sum_counts_across_salts(exploded, train_ngrams, min_count)
            )
            joined.append(materialize(_join_counts(exploded, count_table)))

        def sum_scores(block: pa.Table, counts: pa.Table) -> pa.Table:
            return _sum_scores(
                block, counts, order, backoff, n_train_words, leave_one_out
            )

        cogrouped = doc_blocks.groupBy("block").cogroup(
            union_all(joined).groupBy("block")
        )
        scores = cogrouped.applyInArrow(
            sum_scores, "doc_id long, n_words long, log10_score double"
        )
        perplexity = F.pow(10.0, -F.try_divide("log10_score", "n_words"))
        return keep(scores, "backoff-scores").withColumn("perplexity", perplexity)


def _build_word_blocks(docs: DataFrame) -> DataFrame:
    """Return one row per block of whole documents, with compressed word hashes, keyed by its first ``doc_id``."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches, "words", _BLOCK_WORDS):
            words, offsets = flatten(block["words"])
            row_offsets = np.array([0, len(block)])
            doc_columns = {
                "doc_ids": to_list_array(block["doc_id"], row_offsets),
                "lengths": to_list_array(np.diff(offsets), row_offsets),
            }
            compressed = pa.compress(pa.py_buffer(words), "zstd", asbytes=True)
            yield pa.record_batch(
                {
                    "block": block["doc_id"][:1],
                    "n_words": [len(words)],
                    **doc_columns,
                    "words": [compressed],
                }
            )

    hashes = F.transform(
        F.regexp_extract_all(lower_case(F.col("text")), F.lit(WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )
    schema = "block long, n_words long, doc_ids array<long>, lengths array<long>, words binary"
    return (
        select_texts(docs)
        .select("doc_id", hashes.alias("words"))
        .mapInArrow(pack_blocks, schema)
    )


def _hash_ngrams(
    words: pa.BinaryScalar, lengths: pa.ListScalar, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the end positions and hashes of a block's n-grams, for each n from 1 to ``order``."""
    position = concat_ranges(0, lengths.values.to_numpy())
    hashes = unigrams = np.frombuffer(
        pa.decompress(words.as_buffer(), 8 * len(position), "zstd"), np.uint64
    )
    for context_length in range(order):
        if context_length:
            hashes = extend_hashes(np.roll(hashes, 1), unigrams)
        ends = np.flatnonzero(position >= context_length)
        yield ends, hashes[ends]


def _explode_ngrams(
    blocks: DataFrame, order: int, first: int, count: int, total: int, salts: int = 1
) -> DataFrame:
    """Explode each block into its distinct n-grams in ``count`` of the ``total`` buckets, which are equal hash ranges.

    The rows are repartitioned by bucket and salt here, so that the aggregation and the join share one shuffle.
    """
    bucket_width = (1 << 64) // total + 1
    min_hash = np.uint64(first * bucket_width)
    max_hash = np.uint64(min((first + count) * bucket_width, 1 << 64) - 1)

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, lengths in zip(*batch.columns):
                hashes_by_order = (
                    hashes for _, hashes in _hash_ngrams(words, lengths, order)
                )
                hashes_in_range = [
                    hashes.compress((hashes >= min_hash) & (hashes <= max_hash))
                    for hashes in hashes_by_order
                ]
                ngrams, counts = value_counts(np.concatenate(hashes_in_range))
                bucket = (ngrams // np.uint64(bucket_width)).view(np.int64)
                offsets = run_offsets(bucket)
                keys = {
                    "block": pa.repeat(block, len(offsets) - 1),
                    "bucket": bucket[offsets[:-1]],
                }
                arrays = {
                    "ngrams": to_list_array(ngrams.view(np.int64), offsets),
                    "counts": to_list_array(counts, offsets),
                }
                yield pa.record_batch(keys | arrays)

    schema = "block long, bucket long, ngrams array<long>, counts array<long>"
    exploded = blocks.select("block", "words", "lengths").mapInArrow(explode, schema)
    return exploded.withColumn(
        "salt", F.pmod(F.xxhash64("block"), F.lit(salts))
    ).repartition(*_PARTITION_KEYS)


def _count_table(exploded: DataFrame, min_count: int) -> DataFrame:
    """Return one row per bucket and salt, with its sorted n-grams and their counts summed over the salt's blocks."""

    def sum_counts(rows: pa.Table) -> pa.Table:
        ngrams, counts = (
            flatten(rows[name].combine_chunks())[0] for name in ("ngrams", "counts")
        )
        sort_idx = np.argsort(ngrams)
        starts = run_offsets(ngrams[sort_idx])[:-1]
        ngrams = ngrams[sort_idx[starts]]
        counts = np.add.reduceat(counts[sort_idx], starts)
        is_frequent = counts >= min_count
        row_offsets = np.array([0, is_frequent.sum()])
        arrays = {
            "ngrams": to_list_array(ngrams[is_frequent], row_offsets),
            "counts": to_list_array(counts[is_frequent], row_offsets),
        }
        return pa.table({name: rows[name][:1] for name in _PARTITION_KEYS} | arrays)

    schema = "bucket long, salt long, ngrams array<long>, counts array<long>"
    return exploded.groupBy(*_PARTITION_KEYS).applyInArrow(sum_counts, schema)


def _sum_counts_across_salts(
    exploded: DataFrame, train_ngrams: DataFrame, min_count: int
) -> DataFrame:
    """Build a count table of each salt's n-grams in ``exploded``, with counts summed over all training salts."""

    def aggregate_per_salt(df: DataFrame) -> DataFrame:
        return _count_table(df, min_count=1).withColumns(
            {"block": F.col("salt"), "salt": F.lit(0).cast("long")}
        )

    totals = _join_counts(
        aggregate_per_salt(exploded),
        _count_table(aggregate_per_salt(train_ngrams), min_count),
        "ngrams",
    )
    return totals.withColumnRenamed("block", "salt")


def _join_counts(
    exploded: DataFrame, count_table: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left-join counts on the n-gram, preserving array order and ``extra_columns``. Unmatched n-grams get 0."""
    output_columns = ["block", "bucket", *extra_columns]

    def look_up_counts(rows: pa.Table, lookup: pa.Table) -> pa.Table:
        ngrams, offsets = flatten(rows["ngrams"].combine_chunks())
        indices = pc.index_in(ngrams, lookup["ngrams"].combine_chunks().flatten())
        counts = lookup["counts"].combine_chunks().flatten().take(indices).fill_null(0)
        return rows.select(output_columns).append_column(
            "counts", to_list_array(counts, offsets)
        )

    cogrouped = exploded.groupBy(*_PARTITION_KEYS).cogroup(
        count_table.groupBy(*_PARTITION_KEYS)
    )
    return cogrouped.applyInArrow(
        look_up_counts, exploded.select(*output_columns, "counts").schema
    )


def _sum_scores(
    block: pa.Table,
    joined: pa.Table,
    order: int,
    backoff: float,
    n_train_words: int,
    leave_one_out: bool,
) -> pa.Table:
    lengths = block["lengths"][0].values.to_numpy()
    doc_idx = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    ends, hashes = zip(*_hash_ngrams(block["words"][0], block["lengths"][0], order))
    # Buckets are hash ranges, so sorting by bucket aligns the joined counts with the block's sorted distinct n-grams.
    distinct_ngrams = value_counts(np.concatenate(hashes))[0]
    totals = flatten(joined.sort_by("bucket")["counts"].combine_chunks())[0]

    context_counts = n_train_words - lengths[doc_idx] * leave_one_out
    scores = 1 / (context_counts + 1)
    for positions, ngrams in zip(ends, hashes):
        scores[positions] *= backoff
        sort_idx = np.argsort(ngrams)
        # Sorting by n-gram and then position makes each document's occurrences of an n-gram contiguous.
        occurrences = np.sort(
            np.searchsorted(distinct_ngrams, ngrams[sort_idx]) << 32
            | positions[sort_idx]
        )
        ngram_idx = occurrences >> 32
        positions = occurrences & 0xFFFFFFFF
        train_counts = totals[ngram_idx]
        if leave_one_out:
            in_doc_counts = np.diff(run_offsets(ngram_idx, doc_idx[positions]))
            train_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(len(doc_idx), np.int64)
        counts[positions] = train_counts
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        context_counts = np.roll(counts, 1)

    doc_scores = np.bincount(doc_idx, np.log10(scores), len(lengths)).astype(np.float64)
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "log10_score": doc_scores,
        }
    )
