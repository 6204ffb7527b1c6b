"""Hard negative mining for contrastive training: find rows with a different label that score just below a positive.

All rows are indexed once into cover trees of bounded size. Queries are broadcast in blocks of bounded size, so the
materialized index is never shuffled. Each task maintains a running top-k per query across its trees, which tightens
the pruning bounds, and only those top-k rows are merged. The search is exact.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.llm.arrays import split_batches, flatten
from rosterlens.llm.corpus import deduplicate_by_key
from rosterlens.llm.cover_tree import (
    NO_SCORE,
    CoverTree,
    QueryBatch,
    TopKSearch,
    build_tree,
)
from rosterlens.llm.staging import BROADCAST_BYTES, MaterializeFn, keep, scratch_tables
from rosterlens.operators.joins import union_all

# The inner product of two vectors whose squared norms are below this limit cannot overflow a long.
_MAX_SCORE = 2**62

_QUERY_BATCH_SIZE = 4096


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    tree_cells: int = 1 << 20,
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``embeddings`` is preprocessed by ``quantize``, and ``is_anchor`` is a predicate on its ``vec_id``. A row's score
    is its inner product with the anchor. Rows are ordered by descending score, then ascending id. An anchor's
    positives are the top ``n_positives`` other rows with the same label. The negatives for each positive are the top
    ``n_negatives`` rows with a different label that score within ``percent_range`` (inclusive) of the positive's
    score, ranked from 1. A positive scoring below 0 therefore has no negatives. Positives without negatives produce
    no rows, and an empty input produces an empty result.

    ``tree_cells`` is the approximate limit on vector components per tree, and ``block_bytes`` on the size of a query
    block. Neither affects the result.
    """
    with scratch_tables(embeddings.sparkSession, "hard-negatives") as store:
        vectors = store(quantize(embeddings, scale))
        search = partial(
            _search_top_k,
            store(build_index(vectors, tree_cells)),
            block_bytes=block_bytes,
            store=store,
        )
        anchors = vectors.filter(is_anchor)

        pos_filter = {
            "same_label": F.lit(True),
            "low": F.lit(-_MAX_SCORE),
            "high": F.lit(_MAX_SCORE),
        }
        positives = search(anchors.withColumns(pos_filter), n_positives)
        positives = positives.selectExpr(
            "vec_id", "found_id AS positive_id", "score AS positive_score"
        )

        low, high = (
            F.col("positive_score").cast("decimal(20)") * percent / 100
            for percent in percent_range
        )
        neg_filter = {
            "same_label": F.lit(False),
            "low": _clamp_score(F.ceil(low)),
            "high": _clamp_score(F.floor(high)),
        }
        neg_queries = (
            anchors.join(positives, "vec_id")
            .withColumns(neg_filter)
            .filter("low <= high")
        )
        negatives = search(neg_queries, n_negatives).selectExpr(
            "vec_id AS anchor_id",
            "positive_id",
            "rank",
            "found_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
        return keep(negatives, "hard-negatives")


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id``, a 64-bit hash of ``label``, and ``embedding`` as a ``vector`` of ``floor(scale * x)``.

    Other columns are ignored. A row is dropped if its id, label or embedding is null, if a component is null or not
    finite, or if the vector's norm is at least 2 ** 31, since its scores could overflow a long. Rows are deduplicated
    by id, keeping the greatest embedding. Shorter vectors, including empty ones, are treated as zero-padded.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale).alias(
        "scaled"
    )
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long"), "label", scaled
    ).dropna()
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = deduplicate_by_key(
        scaled_df.filter(squared_norm < _MAX_SCORE), "vec_id", "scaled"
    )
    return valid_df.select(
        "vec_id",
        F.xxhash64("label").alias("label"),
        F.transform("scaled", _floor).alias("vector"),
    )


def build_index(vectors: DataFrame, tree_cells: int = 1 << 20) -> DataFrame:
    """Build cover trees over the output of ``quantize``, returning one serialized ``tree`` per row.

    Range partitioning by label and id confines each label to a few trees, which queries for other labels can skip,
    while still splitting a skewed label across partitions.
    """

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in split_batches(batches, "vector", tree_cells):
            tree = build_tree(
                shard["vec_id"].to_numpy(),
                shard["label"].to_numpy(),
                _to_padded_matrix(shard["vector"]),
            )
            np.savez(buffer := io.BytesIO(), **tree._asdict())
            yield pa.record_batch({"tree": [buffer.getvalue()]})

    sort_cols = ["label", "vec_id"]
    return (
        vectors.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(build_trees, "tree binary")
    )


def _search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_bytes: int, store: MaterializeFn
) -> DataFrame:
    """Join each query to the ``found_id``, ``score`` and ``rank`` of its top ``k`` matches."""
    queries = store(queries.withColumn("query", F.monotonically_increasing_id()))
    estimated_bytes = (
        queries.agg(F.sum(8 * F.size("vector") + 16 * k + 64)).first()[0] or 1
    )
    n_blocks = math.ceil(estimated_bytes / block_bytes)
    search_inputs = queries.select(
        "query", "vec_id", "label", "same_label", "low", "high", "vector"
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "found_id")
    )

    def search_block(number: int) -> DataFrame:
        block_df = search_inputs.filter(
            F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == number
        )
        block = index.sparkSession.sparkContext.broadcast(block_df.toArrow())
        matches = index.mapInArrow(
            partial(_search_trees, block=block, k=k),
            "query long, found_id long, score long",
        )
        top_k = store(matches.withColumn("rank", rank).filter(F.col("rank") <= k))
        block.destroy()
        return top_k

    return queries.drop("vector").join(
        union_all(map(search_block, range(n_blocks))), "query"
    )


def _search_trees(
    trees: Iterator[pa.RecordBatch], block: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    def create_search(batch: pa.RecordBatch) -> TopKSearch:
        columns = [
            column.to_numpy(zero_copy_only=False) for column in batch.columns[1:-1]
        ]
        return TopKSearch(QueryBatch(*columns, _to_padded_matrix(batch["vector"])), k)

    batches = [
        batch
        for batch in block.value.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        if len(batch) and k
    ]
    searches = list(map(create_search, batches))
    for serialized in (serialized for batch in trees for serialized in batch["tree"]):
        tree = CoverTree(**np.load(io.BytesIO(serialized.as_py())))
        for search in searches:
            search.visit(tree)
    for batch, search in zip(batches, searches):
        is_match = search.scores != NO_SCORE
        query_ids = batch["query"].take(np.nonzero(is_match)[0])
        yield pa.record_batch(
            {
                "query": query_ids,
                "found_id": search.ids[is_match],
                "score": search.scores[is_match],
            }
        )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix, using the smallest dtype that fits their values."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros(
        (len(lengths), lengths.max()),
        np.min_scalar_type(-np.abs(values).max(initial=0) - 1),
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _floor(number: Column) -> Column:
    return F.floor(number)


def _clamp_score(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(-_MAX_SCORE)), F.lit(_MAX_SCORE)).cast(
        "long"
    )
