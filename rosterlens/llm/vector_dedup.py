"""Near-duplicate clustering of embeddings with multi-probe lattice LSH.

In each hash table, a vector is indexed in its home cell and probes that cell and a few neighbouring ones. Probing
(query) vectors are compared with indexed vectors by exact cosine similarity. Exact duplicates are merged first, and
skewed cells are split into tiles of bounded size. Each tile emits link counts and a spanning forest, so the pairs of
a large cluster are never materialized.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.arrays import (
    flatten,
    to_list_array,
    run_offsets,
    align_batches_by_key,
)
from rosterlens.llm.corpus import deduplicate_by_key
from rosterlens.llm.lattice import LatticeHash
from rosterlens.llm.staging import (
    MaterializeFn,
    cluster_by_keys,
    keep,
    scratch_tables,
    prefilter_by_key,
)
from rosterlens.operators.components import (
    add_component_aggregates,
    label_connected_components,
    min_component_labels,
)
from rosterlens.operators.joins import join_lookup

_LATTICE_BATCH_SIZE = 20_000


def group_similar_vectors(
    vectors_df: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    lattice: LatticeHash | None = None,
    tile_rows: int = 256,
    sample_rows: int = 1000,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, returning ``vec_id``, ``n_links`` and ``component_id`` for each.

    Vectors that collide in a cell are linked if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest id in the connected component.

    By default, the lattice is tuned to the row count and to the pairwise distances in a sample of ``sample_rows``
    vectors. Recall is about 99.9% for pairs right at the threshold, and higher for more similar pairs.

    Vectors are compared only if they have the same dimension and, if ``within`` is given, the same value in that
    column. A row has no links if that value is null, or its vector is null, zero or has a null or non-finite element.
    Rows with a null id are dropped, and duplicate ids keep the greatest vector. ``tile_rows`` bounds the number of
    query and indexed vectors per tile, and does not affect the result for a fixed lattice.
    """
    scope = F.col(within) if within else F.lit(0)
    # Floats are upcast only inside tasks, which halves the shuffle size.
    embedding_type = (
        "array<float>"
        if ("embedding", "array<float>") in vectors_df.dtypes
        else "array<double>"
    )
    input_df = vectors_df.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(embedding_type),
        scope.alias("scope"),
    )
    input_df = deduplicate_by_key(input_df, "vec_id", "embedding")
    # A 128-bit fingerprint identifies exact duplicates without shuffling the vectors again.
    fingerprint = F.struct(
        *[
            F.xxhash64(F.lit(half), "scope", "embedding").alias(half)
            for half in ("high", "low")
        ]
    )
    valid_df = input_df.filter(
        F.col("scope").isNotNull() & _is_finite_nonzero(F.col("embedding"))
    ).withColumn("name", fingerprint)
    max_distance = math.sqrt(max(2 - 2 * min_cosine, 1e-6))
    lattice = lattice or LatticeHash().tuned(
        input_df.count(),
        _sample_distances(valid_df, sample_rows) / max_distance,
        tile_rows,
    )

    with scratch_tables(vectors_df.sparkSession, "vector-groups") as store:
        distinct_df = valid_df.groupBy(
            "name", F.xxhash64("scope", F.size("embedding")).alias("scope")
        ).agg(
            F.min("vec_id").alias("point"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        points_df = store(
            _add_lsh_cells(cluster_by_keys(distinct_df, "point"), lattice, max_distance)
        )
        # Within a tile, cell keys only matter for similar pairs, so 32-bit hashes are enough.
        payload_df = points_df.drop("name").withColumn(
            "cells", F.transform("cells", lambda cell: F.hash(cell))
        )
        tile_members_df = _assign_tiles(points_df, lattice, tile_rows, store).join(
            payload_df, "point"
        )
        matches_df = cluster_by_keys(tile_members_df, "tile").mapInArrow(
            lambda batches: _compare_tiles(batches, lattice, min_cosine),
            "a long, b long, links long",
        )
        edges_df = store(matches_df)

        degrees_df = edges_df.groupBy(F.col("a").alias("point")).agg(
            F.sum("links").alias("links")
        )
        n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
        nodes_df = points_df.join(degrees_df, "point", "left").select(
            "name", "point", n_links
        )
        components_df = add_component_aggregates(
            label_connected_components(nodes_df, "point", edges_df),
            F.min("point").alias("component_id"),
        )
        labelled_df = join_lookup(
            valid_df.select("vec_id", "name"), components_df, ["name"]
        )
        defaults = {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
        }
        result_df = (
            input_df.select("vec_id")
            .join(labelled_df, "vec_id", "left")
            .withColumns(defaults)
        )
        return keep(result_df.select("vec_id", *defaults), "vector-groups")


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _sample_distances(valid_df: DataFrame, n_rows: int) -> np.ndarray:
    """Return pairwise distances of a normalized sample, with infinity for pairs that differ in scope or dimension."""
    sample_df = valid_df.orderBy(F.xxhash64("vec_id")).limit(n_rows)
    by_scope = defaultdict(list)
    for scope, embedding in sample_df.select(
        F.xxhash64("scope", F.size("embedding")), "embedding"
    ).collect():
        by_scope[scope].append(embedding)
    normalized = [_l2_normalize(np.array(vectors)) for vectors in by_scope.values()]
    cosines = np.concatenate(
        [
            [],
            *(
                (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)]
                for matrix in normalized
            ),
        ]
    )
    cross_scope_distances = np.full(
        math.comb(sum(map(len, normalized)), 2) - len(cosines), np.inf
    )
    return np.append(np.sqrt(np.maximum(2 - 2 * cosines, 0)), cross_scope_distances)


def _add_lsh_cells(
    points_df: DataFrame, lattice: LatticeHash, max_distance: float
) -> DataFrame:
    """Add ``cells``: the keys of the home and neighbouring cells in each hash table, salted by scope."""
    chunk_size = _LATTICE_BATCH_SIZE // (lattice.tables * lattice.blocks) + 1

    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                for chunk in pa.table(batch.filter(dims == dim)).to_batches(chunk_size):
                    cells = lattice.cells(
                        _l2_normalize(flatten(chunk["embedding"])[0].reshape(-1, dim)),
                        max_distance,
                    )
                    keys = (
                        cells.reshape(len(chunk), -1)
                        + chunk["scope"].to_numpy()[:, None]
                    )
                    yield chunk.append_column(
                        "cells",
                        to_list_array(
                            keys.ravel(), keys.shape[1] * np.arange(len(chunk) + 1)
                        ),
                    )

    return points_df.mapInArrow(
        add_cells, points_df.withColumn("cells", F.lit(None).cast("array<long>")).schema
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, dividing by its largest magnitude first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def _assign_tiles(
    points_df: DataFrame, lattice: LatticeHash, tile_rows: int, store: MaterializeFn
) -> DataFrame:
    """Return each ``point``'s tiles with their ``table`` and its roles: query (``visits``) and indexed (``resides``).

    Each cell is a grid of tiles, with query vectors hash-partitioned across rows and indexed vectors across columns.
    Cells with no candidate pairs are pruned before any embeddings are shuffled.
    """
    slots_df = points_df.select("point", F.posexplode("cells").alias("slot", "cell"))
    cells_per_table = lattice.probes + 1
    probes_df = slots_df.selectExpr(
        "point",
        "cell",
        f"slot DIV {cells_per_table} AS table",
        f"slot % {cells_per_table} = 0 AS own",
    )
    cell_sizes_df = probes_df.groupBy("cell").agg(
        F.count("*").alias("visitors"), F.count_if("own").alias("residents")
    )
    height, width = (
        F.ceil(F.col(count_col) / tile_rows) for count_col in ("visitors", "residents")
    )
    grids_df = cell_sizes_df.filter("visitors > 1 AND residents > 0").select(
        "cell", height.alias("height"), width.alias("width")
    )
    grids_df = store(grids_df)

    def build_assignment(row: Column, column: Column) -> Column:
        tile = F.xxhash64("cell", "table", row, column).alias("tile")
        is_indexed = F.col("own") & (column == point_column)
        return F.struct(
            tile, (row == point_row).alias("visits"), is_indexed.alias("resides")
        )

    point_row, point_column = (
        F.pmod(F.xxhash64("point"), size_col) for size_col in ("height", "width")
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("width") - 1),
        lambda column: build_assignment(point_row, column),
    )
    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("height") - 1),
        lambda row: build_assignment(row, point_column),
    )
    assignments = F.when(
        F.col("own"),
        F.concat(row_tiles, F.filter(column_tiles, lambda tile: ~tile["visits"])),
    )
    candidates_df = prefilter_by_key(probes_df, grids_df, "cell").join(grids_df, "cell")
    return candidates_df.select(
        "point", "table", F.inline(assignments.otherwise(row_tiles))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], lattice: LatticeHash, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """For each point ``a`` with new links in a tile, yield the link count and its component's root ``b`` there."""
    for batch in align_batches_by_key(batches, "tile"):
        tile, table, point, copies, scope, is_query, is_indexed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (
                "tile",
                "table",
                "point",
                "copies",
                "scope",
                "visits",
                "resides",
            )
        )
        values, offsets = flatten(batch["embedding"])
        cells = flatten(batch["cells"])[0].reshape(len(batch), lattice.tables, -1)
        link_counts = np.zeros(len(batch), np.int64)
        root = np.arange(len(batch))
        for start, end in pairwise(run_offsets(tile, scope)):
            vectors = _l2_normalize(
                values[offsets[start] : offsets[end]].reshape(end - start, -1)
            )
            a = start + np.flatnonzero(is_query[start:end])
            b = start + np.flatnonzero(is_indexed[start:end])
            is_match = vectors[a - start] @ vectors[b - start].T >= min_cosine
            # Count a pair only in the first table where it collides. If each probes the other, the lower id is the query.
            is_match &= (point[a, None] < point[b]) | ~_probe_mask(
                cells[b, table[start]], cells[a, table[start]]
            ).T
            for earlier_table in range(table[start]):
                if not is_match.any():
                    break
                a_cells = cells[a, earlier_table]
                b_cells = cells[b, earlier_table]
                is_match &= ~(
                    _probe_mask(a_cells, b_cells) | _probe_mask(b_cells, a_cells).T
                )
            if is_match.any():
                link_counts[a] += is_match @ copies[b]
                link_counts[b] += copies[a] @ is_match
                a_matches, b_matches = np.nonzero(is_match)
                root[start:end] = start + min_component_labels(
                    a[a_matches] - start, b[b_matches] - start, end - start
                )
        yield pa.record_batch(
            {"a": point, "b": point[root], "links": link_counts}
        ).filter(link_counts > 0)


def _probe_mask(query_cells: np.ndarray, indexed_cells: np.ndarray) -> np.ndarray:
    """Return a mask of whether each query vector probes each indexed vector's home cell in one hash table."""
    return (query_cells[:, :, None] == indexed_cells[:, 0]).any(axis=1)
