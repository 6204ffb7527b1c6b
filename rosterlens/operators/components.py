"""Connected components by randomised contraction.

Each iteration draws new random ranks, relabels every node with the lowest-ranked node it is known to be
connected to, and drops the resulting self-loops. This removes a constant fraction of the nodes for any
graph shape, so even a long chain takes a logarithmic number of iterations (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020). Each task contracts whole paths among
its local edges rather than single edges, which saves most of those iterations.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.operators.joins import join_lookup
from rosterlens.session import register_pickle_by_value
from rosterlens.storage import checkpoint, scratch_folder, write_table

register_pickle_by_value(__name__)

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at once.
_BATCHES_PER_BLOCK = 100


def build_edges_by_key(df: DataFrame, node_col: str, keys: Sequence[str]) -> DataFrame:
    """Return edges ``a``, ``b`` connecting all nodes that share a key, as a star graph per key rather than all pairs."""
    hubs_df = df.groupBy(*keys).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_last")
    )
    shared_keys_df = hubs_df.filter(F.col("a") != F.col("_last")).drop("_last")
    return join_lookup(df, shared_keys_df, keys).select("a", F.col(node_col).alias("b"))


def label_connected_components(
    nodes_df: DataFrame, node_col: str, edges_df: DataFrame
) -> DataFrame:
    """Add a ``component`` label that two nodes share if and only if a path of edges ``a``, ``b`` connects them."""
    with scratch_folder(nodes_df.sparkSession, "components") as scratch_dir:
        label_mappings = []
        while True:
            iteration = len(label_mappings)
            # Unlike a checkpoint, a written table gives the planner accurate size statistics.
            edges_df = write_table(
                _deduplicate_edges(edges_df), f"{scratch_dir}/edges_{iteration}"
            )
            if edges_df.isEmpty():
                break
            label_mappings.append(
                write_table(
                    _choose_labels(edges_df, seed=iteration),
                    f"{scratch_dir}/names_{iteration}",
                )
            )
            edges_df = _relabel_nodes(
                _relabel_nodes(edges_df, "a", label_mappings[-1]),
                "b",
                label_mappings[-1],
            )

        labelled_df = nodes_df.withColumn("component", F.col(node_col))
        if label_mappings:
            final_labels_df = label_mappings.pop()
            for mapping_df in reversed(label_mappings):
                final_labels_df = _relabel_nodes(mapping_df, "name", final_labels_df)
            labelled_df = _relabel_nodes(labelled_df, "component", final_labels_df)
        return checkpoint(labelled_df)


def add_component_aggregates(labelled_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Join per-component aggregates onto every node without shuffling a whole component to one task."""
    return join_lookup(
        labelled_df, labelled_df.groupBy("component").agg(*aggregates), ["component"]
    )


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.select(
        F.col("node").alias(column), F.col("name").alias("_new")
    )
    relabelled_df = df.join(lookup_df, column, "left").withColumn(
        column, F.coalesce("_new", column)
    )
    return relabelled_df.select(*df.columns)


def _choose_labels(edges_df: DataFrame, seed: int) -> DataFrame:
    """Return one row per ``node`` with its new label in ``name``, which is a node of the same component."""
    node_type = edges_df.schema["a"].dataType.simpleString()
    ranked_df = edges_df.withColumns(
        {f"{endpoint}_rank": F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab"}
    )
    candidates_df = ranked_df.mapInArrow(
        _propose_labels, f"node {node_type}, name {node_type}, rank long"
    )
    return candidates_df.groupBy("node").agg(F.min_by("name", "rank").alias("name"))


def _propose_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node in a block of edges, yield the lowest-ranked node reachable within that block."""
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in "ab" for batch in block]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        node_indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(nodes), np.int64)
        ranks[node_indices] = np.concatenate(
            [batch[f"{endpoint}_rank"] for endpoint in "ab" for batch in block]
        )

        rank_order = np.argsort(ranks)
        a, b = np.split(np.argsort(rank_order)[node_indices], 2)
        labels = rank_order[min_component_labels(a, b, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "name": nodes.take(labels),
                "rank": ranks[labels],
            }
        )


def min_component_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Label each of ``count`` nodes, indexed from 0, with the smallest node index in its connected component."""
    parent = np.arange(count)
    while (is_unmerged := parent[a] != parent[b]).any():
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    return parent
