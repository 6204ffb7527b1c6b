"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.arrays import split_batches, flatten
from rosterlens.llm.corpus import lower_ascii, select_texts
from rosterlens.llm.hamming_trie import MAX_TRIE_ROWS, link_fingerprints
from rosterlens.llm.staging import keep, scratch_tables
from rosterlens.operators.components import (
    add_component_aggregates,
    label_connected_components,
)
from rosterlens.operators.joins import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for the hashes to stay in the CPU cache while each of their 64 bits is counted.
_HASHES_PER_BLOCK = 50_000


def group_near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every document.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component. Texts with no words, including null
    texts, have fingerprint 0 and therefore fall into the same group.
    """
    return group_fingerprints(
        keep(fingerprint_documents(docs, shingle), "fingerprints"), max_distance
    )


def fingerprint_documents(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return ``doc_id`` and a 64-bit ``fingerprint``, with each bit set if over half of the shingle hashes have it set.

    A shingle is ``shingle`` consecutive words with A-Z lowercased, or all words if the text is shorter. Duplicate
    shingles are counted each time they occur. Shingles are hashed with XXH64 and seed 42.
    """

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *[F.get("words", start + offset) for offset in range(shingle)]
            )
        )

    words = F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(WORD_PATTERN), 0
    ).alias("words")
    shingle_starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - shingle, F.lit(0))
    )
    hashes = (
        F.when(F.size("words") > 0, F.transform(shingle_starts, hash_shingle))
        .otherwise(F.array())
        .alias("hashes")
    )
    hashed_docs = select_texts(docs).select("doc_id", words).select("doc_id", hashes)
    return hashed_docs.mapInArrow(_majority_bits, "doc_id long, fingerprint long")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, max_trie_rows: int = MAX_TRIE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized table of fingerprints, which are deduplicated for the trie join."""
    with scratch_tables(fingerprints.sparkSession, "simhash") as store:
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = link_fingerprints(
            distinct_fingerprints, max_distance, store, max_trie_rows
        )
        labelled = label_connected_components(
            distinct_fingerprints, "fingerprint", edges
        )
    components = add_component_aggregates(
        labelled, F.min("first_id").alias("component_id")
    )
    return join_lookup(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, "hashes", _HASHES_PER_BLOCK):
        hashes, offsets = flatten(block["hashes"])
        counts = np.diff(offsets)
        non_empty_rows = np.flatnonzero(counts)
        fingerprints = np.zeros(len(block), np.int64)
        for bit in range(64):
            bit_counts = np.add.reduceat((hashes >> bit) & 1, offsets[non_empty_rows])
            fingerprints[non_empty_rows] |= (
                2 * bit_counts > counts[non_empty_rows]
            ).astype(np.int64) << bit
        yield pa.record_batch({"doc_id": block["doc_id"], "fingerprint": fingerprints})
