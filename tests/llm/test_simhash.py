import random

import numpy as np
import pytest
import xxhash

from rosterlens.llm.queries import near_duplicate_documents
from rosterlens.llm.simhash import group_fingerprints, group_near_duplicates
from rosterlens.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    load_sample_texts,
)
from tests.llm.graphs import min_reachable_ids


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
            for start in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    values = np.array(list(fingerprints.values()), np.uint64)
    return min_reachable_ids(
        list(fingerprints), np.bitwise_count(values[:, None] ^ values) <= max_distance
    )


def signed(value):
    return value - (value >> 63 << 64)


def test_edge_cases_and_near_duplicates_match_reference(spark):
    long_text = random_text(1, 20_000)
    texts = assign_doc_ids(
        *EDGE_CASE_TEXTS,
        "é",
        "A b C",
        "a B c d",
        long_text,
        long_text.upper(),
        long_text + " more",
        random_text(2, 300),
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups_df = group_near_duplicates(make_documents_df(spark, texts))
    assert collect_by_id(groups_df, "fingerprint") == {
        doc_id: signed(value) for doc_id, value in fingerprints.items()
    }
    assert collect_by_id(groups_df, "component_id") == reference_groups(fingerprints, 4)


@pytest.mark.parametrize(
    "max_distance, trie_rows", [(0, 10_000), (4, 10_000), (2, 40), (4, 60)]
)
def test_trie_join_matches_brute_force(spark, max_distance, trie_rows):
    rng = random.Random(max_distance)
    fingerprints = [rng.getrandbits(64) for _ in range(40)]
    # The masked fingerprints share two full bands, which skews them into a single trie.
    skew_mask = sum(1 << bit for bit in range(64) if bit % (max_distance + 2) > 1)
    fingerprints += [rng.getrandbits(64) & skew_mask for _ in range(60)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask & rng.choice([skew_mask, -1])
        )
    fingerprints_df = create_literal_df(
        spark, enumerate(map(signed, fingerprints)), "doc_id long, fingerprint long"
    )
    groups_df = group_fingerprints(fingerprints_df, max_distance, trie_rows)
    assert collect_by_id(groups_df, "component_id") == reference_groups(
        dict(enumerate(fingerprints)), max_distance
    )


def test_groups_match_reference_on_sample(spark, sample_dir, as_on_a_cluster):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in load_sample_texts(sample_dir).items()
    }
    groups = reference_groups(fingerprints, 4)
    expected = {
        doc_id: (f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        collect_by_id(
            near_duplicate_documents(spark, sample_dir), "fingerprint", "component_id"
        )
        == expected
    )
