import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterlens.llm import repeats
from rosterlens.llm.queries import repeat_report
from rosterlens.llm.repeats import remove_repeats
from rosterlens.llm.suffix_arrays import permuted_lcp, build_suffix_array
from rosterlens.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    load_sample_texts,
)


def reference_remove_repeats(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, (
            len(data),
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removal_mask) if not is_removed
            ),
        )


def assert_suffix_array_and_lcp(symbols):
    data = bytes([*symbols, 0])
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(text).tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([data[left:], data[right:]]))
        for left, right in zip(expected, expected[1:])
    ]
    assert permuted_lcp(text, np.array(expected))[expected].tolist() == [
        0,
        *expected_lcp,
    ]


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_suffix_array_with_small_inputs(symbols, n_repeats):
    assert_suffix_array_and_lcp(symbols * n_repeats)


@pytest.mark.parametrize("alphabet", [1, 2, 9])
def test_suffix_array_with_large_buckets(alphabet):
    symbols = random.Random(alphabet).choices(range(1, alphabet + 1), k=2500)
    assert_suffix_array_and_lcp(symbols + symbols[:700])


def test_suffix_array_with_large_alphabet():
    text = np.append(np.random.default_rng(0).choice([1, 2, 70_000, 70_001], 3000), 0)
    assert build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:].tolist()
    )


def test_suffix_array_with_common_prefixes_spanning_many_machine_words():
    rng = random.Random(3)
    substrings = [
        [
            1,
            *[9] * rng.choice([6, 7, 30, 31]),
            *[rng.randint(2, 4)] * rng.choice([1, 20]),
        ]
        for _ in range(60)
    ]
    assert_suffix_array_and_lcp(
        [symbol for substring in substrings for symbol in substring] + [255] * 40
    )


@pytest.mark.parametrize("window, crowd", [(100, 2000), (100, 2), (8, 5), (1, 1)])
def test_remove_repeats_matches_reference(spark, as_on_a_cluster, window, crowd):
    rng = random.Random(window)
    source = random_text(1, 400, "abcdéf😀")
    snippets = [
        source[(start := rng.randrange(1500)) : start + rng.randint(20, 200)]
        for _ in range(150)
    ]
    edge_text = random_text(2, 100)
    texts = assign_doc_ids(
        *EDGE_CASE_TEXTS,
        *["|".join(rng.sample(snippets, 3)) for _ in range(60)],
        *[
            edge_text[:99],
            edge_text[:99],
            edge_text[:100],
            edge_text[:100],
            edge_text[50:130],
            edge_text[130:210],
            edge_text[50:210],
        ],
        *[
            "q" * 101,
            "r" * 100,
            "xyz" * 20_000,
            random_text(3, 20_000),
            random_text(3, 20_000)[30_000:70_000],
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = collect_by_id(
            remove_repeats(make_documents_df(spark, texts), window, crowd),
            "n_bytes",
            "spans",
            "kept",
        )
    assert actual == dict(reference_remove_repeats(texts, window))


def test_detects_internal_and_partial_repeats_in_merged_duplicates(
    spark, as_on_a_cluster
):
    unquoted_text = random_text(4, 200)
    quoted_text = random_text(5, 200)
    periodic_texts = [
        (random_text(period, 40)[:period] * 120)[: 100 + period]
        for period in (1, 7, 30, 68)
    ]
    texts = assign_doc_ids(
        *[unquoted_text, quoted_text, *periodic_texts] * 3, f"<{quoted_text[300:401]}>"
    )
    actual = collect_by_id(
        remove_repeats(make_documents_df(spark, texts)), "n_bytes", "spans", "kept"
    )
    assert actual == dict(reference_remove_repeats(texts, 100))


def test_result_is_independent_of_hash_batch_boundaries(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_WINDOWS_AT_ONCE", 300)
    source = random_text(8, 600)
    rng = random.Random(8)
    sizes = rng.choices([1, 19, 20, 21, 60, 900], k=80)
    texts = assign_doc_ids(
        *[source[(start := rng.randrange(1500)) : start + size] for size in sizes]
    )
    actual = collect_by_id(
        remove_repeats(make_documents_df(spark, texts), 20), "n_bytes", "spans", "kept"
    )
    assert actual == dict(reference_remove_repeats(texts, 20))


def test_finds_no_repeats_when_lcp_is_zero(spark, monkeypatch):
    monkeypatch.setattr(
        repeats, "permuted_lcp", lambda text, suffixes: np.zeros(len(text), int)
    )
    docs_df = make_documents_df(spark, assign_doc_ids(*[random_text(6, 2000)] * 5))
    assert set(collect_by_id(remove_repeats(docs_df), "kept").values()) == {
        random_text(6, 2000).encode()
    }


def test_handles_duplicates_exceeding_shard_size(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_SHARD_BYTES", 3000)
    texts = assign_doc_ids(*[f"{i % 7} {random_text(7, 300)} {i}" for i in range(40)])
    actual = collect_by_id(
        remove_repeats(make_documents_df(spark, texts), crowd=20),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == dict(reference_remove_repeats(texts, 100))


def test_repeat_report_matches_reference_on_sample(spark, sample_dir):
    expected = {
        doc_id: (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, kept_bytes) in reference_remove_repeats(
            load_sample_texts(sample_dir), 100
        )
    }
    assert (
        collect_by_id(
            repeat_report(spark, sample_dir),
            "n_bytes",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
