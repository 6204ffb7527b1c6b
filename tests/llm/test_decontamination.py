import hashlib
import random
import re
from collections import defaultdict

import pytest

from rosterlens.llm import staging
from rosterlens.llm.decontamination import (
    find_phrases,
    measure_contamination,
    build_positional_index,
)
from rosterlens.llm.queries import contamination_report
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import write_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
    load_sample_texts,
    shuffle_bytes_written,
)
from tests.support.compare import collect_sorted


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(texts, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            ngram_index[tuple(words[start : start + 13])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids - {None}
        yield doc_id, (
            len(words),
            len(hit_positions),
            sorted(item_ids),
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [0, staging.BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)
def test_contamination_matches_reference(
    spark, as_on_a_cluster, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", broadcast_bytes)
    passage = random_text(1, 30).split()
    items = [
        (1, " ".join(passage)),
        (2, "É"),
        (10, "zz " * 15),
        (4, None),
        (5, "?!"),
        (None, "12, 34"),
        (7, "x y"),
    ]
    items += [items[0], (8, " ".join(passage[3:20]))]
    texts = assign_doc_ids(
        *EDGE_CASE_TEXTS,
        "é",
        ", ".join(passage).upper(),
        " ".join(passage[:12]),
        " ".join([*passage[:13], "break", *passage[14:]]),
        "x y " + "w " * 38,
        "x y " + "w " * 39,
        "y x",
        "zz " * 3000,
        random_text(2, 30_000) + " x-Y",
    )
    result_df = measure_contamination(
        make_documents_df(spark, texts),
        create_literal_df(spark, items, "item_id long, text string"),
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == dict(reference_contamination(texts, items))


@pytest.mark.parametrize("slop", [0, 2])
def test_finds_phrase_and_proximity_matches(spark, slop):
    rng = random.Random(slop)
    words_by_doc = {doc_id: rng.choices("aaabbcdefg", k=25) for doc_id in range(40)}
    phrases = [
        ["g"],
        ["a", "a"],
        ["a", "g", "b"],
        ["c", "a", "b", "a"],
        ["a", "absent"],
    ]
    expected = [
        (doc_id, start, phrase)
        for doc_id, words in words_by_doc.items()
        for phrase in phrases
        for start in range(len(words))
        if words[start] == phrase[0]
        and all(
            word in words[max(pos - slop, 0) : pos + slop + 1]
            for pos, word in enumerate(phrase, start)
        )
    ]
    docs_df = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    )
    phrases_df = create_literal_df(
        spark, [(phrase,) for phrase in phrases], "words array<string>"
    )
    assert collect_sorted(
        find_phrases(build_positional_index(docs_df), docs_df, phrases_df, slop)
    ) == sorted(expected)


def test_empty_benchmark_has_no_matches(spark):
    benchmark_df = create_literal_df(spark, [], "item_id long, text string")
    result_df = measure_contamination(
        make_documents_df(spark, {1: "a b"}), benchmark_df
    )
    assert collect_sorted(result_df) == [(1, 2, 0, [], False)]


def test_report_matches_reference_on_sample_data(spark, sample_dir):
    reference = reference_contamination(
        load_sample_texts(sample_dir),
        load_sample_texts(sample_dir, "benchmark", "item_id").items(),
    )
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, ids, contaminated) in reference
    }
    report_df = contamination_report(spark, sample_dir)
    assert collect_by_id(report_df, *report_df.columns[1:]) == expected
    assert any(row[-1] for row in expected.values())


def test_handles_long_fully_contaminated_texts(spark, as_on_a_cluster):
    items = [
        *[(seed, random_text(seed, 100)) for seed in range(200)],
        (200, "zz " * 13),
    ]
    texts = {
        1: " ".join(text for _, text in items[:200] * 10),
        2: "zz " * 200_000,
        3: random_text(-1, 50),
    }
    result_df = measure_contamination(
        make_documents_df(spark, texts),
        create_literal_df(spark, items, "item_id long, text string"),
    )
    assert collect_by_id(
        result_df, "n_words", "n_hit", "item_ids", "contaminated"
    ) == dict(reference_contamination(texts, items))


def test_clean_texts_and_common_words_are_not_shuffled(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(staging, "BROADCAST_BYTES", 0)
    texts = {
        seed: random_text(seed, 5000).replace(" a", " the a") for seed in range(150)
    }
    benchmark_df = create_literal_df(
        spark, [(1, "the xx the yy")], "item_id long, text string"
    )
    docs_df = write_table(
        make_documents_df(spark, texts | {-1: "The xx the yy"}), f"{tmp_path}/docs"
    )
    bytes_before = shuffle_bytes_written(spark)
    assert collect_sorted(
        measure_contamination(docs_df, benchmark_df).filter("contaminated"), "doc_id"
    ) == [(-1,)]
    assert shuffle_bytes_written(spark) - bytes_before < 0.02 * sum(
        map(len, texts.values())
    )
