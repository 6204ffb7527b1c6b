import math
from collections import Counter

import pytest
import regex

from rosterlens.llm import backoff
from rosterlens.llm.backoff import WORD_PATTERN, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    assign_doc_ids,
    random_text,
)

TEXTS = assign_doc_ids(
    *EDGE_CASE_TEXTS,
    *[random_text(seed % 30, 40, "ab") for seed in range(40)],
    random_text(0, 30_000, "abc"),
    "la " * 500,
)


def tokenize(text):
    return regex.findall(WORD_PATTERN, (text or "").lower())


def count_ngrams(text, order):
    words = tokenize(text)
    counts = Counter(
        tuple(words[i : i + n])
        for n in range(1, order + 1)
        for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def reference_score(text, counts, order):
    def score(ngram):
        if not ngram:
            return 1 / (counts[()] + 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score(ngram[1:])
        )

    words = tokenize(text)
    return sum(
        math.log10(score(tuple(words[max(end - order, 0) : end])))
        for end in range(1, len(words) + 1)
    )


@pytest.mark.parametrize("order, passes", [(1, 1), (3, 3), (4, 1)])
def test_leave_one_out_scores_match_reference(spark, as_on_a_cluster, order, passes):
    counts = sum((count_ngrams(text, order) for text in TEXTS.values()), Counter())
    expected = {
        doc_id: reference_score(text, counts - count_ngrams(text, order), order)
        for doc_id, text in TEXTS.items()
    }
    scores_df = score_documents(
        make_documents_df(spark, TEXTS), order=order, passes=passes
    )
    assert collect_by_id(scores_df, "log10_score") == pytest.approx(expected)
    assert collect_by_id(scores_df, "n_words") == {
        doc_id: len(tokenize(text)) for doc_id, text in TEXTS.items()
    }


def test_scores_with_separate_training_corpus_match_known_values(spark):
    train_df = make_documents_df(spark, {1: "a b c", 2: "A b d"})
    docs_df = make_documents_df(spark, {1: "a b c", 2: "d b c x", 3: None})
    scores = collect_by_id(
        score_documents(docs_df, train_df, passes=1), "log10_score", "perplexity"
    )
    assert scores[1] == pytest.approx((math.log10(2 / 6 * 2 / 2 * 1 / 2), 6 ** (1 / 3)))
    assert scores[2][0] == pytest.approx(
        math.log10(1 / 6 * (0.4 * 2 / 6) * (0.4 * 1 / 2) * (0.4**3 / 7))
    )
    assert scores[3] == (0, None)


def test_count_and_join_reuse_shuffle_exchange(spark, capsys):
    exploded_df = backoff._explode_ngrams(
        backoff._build_word_blocks(make_documents_df(spark, {1: "a b a b"})), 2, 0, 4, 4
    )
    joined_df = backoff._join_counts(
        exploded_df, backoff._count_table(exploded_df, min_count=2)
    )
    assert sorted(count for row in joined_df.collect() for count in row.counts) == [
        0,
        2,
        2,
        2,
    ]
    joined_df.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize("own_corpus", [True, False])
def test_salting_limits_hot_key_skew_without_changing_scores(
    spark, monkeypatch, own_corpus
):
    def count_table_spy(df, min_count):
        max_group_sizes.append(
            max(row["count"] for row in df.groupBy("bucket", "salt").count().collect())
        )
        return original_count_table(df, min_count)

    docs_df = make_documents_df(
        spark, {seed: f"the {random_text(seed, 20, 'ab')}" for seed in range(300)}
    )
    train_df = None if own_corpus else docs_df.filter("doc_id % 3 > 0")
    unsalted_scores = collect_by_id(
        score_documents(docs_df, train_df, passes=1), "log10_score"
    )

    original_count_table = backoff._count_table
    max_group_sizes = []
    for name, value in {
        "_BLOCK_WORDS": 10,
        "_BLOCKS_PER_SALT": 20,
        "_count_table": count_table_spy,
    }.items():
        monkeypatch.setattr(backoff, name, value)
    assert (
        collect_by_id(score_documents(docs_df, train_df, passes=1), "log10_score")
        == unsalted_scores
    )
    assert max(max_group_sizes) < 40
