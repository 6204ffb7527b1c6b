import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterlens.llm import language, quality
from rosterlens.llm.corpus import is_held_out
from rosterlens.llm.language import fit_language_model, identify_languages
from rosterlens.llm.quality import fit_quality_model, score_quality
from rosterlens.llm.queries import document_languages, quality_scores, read_corpus_table
from rosterlens.sources.tables import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
)

# Synthetic languages. The first is written in two scripts.
ALPHABETS = [("one", "abcdef"), ("one", "абвгде"), ("two", "uvwxyz")]


def fraction_matching(df, condition):
    return df.agg(F.avg(F.expr(condition).cast("int"))).first()[0]


def test_language_accuracy_on_holdout_set(spark, sample_dir):
    holdout_df = (
        document_languages(spark, sample_dir)
        .join(read_corpus_table(spark, sample_dir), "doc_id")
        .filter("held_out")
    )
    assert (
        fraction_matching(holdout_df, "lang_pred = lang AND score BETWEEN 0 AND 1")
        >= 0.98
    )
    assert fraction_matching(holdout_df, "rejected") <= 0.06


def test_handles_multiple_scripts_unknown_languages_and_texts_without_letters(spark):
    rows = [
        (seed, random_text(seed, 80, letters), lang)
        for seed, (lang, letters) in enumerate(ALPHABETS * 40)
    ]
    rows += [(-1, None, "three"), (-2, "123", "three"), (-3, "ghi jkl", None)]
    labelled_df = create_literal_df(
        spark, rows, "doc_id long, text string, lang string"
    )
    model = fit_language_model(labelled_df, rows_per_language=30)
    languages = [row.lang for row in model.centroids.select("lang").collect()]
    assert set(languages) == {"one", "two"} and languages.count("one") > 1

    texts = [
        *[random_text(999, 150, letters) for _, letters in ALPHABETS],
        "ghi jkl mno wx",
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, dict(enumerate(texts))), model),
        "nearest",
        "language",
        "score",
    )
    assert [predictions[n][:2] for n in range(4)] == [
        ("one", "one"),
        ("one", "one"),
        ("two", "two"),
        ("two", "und"),
    ]
    for doc_id, text in enumerate(texts):
        assert (predictions[doc_id] == ("und", "und", 0)) == (
            not any(map(str.isalpha, text or ""))
        )


def test_quality_recall_on_holdout_set(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert (
        fraction_matching(scores_df.filter("held_out AND quality = 1"), "predicted = 1")
        >= 0.97
    )
    assert (
        fraction_matching(scores_df.filter("held_out AND quality = 0"), "predicted = 0")
        >= 0.8
    )


def test_quality_model_learns_word_order(spark):
    def make_text(seed):
        return (
            f"{random_text(seed, 20)} "
            + ("red green blue " if seed % 3 else "blue green red ")
            + random_text(-seed, 20)
        )

    labels = [
        *[(seed, int(seed % 3 > 0)) for seed in range(150)],
        (200, None),
        (201, 7),
        (None, 1),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, {seed: make_text(seed) for seed in range(240)})
    model = fit_quality_model(
        docs_df,
        create_literal_df(spark, labels, "doc_id long, quality int"),
        max_rows=120,
    )
    scores = collect_by_id(score_quality(docs_df, model), "score")
    assert all((score > 0.5) == (seed % 3 > 0) for seed, score in scores.items())

    edge_scores = collect_by_id(
        score_quality(
            make_documents_df(spark, dict(enumerate(EDGE_CASE_TEXTS))), model
        ),
        "score",
    )
    assert edge_scores[0] == edge_scores[1] == edge_scores[2] == edge_scores[
        3
    ] == 0 and all(0 <= score <= 1 for score in edge_scores.values())


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0.5), ([(1, 1), (2, 1), (2, 1)], 0.75), ([(1, 0), (2, 1)], 0.5)],
)
def test_falls_back_to_class_prior_with_too_few_labels(spark, labels, expected):
    docs_df = make_documents_df(spark, {1: "a", 2: None})
    model = fit_quality_model(
        docs_df, create_literal_df(spark, labels, "doc_id long, quality int")
    )
    assert collect_by_id(score_quality(docs_df, model), "score") == pytest.approx(
        {1: expected, 2: expected}
    )


def create_labelled_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_literal_df(
        spark, rows_with_ids, "doc_id long, lang string, text string"
    )


def test_cosine_similarities_match_reference_tf_idf(spark):
    def count_ngrams(text):
        padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        return Counter(
            padded[i : i + size]
            for size in (2, 3, 4)
            for i in range(len(padded) - size + 1)
        )

    def normalize(weights):
        norm = math.hypot(*weights.values())
        return Counter({ngram: weight / norm for ngram, weight in weights.items()})

    def vectorize(text):
        idf = {
            ngram: 1 + math.log((1 + len(rows)) / (1 + doc_freqs[ngram]))
            for ngram in count_ngrams(text)
        }
        return normalize(
            {
                ngram: (1 + math.log(count)) * idf[ngram]
                for ngram, count in count_ngrams(text).items()
            }
        )

    rows = [
        (lang, random_text(seed, 30, lang))
        for seed, lang in enumerate(["abc", "bcd"] * 6)
    ]
    doc_freqs = Counter(ngram for _, text in rows for ngram in count_ngrams(text))
    centroids = {
        lang: normalize(
            sum(
                (vectorize(text) for doc_lang, text in rows if doc_lang == lang),
                Counter(),
            )
        )
        for lang, _ in rows
    }
    # Only the end of the long text is in the second language.
    texts = {
        1: "Abc, CAB! 12 cd",
        2: random_text(99, 40, "abcd"),
        3: "aa " * 300_000 + random_text(98, 300, "bcd"),
    }

    model = fit_language_model(
        create_labelled_df(spark, rows), centroids_per_language=1, feature_bits=22
    )
    predictions = collect_by_id(
        identify_languages(make_documents_df(spark, texts), model), "score", "nearest"
    )
    for doc_id, weights in zip(texts, map(vectorize, texts.values())):
        similarities = [
            (sum(centroids[lang][ngram] * weights[ngram] for ngram in weights), lang)
            for lang in centroids
        ]
        assert predictions[doc_id] == pytest.approx(max(similarities), abs=1e-4)
    assert predictions[3][1] == "bcd"


def test_scales_to_300_languages(spark):
    alphabets = {
        f"l{n:03}": "".join(map(chr, range(0x4E00 + 6 * n, 0x4E06 + 6 * n)))
        for n in range(300)
    }
    rows = [
        (lang, random_text(seed, 40, letters))
        for lang, letters in alphabets.items()
        for seed in (1, 2)
    ]
    texts = {
        doc_id: random_text(3, 40, letters)
        for doc_id, letters in enumerate(alphabets.values())
    }
    predictions_df = identify_languages(
        make_documents_df(spark, texts),
        fit_language_model(create_labelled_df(spark, rows)),
    )
    assert collect_by_id(predictions_df, "nearest") == dict(enumerate(alphabets))


@pytest.mark.parametrize("group_bytes", [1, language.GROUP_BYTES])
def test_language_ties_break_alphabetically(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(language, "GROUP_BYTES", group_bytes)
    model = fit_language_model(
        create_labelled_df(spark, [("c", "same"), ("b", "same"), ("a", "other")])
    )
    assert collect_by_id(
        identify_languages(make_documents_df(spark, {1: "same", 2: "zzz"}), model),
        "nearest",
    ) == {1: "b", 2: "a"}


def test_nbsvm_matches_reference_log_ratios_and_minimizes_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-4)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 2000)
    rng = np.random.default_rng(0)
    is_positive = np.arange(60) % 3 > 0
    features = rng.random((60, 12)) < np.where(
        is_positive[:, None], np.linspace(0.3, 0.7, 12), np.linspace(0.7, 0.3, 12)
    )
    model = quality._fit_nbsvm(
        list(map(np.flatnonzero, features)), is_positive, cost=1.0
    )

    totals = [features[mask].sum() + 1 for mask in (is_positive, ~is_positive)]
    pos_freqs, neg_freqs = (
        features[mask].sum(axis=0) / n + 1 / min(totals)
        for mask, n in zip((is_positive, ~is_positive), totals)
    )
    log_ratios = np.log(pos_freqs / neg_freqs)
    assert (
        model.squares[:12] == pytest.approx(log_ratios**2, abs=1e-5)
        and not model.squares[12:].any()
    )

    scaled = (
        features
        * log_ratios
        / np.linalg.norm(features * log_ratios, axis=1, keepdims=True)
    )
    signed = np.column_stack([scaled, np.ones(60)]) * (2 * is_positive[:, None] - 1)
    costs = np.where(is_positive, 0.75, 1.5)
    expected_weights = np.zeros(13)
    for step in range(1, 50_000):
        expected_weights -= (
            expected_weights - (costs * (signed @ expected_weights < 1)) @ signed
        ) / step
    assert np.append(model.weights[:12] / log_ratios, model.bias) == pytest.approx(
        expected_weights, abs=0.01
    )


def test_holdout_labels_do_not_leak_into_results(spark, sample_dir, tmp_path):
    label_overrides = {
        "documents": ("lang", F.lit("other")),
        "labels": ("quality", 1 - F.col("quality")),
    }
    for table, (col_name, replacement) in label_overrides.items():
        df = read_corpus_table(spark, sample_dir, table)
        modified_col = F.when(is_held_out(), replacement).otherwise(F.col(col_name))
        df.withColumn(col_name, modified_col).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for query in (document_languages, quality_scores):
        assert sorted(query(spark, str(tmp_path)).collect()) == sorted(
            query(spark, sample_dir).collect()
        )
