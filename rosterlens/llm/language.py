"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed byte n-grams. Each language has several
centroids, fitted by spherical k-means, to cover its different scripts, topics and registers. A text is assigned the
language of the centroid with the highest cosine similarity, and is rejected if that similarity is below a threshold
learned from the language's training texts.

The centroids are materialized as a table and sent to executors in groups of bounded size, so their number is unlimited.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.arrays import GOLDEN_RATIO_64, value_counts
from rosterlens.llm.corpus import select_texts
from rosterlens.llm.staging import broadcast_if_small, keep
from rosterlens.operators.joins import union_all
from rosterlens.operators.numbering import add_row_numbers

UNDETERMINED_LANGUAGE = "und"

# Maximum size in bytes of the centroid group used in a single pass over the texts.
GROUP_BYTES = 64 << 20

_K_MEANS_ITERATIONS = 8

# Map non-letter ASCII characters to spaces so that they act only as word separators.
_LETTER_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids, each with a 1-based ``number``, ``lang``, ``min_cosine``, ``features`` and ``weights``."""

    idf: np.ndarray
    centroids: DataFrame


def fit_language_model(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    rows_per_language: int = 2000,
    feature_bits: int = 16,
    reject_fraction: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of documents with a non-null language and at least one letter.

    Document frequencies are computed over all such documents. Each language's centroids are fitted in a single task
    on a sample of at most ``rows_per_language`` texts. The threshold is set to reject the least similar
    ``reject_fraction`` of that sample.
    """
    train_df = select_texts(labelled_docs, "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    lang_counts = keep(train_df.groupBy("lang").count(), "language-sizes")
    idf = _compute_idf(
        train_df, lang_counts.agg(F.sum("count")).first()[0] or 0, 1 << feature_bits
    )

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by([("draw", "ascending"), ("doc_id", "ascending")])[
            "text"
        ][:rows_per_language]
        centroids, cosines = _spherical_k_means(
            [_tfidf_vector(text.as_py(), idf) for text in texts],
            len(idf),
            centroids_per_language,
        )
        lang_fields = {
            "lang": sample["lang"][0].as_py(),
            "min_cosine": float(np.quantile(cosines, reject_fraction)),
        }
        sparse = [
            {"features": np.flatnonzero(weights), "weights": weights[weights != 0]}
            for weights in centroids.T
        ]
        return pa.Table.from_pylist([lang_fields | centroid for centroid in sparse])

    # Downsample each language first, with some headroom, so a skewed language is not shuffled in full to one task.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    keyed_df = train_df.withColumn("draw", sample_key).join(
        broadcast_if_small(lang_counts, F.octet_length("lang") + 48), "lang"
    )
    samples = keyed_df.filter(
        F.col("draw") < 1.25 * rows_per_language / F.col("count")
    ).groupBy("lang")
    centroids_df = samples.applyInArrow(
        fit_centroids,
        "lang string, min_cosine double, features array<long>, weights array<float>",
    )
    return LanguageModel(
        idf,
        keep(
            add_row_numbers(keep(centroids_df, "centroids"), ["lang"], "number"),
            "centroids",
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``nearest`` (a language), ``score`` (its cosine similarity) and ``language`` per document.

    ``language`` is the nearest language, or ``und`` if the score is below its threshold. Ties are broken
    alphabetically. Both columns are ``und``, with score 0, if the text is null or has no letters, or if the model has
    no centroids. All n-grams are used; long texts are not truncated.
    """
    texts = select_texts(docs).withColumn("has_letter", _has_letter())
    n_centroids = model.centroids.count()
    group_size = max(GROUP_BYTES // model.idf.nbytes, 1)
    nearest_by_group = (
        _find_nearest_centroid(
            texts,
            model.idf,
            model.centroids.filter(
                F.col("number").between(start + 1, start + group_size)
            ),
        )
        for start in range(0, n_centroids or 1, group_size)
    )
    if n_centroids <= group_size:
        [classified] = nearest_by_group
    else:
        candidates = union_all(
            [keep(nearest, "nearest-languages") for nearest in nearest_by_group]
        )
        best = F.min_by(F.struct("*"), F.struct(-F.col("score"), "nearest")).alias(
            "best"
        )
        classified = candidates.groupBy("doc_id").agg(best).select("best.*")
    has_letter = F.col("has_letter")
    nearest = F.col("nearest")
    return classified.select(
        "doc_id",
        F.when(has_letter, nearest).otherwise(UNDETERMINED_LANGUAGE).alias("nearest"),
        F.when(has_letter, F.col("score")).otherwise(0.0).alias("score"),
        F.when(has_letter & F.col("accepted"), nearest)
        .otherwise(UNDETERMINED_LANGUAGE)
        .alias("language"),
    )


def _find_nearest_centroid(
    texts: DataFrame, idf: np.ndarray, centroid_group: DataFrame
) -> DataFrame:
    """Find each text's nearest centroid within one group of centroids."""
    table = centroid_group.toArrow().sort_by("number")
    centroids = np.zeros((len(idf), max(len(table), 1)), np.float32)
    for column, (features, weights) in enumerate(
        zip(table["features"], table["weights"])
    ):
        centroids[features.values.to_numpy(), column] = weights.values.to_numpy()
    languages = table["lang"].to_pylist() or [UNDETERMINED_LANGUAGE]
    min_cosines = table["min_cosine"].to_pylist() or [1]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cosines = np.array(
                [
                    _cosine_similarities(_tfidf_vector(text.as_py(), idf), centroids)
                    for text in batch["text"]
                ]
            )
            best_idx = cosines.argmax(axis=1)
            score = cosines.max(axis=1).clip(0, 1).astype(np.float64)
            result_cols = [
                pa.array(languages).take(best_idx),
                score,
                score >= np.take(min_cosines, best_idx) - 1e-6,
            ]
            names = ["doc_id", "has_letter", "nearest", "score", "accepted"]
            yield pa.record_batch(
                [batch["doc_id"], batch["has_letter"], *result_cols], names
            )

    return texts.mapInArrow(
        classify,
        "doc_id long, has_letter boolean, nearest string, score double, accepted boolean",
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _ngram_counts(text: str, n_features: int) -> SparseVector:
    """Return the hashed feature indices of a text's 2- to 4-byte n-grams, and their counts."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    ngrams = text_bytes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(
        np.uint32
    )
    all_ngrams = []
    for size in range(2, 5):
        ngrams = ngrams[:-1] << 8 | text_bytes[size - 1 :]
        all_ngrams.append(ngrams)
    return value_counts(
        np.concatenate(all_ngrams) * np.uint32(GOLDEN_RATIO_64 >> 32)
        >> (33 - n_features.bit_length())
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseVector:
    features, counts = _ngram_counts(text, len(idf))
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _compute_idf(docs: DataFrame, n_docs: int, n_features: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_features, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[_ngram_counts(text.as_py(), n_features)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["texts"].to_numpy(), n_features
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _spherical_k_means(
    vectors: list[SparseVector], n_features: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means and return the non-empty clusters' centroids and each vector's highest cosine similarity.

    Clusters are initialized round-robin. Similarities are leave-one-out: each vector is excluded from its own
    centroid, so that it is scored like an unseen text.
    """
    nearest = np.arange(len(vectors)) % k
    for _ in range(_K_MEANS_ITERATIONS):
        clusters, assignments = np.unique(nearest, return_inverse=True)
        sums = np.zeros((len(clusters), n_features), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster][features] += weights
        norms = np.linalg.norm(sums, axis=1)
        centroids = np.ascontiguousarray(sums.T / norms)
        cosines = np.array(
            [_cosine_similarities(vector, centroids) for vector in vectors]
        )
        nearest = cosines.argmax(axis=1)

    assigned_idx = (np.arange(len(vectors)), assignments)
    norm = norms[assignments]
    dot_product = cosines[assigned_idx] * norm
    cosines[assigned_idx] = (dot_product - 1) / np.sqrt(
        np.maximum(norm**2 - 2 * dot_product + 1, 1)
    )
    return centroids, cosines.max(axis=1)
