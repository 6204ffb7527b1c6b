"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of hashed token n-grams. Each binary feature is scaled by its log-count ratio
between good and bad texts, and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al., 2008).

Alongside the final classifier, one cross-validation model is fitted per fold, each in its own task. Their out-of-fold
margins are used to calibrate the classifier's margin into a probability (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_row_arrays,
    extend_hashes,
    returns_memory,
    value_counts,
)
from rosterlens.llm.corpus import deduplicate_by_key, select_texts
from rosterlens.llm.staging import keep

# A token is a word, a run of symbols or a line break.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]+|\n"

FEATURE_BITS = 20

_MAX_NGRAM = 3
_MAX_EPOCHS = 40
_TOLERANCE = 0.05

_FIT_RESULT_SCHEMA = """
    fold long, weights array<float>, squares array<float>, bias double, margins array<double>, good array<boolean>
"""


@dataclass(frozen=True)
class QualityModel:
    """The log-odds that a text is good are ``bias + sum(weights) / sqrt(sum(squares))`` over its features.

    Blank texts have no usable features and are assigned ``blank_score``.
    """

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    blank_score: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return self.bias + self.weights[features].sum() / (
            np.sqrt(self.squares[features].sum()) or 1.0
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 10_000,
    cost: float = 1.0,
    n_folds: int = 4,
) -> QualityModel:
    """Fit a model on the documents that ``labels`` (``doc_id`` and the label column) marks as 1 (good) or 0 (bad).

    At most ``max_rows`` documents are sampled, by a hash of the id. Other label values, including null, are ignored,
    and a document with both labels counts as good. With fewer than two examples of either class, the model scores
    every text with the smoothed fraction of good examples, which is 0.5 when there are no labels.
    """
    texts = select_texts(docs)
    valid_labels = labels.filter(F.col(label).isin(0, 1)).select(
        "doc_id", (F.col(label) == 1).alias("good")
    )
    valid_labels = deduplicate_by_key(valid_labels, value="good").join(
        texts, "doc_id", "semi"
    )
    sample = keep(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows), "quality-sample"
    )
    n_good, n_rows = sample.agg(F.count_if("good"), F.count("*")).first()
    if min(n_good, n_rows - n_good) < 2:
        zeros = np.zeros(1 << FEATURE_BITS, np.float32)
        prior = (n_good + 1) / (n_rows + 2)
        return QualityModel(
            zeros, zeros, float(np.log(prior / (1 - prior))), blank_score=prior
        )

    @returns_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _fit_fold(pa.Table.from_batches(batches), n_folds, cost).to_batches()

    # The last fold index holds out no rows, so its task trains the final model on the full sample.
    fold = F.explode(F.sequence(F.lit(0), F.lit(n_folds)))
    examples = _hash_tokens(texts.join(F.broadcast(sample), "doc_id")).withColumn(
        "fold", fold
    )
    results = (
        examples.repartitionById(n_folds + 1, "fold")
        .mapInArrow(fit_partition, _FIT_RESULT_SCHEMA)
        .toArrow()
        .sort_by("fold")
    )

    margins, good = (
        results[name].combine_chunks().flatten().to_numpy(False)
        for name in ("margins", "good")
    )
    slope, intercept = _fit_platt_scaling(margins, good)
    weights, squares = (
        results[name][n_folds].values.to_numpy() for name in ("weights", "squares")
    )
    return QualityModel(
        slope * weights, squares, slope * results["bias"][n_folds].as_py() + intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability that the document is good. Long texts are not truncated.

    Null, empty and whitespace-only texts score 0, unless there were too few labels to train the model.
    """

    @returns_memory
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = [
                model.margin(_extract_features(tokens))
                for tokens in to_row_arrays(batch["tokens"])
            ]
            scores = np.where(
                batch["is_blank"],
                model.blank_score,
                _sigmoid(np.array(margins, np.float64)),
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    texts = select_texts(docs).withColumn("is_blank", ~F.col("text").rlike(r"(?U)\S"))
    return _hash_tokens(texts).mapInArrow(score_partition, "doc_id long, score double")


def _hash_tokens(texts: DataFrame) -> DataFrame:
    hashes = F.transform(
        F.regexp_extract_all("text", F.lit(TOKEN_PATTERN), 0),
        lambda token: F.hash(token),
    )
    return texts.withColumn("tokens", hashes).drop("text")


def _extract_features(tokens: np.ndarray) -> np.ndarray:
    """Return a text's distinct feature indices. Any token equal to the previous one maps to a shared repeat marker."""
    unigrams = (tokens.astype(np.uint64) | np.uint64(1 << 32)) * np.uint64(
        GOLDEN_RATIO_64
    )
    unigrams[1:][tokens[1:] == tokens[:-1]] = GOLDEN_RATIO_64
    ngrams = [unigrams]
    for size in range(1, _MAX_NGRAM):
        ngrams.append(extend_hashes(ngrams[-1][:-1], unigrams[size:]))
    return value_counts(
        (np.concatenate(ngrams) >> (64 - FEATURE_BITS)).astype(np.int32)
    )[0]


def _fit_fold(examples: pa.Table, n_folds: int, cost: float) -> pa.Table:
    """Return the fold's out-of-fold margins or, for the last fold index, the model trained on all rows."""
    fold, examples = examples["fold"][0].as_py(), examples.sort_by(
        [("good", "ascending"), ("doc_id", "ascending")]
    )
    features = [
        _extract_features(tokens)
        for tokens in to_row_arrays(examples["tokens"].combine_chunks())
    ]
    good = examples["good"].to_numpy()
    is_holdout = np.arange(len(examples)) % n_folds == fold
    model = _fit_nbsvm(list(compress(features, ~is_holdout)), good[~is_holdout], cost)
    margins = np.array(
        [model.margin(row) for row in compress(features, is_holdout)], np.float64
    )
    n_weights = None if fold == n_folds else 0
    model_cols = {
        "weights": [model.weights[:n_weights]],
        "squares": [model.squares[:n_weights]],
        "bias": [model.bias],
    }
    return pa.table(
        {"fold": [fold], **model_cols, "margins": [margins], "good": [good[is_holdout]]}
    )


def _fit_nbsvm(
    features: list[np.ndarray], good: np.ndarray, cost: float
) -> QualityModel:
    ratios = _log_count_ratios(features, good)
    signs = np.where(good, 1.0, -1.0).tolist()
    # Use balanced class weights so that each class contributes half of the loss, however rare it is.
    upper_bounds = (
        cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    ).tolist()
    vectors = [
        scaled / (np.linalg.norm(scaled) or 1.0)
        for scaled in map(ratios.take, features)
    ]

    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    duals = [0.0] * len(good)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for row in rng.permutation(len(good)).tolist():
            gradient = (
                signs[row] * (float(weights.take(features[row]) @ vectors[row]) + bias)
                - 1
            )
            # The second derivative is 2: the squared norm of the unit vector plus that of the bias feature.
            step = (
                min(max(duals[row] - gradient / 2, 0.0), upper_bounds[row]) - duals[row]
            )
            if step:
                duals[row] += step
                weights[features[row]] += step * signs[row] * vectors[row]
                bias += step * signs[row]
                max_step = max(max_step, abs(step))
        if 2 * max_step < _TOLERANCE:
            break
    return QualityModel(weights * ratios, np.square(ratios), bias)


def _log_count_ratios(features: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in good texts to that in bad texts.

    Smoothing is proportional to each class's size, so unseen features get a log ratio of 0.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for row, is_good in zip(features, good.tolist()):
        counts[int(is_good)][row] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    bad_freqs, good_freqs = counts / totals + 1 / totals.min()
    return np.log(good_freqs / bad_freqs)


def _fit_platt_scaling(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression on the margins. Label smoothing keeps both finite."""
    targets = np.where(
        good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    # A small sample can produce a negative slope, which would invert the ranking.
    return (
        (float(coefs[0]), float(coefs[1]))
        if coefs[0] > 0
        else (1.0, float(np.log(good.sum() / (~good).sum())))
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
