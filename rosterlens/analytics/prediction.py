"""Models trained on historical sites to predict outcomes for later sites.

Input features are bucketed, so a single pass aggregates the sites into a much smaller table of weighted
samples. Training, scoring and evaluation all run on that table, and the scores are joined back to the
sites. Categorical features are hashed, which keeps the model size fixed regardless of how many offices
and ratings occur, and handles unseen categories.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import days_between, start_of_day
from rosterlens.functions.text import lower_case
from rosterlens.operators.frequencies import count_values
from rosterlens.operators.joins import join_null_safe
from rosterlens.schema import COHORT_KEYS
from rosterlens.sinks.partitions import (
    overwrite_and_read_partition,
    overwrite_partition,
)
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import checkpoint

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 2**12
_ENROLMENT_FEATURES = ("office", "team_size", "planned_months")
_METRICS_SCHEMA = "check_rows long, error_ratio double, auc double"

# A team size or planned duration outside these ranges is a typo or a placeholder, and is treated as missing.
_TEAM_SIZE_RANGE = (1, 50)
_DURATION_DAYS_RANGE = (1, 3 * 365)


@dataclass(frozen=True)
class Target:
    """A prediction target: its output column, SQL label expression (null if unknown) and input features."""

    output: str
    label: str
    inputs: tuple[str, ...]
    is_binary: bool = True


RECOGNITION = Target(
    output="probability",
    label="recognition_date IS NOT NULL",
    inputs=(*_ENROLMENT_FEATURES, "implementation", "likelihood"),
)
DROPOUT = Target(
    output="risk",
    label="CASE WHEN implementation = 'Dropout' THEN 1 WHEN implementation IN ('Yes', 'No') THEN 0 END",
    inputs=_ENROLMENT_FEATURES,
)
OVERRUN = Target(
    output="predicted_days",
    label="datediff(actual_end, planned_end)",
    inputs=(*_ENROLMENT_FEATURES, "implementation"),
    is_binary=False,
)


class ModelMetrics(NamedTuple):
    """Evaluation metrics on the holdout set.

    ``error_ratio`` is the model's error divided by that of a constant baseline: squared error with the
    training mean as the baseline for binary targets, otherwise absolute error with the training median.
    ``auc`` is the area under the ROC curve.
    """

    check_rows: int
    error_ratio: float | None
    auc: float | None = None


@dataclass(frozen=True)
class Forecast:
    """The scored sites from the training cutoff onwards, and the model's holdout metrics."""

    target: Target
    sites: DataFrame
    quality: ModelMetrics

    @property
    def scores(self) -> DataFrame:
        """The ``row_id`` and prediction columns only."""
        return self.sites.select("row_id", self.target.output)


def forecast(
    sites: DataFrame,
    target: Target,
    train_cutoff: date,
    holdout_cutoff: date,
    folder: str,
) -> Forecast:
    """Train on sites planned to end before ``train_cutoff``, and score all later sites with the saved model.

    Later sites planned to end before ``holdout_cutoff`` are old enough to have an outcome and form the holdout
    set, which is used only for evaluation. The model, scores and metrics are written to ``folder``.
    """
    is_past = F.col("planned_end") < start_of_day(train_cutoff)
    label = F.when(
        F.col("planned_end") < start_of_day(holdout_cutoff),
        F.expr(target.label).cast("double"),
    )
    sites = _add_bucketed_inputs(sites)
    samples = checkpoint(
        count_values(
            sites, is_past.alias("is_past"), *target.inputs, label.alias("label")
        )
    )
    train_df = samples.filter("is_past AND label IS NOT NULL")
    scoring_df = samples.filter("NOT is_past")

    _fit(train_df, target).write().overwrite().save(_model_path(folder, target))
    scores = _score(scoring_df.select(*target.inputs).distinct(), target, folder)
    scores = overwrite_and_read_partition(
        scores, f"{folder}/scores", "target", target.output
    )

    metrics = _evaluate_model(
        join_null_safe(scoring_df.dropna(subset="label"), scores, target.inputs),
        train_df,
        target,
    )
    log.info("quality of %s on the check rows: %s", target.output, metrics)
    metrics_df = create_literal_df(sites.sparkSession, [metrics], _METRICS_SCHEMA)
    overwrite_partition(
        metrics_df, f"{folder}/quality", "target", target.output, "json"
    )
    return Forecast(
        target, join_null_safe(sites.filter(~is_past), scores, target.inputs), metrics
    )


def projected_cohort_ends(
    sites: DataFrame, min_planned_end: date, folder: str
) -> DataFrame:
    """Return cohorts planned to end on or after ``min_planned_end``, with their latest predicted site end date.

    Aggregates cover all of a cohort's sites, even those planned to end earlier. ``folder`` must hold an overrun model.
    """
    scored = score_sites(
        sites.dropna(subset=COHORT_KEYS),
        OVERRUN,
        folder,
        keep=[*COHORT_KEYS, "planned_end", "actual_end"],
    )
    predicted_end = F.date_add(
        F.to_date("planned_end"), F.round(OVERRUN.output).cast("int")
    )
    cohorts = scored.groupBy(*COHORT_KEYS).agg(
        F.count("*").alias("site_count"),
        F.max("planned_end").alias("planned_end"),
        F.max(predicted_end).alias("projected_end"),
        F.max("actual_end").alias("actual_end"),
    )
    return cohorts.filter(F.col("planned_end") >= start_of_day(min_planned_end))


def score_sites(
    sites: DataFrame, target: Target, folder: str, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Score sites with the model saved by :func:`forecast`, returning the ``keep`` columns and the prediction."""
    samples = _add_bucketed_inputs(sites).select(
        *dict.fromkeys([*keep, *target.inputs])
    )
    return _score(samples, target, folder).select(*keep, target.output)


def _add_bucketed_inputs(sites: DataFrame) -> DataFrame:
    """Add integer ``team_size`` and ``planned_months``. Outlier team sizes and placeholder dates yield null."""
    participants = F.col("participants")
    duration_days = days_between("start_date", "planned_end")
    return sites.withColumns(
        {
            "team_size": F.when(
                participants.between(*_TEAM_SIZE_RANGE), participants.cast("int")
            ),
            "planned_months": F.when(
                duration_days.between(*_DURATION_DAYS_RANGE), F.ceil(duration_days / 30)
            ),
        }
    )


def _add_features(samples: DataFrame, target: Target) -> DataFrame:
    """Add a hashed feature vector of trimmed, lowercased strings and log-transformed numbers with null indicators."""
    features = {}
    for name, data_type in samples.select(*target.inputs).dtypes:
        if data_type == "string":
            features[f"folded_{name}"] = lower_case(F.trim(name))
        else:
            features |= {
                f"log_{name}": F.log(name),
                f"lacks_{name}": F.isnull(name).cast("double"),
            }
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(samples.withColumns(features))


def _fit(train_df: DataFrame, target: Target) -> Model:
    # Laplace smoothing: one null-input sample each for labels 0 and 1 keeps the fit defined on any training set.
    pseudo_samples = create_literal_df(
        train_df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, row_count long"
    )
    params = {"weightCol": "row_count", "regParam": 0.001, "tol": 0.001}
    estimator = (
        LogisticRegression(**params)
        if target.is_binary
        else LinearRegression(loss="huber", **params)
    )
    return estimator.fit(
        _add_features(
            train_df.unionByName(pseudo_samples, allowMissingColumns=True), target
        )
    )


def _model_path(folder: str, target: Target) -> str:
    return f"{folder}/model/target={target.output}"


def _score(samples: DataFrame, target: Target, folder: str) -> DataFrame:
    path = _model_path(folder, target)
    if target.is_binary:
        model = LogisticRegressionModel.load(path)
        prediction = vector_to_array(F.col("probability"))[1]
    else:
        model = LinearRegressionModel.load(path)
        prediction = F.col("prediction")
    return model.transform(_add_features(samples, target)).select(
        *samples.columns, prediction.alias(target.output)
    )


def _evaluate_model(
    holdout_df: DataFrame, train_df: DataFrame, target: Target
) -> ModelMetrics:
    label, weight = F.col("label"), F.col("row_count")
    baseline = (
        F.try_divide(F.sum(label * weight), F.sum(weight))
        if target.is_binary
        else F.percentile(label, 0.5, weight)
    )

    def total_error(prediction_col: str) -> Column:
        return F.sum(
            weight
            * F.abs(F.col(prediction_col) - label) ** (2 if target.is_binary else 1)
        )

    metrics_df = holdout_df.withColumn(
        "usual", train_df.select(baseline).scalar()
    ).select(
        F.coalesce(F.sum(weight), F.lit(0)),
        F.try_divide(total_error(target.output), total_error("usual")),
    )
    metrics = ModelMetrics(*metrics_df.first())
    if target.is_binary and metrics.check_rows:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=target.output, weightCol="row_count", numBins=0
        )
        return metrics._replace(auc=evaluator.evaluate(holdout_df))
    return metrics
