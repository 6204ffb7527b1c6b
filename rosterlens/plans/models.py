"""Predictions for sites with a planned end in July 2024 or later, from models trained on earlier sites."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import prediction
from rosterlens.sources.tables import read_roster
from rosterlens.storage import new_temp_path

TRAIN_CUTOFF = date(2024, 7, 1)
VALIDATION_CUTOFF = date(2025, 7, 1)


def predict_recognition(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Predict the probability of recognition for each post-cutoff site."""
    return _forecast(spark, data_dir, prediction.RECOGNITION, folder).scores


def predict_dropout(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Predict the dropout risk for each post-cutoff site, using features available at enrolment."""
    return _forecast(spark, data_dir, prediction.DROPOUT, folder).scores


def predict_overrun(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Predict how many days each post-cutoff site will overrun its planned end."""
    return _forecast(spark, data_dir, prediction.OVERRUN, folder).scores


def projected_cohort_ends(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Project the end date of each post-cutoff cohort's timeline bar from its sites' predicted overruns."""
    folder = folder or new_temp_path(spark, "model")
    _forecast(spark, data_dir, prediction.OVERRUN, folder)
    return prediction.projected_cohort_ends(
        read_roster(spark, data_dir), TRAIN_CUTOFF, folder
    )


def _forecast(
    spark: SparkSession, data_dir: str, target: prediction.Target, folder: str
) -> prediction.Forecast:
    sites_df = read_roster(spark, data_dir)
    folder = folder or new_temp_path(spark, "model")
    return prediction.forecast(
        sites_df, target, TRAIN_CUTOFF, VALIDATION_CUTOFF, folder
    )
