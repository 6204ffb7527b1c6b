"""Programme performance metrics by quarter, office, coach and cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import coaches, outcomes, quarters, reach
from rosterlens.period import Period
from rosterlens.plans.inputs import PROGRAMME_PERIOD, RUN_DATE
from rosterlens.sources.tables import read_roster
from rosterlens.storage import new_temp_path


def backfill_quarter_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PROGRAMME_PERIOD,
    folder: str = "",
) -> DataFrame:
    """Backfill the office summary for every quarter in the period, each under its own period key."""
    return quarters.backfill_summaries(
        read_roster(spark, data_dir), period, folder or new_temp_path(spark, "backfill")
    )


def running_by_quarter(
    spark: SparkSession, data_dir: str, *, period: Period = PROGRAMME_PERIOD
) -> DataFrame:
    """Count the sites and cohorts actually running in each quarter, alongside the reported count."""
    return quarters.running_by_quarter(read_roster(spark, data_dir), period)


def enrolment_flow_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts, completions and recognitions per office and quarter, with running totals."""
    return quarters.enrolment_flow(read_roster(spark, data_dir))


def coach_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coach's performance metrics, ranked within the office."""
    return coaches.coach_scorecard(read_roster(spark, data_dir))


def coach_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coach's peak number of concurrent cohorts and when it occurs."""
    return coaches.coach_peak_load(read_roster(spark, data_dir))


def coach_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group coaches who share cohorts into teams and aggregate their results."""
    return coaches.coach_teams(read_roster(spark, data_dir))


def overdue_recognitions(
    spark: SparkSession, data_dir: str, *, today: date = RUN_DATE
) -> DataFrame:
    """Return each coach's follow-up list of sites whose recognition is overdue."""
    return coaches.overdue_recognitions(read_roster(spark, data_dir), today)


def top_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten completed cohorts per office by recognition rate."""
    return outcomes.top_cohorts(read_roster(spark, data_dir))


def cohort_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how far completed cohorts overran their planned end, per office and year."""
    return outcomes.cohort_overruns(read_roster(spark, data_dir))


def likelihood_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coaches' likelihood ratings with actual recognitions and estimate the remaining recognitions."""
    return outcomes.likelihood_outcomes(read_roster(spark, data_dir))


def anticipation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between coaches' anticipated recognition dates and the actual dates, per office."""
    return outcomes.anticipation_accuracy(read_roster(spark, data_dir))


def recognition_curve(
    spark: SparkSession, data_dir: str, *, today: date = RUN_DATE
) -> DataFrame:
    """Return the cumulative share of implementation sites recognized by time since start, per office."""
    return outcomes.recognition_curve(read_roster(spark, data_dir), today)


def approx_recognition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the days from start to recognition, per office."""
    return outcomes.recognition_quantiles(read_roster(spark, data_dir))


def approx_office_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of cohorts, coaches and places, per office and overall."""
    return reach.office_reach(read_roster(spark, data_dir))
