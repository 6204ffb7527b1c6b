"""Cohort and site outcomes: recognition rates, time to recognition and schedule overruns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import days_between, start_of_day
from rosterlens.operators.frequencies import cumulative_counts, percentile
from rosterlens.reports.completed import likelihood_or_unknown
from rosterlens.reports.measures import is_recognized, aggregate_measures
from rosterlens.reports.prepare import filter_site_type
from rosterlens.schema import COHORT_KEYS, COMPLETED_COHORT_KEYS


def top_cohorts(sites_df: DataFrame, count: int = 10, min_sites: int = 5) -> DataFrame:
    """Return each office's top ``count`` completed cohorts by recognition rate.

    Only cohorts with at least ``min_sites`` implementation sites qualify. Spark applies the rank limit to each
    partition before the shuffle, so a large office does not cause skew.
    """
    measures = ("implementation_sites", "recognized_sites")
    rank_window = Window.partitionBy("office").orderBy(
        F.desc("recognition_rate"),
        F.desc("implementation_sites"),
        "cohort_name",
        "coach",
    )
    return (
        aggregate_measures(
            sites_df.dropna(subset=COMPLETED_COHORT_KEYS), COHORT_KEYS, measures
        )
        .filter(F.col("implementation_sites") >= min_sites)
        .withColumn(
            "recognition_rate", F.try_divide("recognized_sites", "implementation_sites")
        )
        .withColumn("office_rank", F.row_number().over(rank_window))
        .filter(F.col("office_rank") <= count)
        .select(
            "office",
            "office_rank",
            "cohort_name",
            "coach",
            *measures,
            "recognition_rate",
        )
    )


def cohort_overruns(sites_df: DataFrame) -> DataFrame:
    """Return the mean and exact percentiles of days past planned end for completed cohorts, per office and year."""
    overruns_df = (
        sites_df.dropna(subset=COHORT_KEYS)
        .groupBy(*COHORT_KEYS)
        .agg(
            F.year(F.max("actual_end")).alias("end_year"),
            days_between(F.max("planned_end"), F.max("actual_end")).alias("days"),
        )
        .dropna(subset="days")
    )
    return _aggregate_delay_stats(overruns_df, ["office", "end_year"], "cohort")


def likelihood_outcomes(sites_df: DataFrame) -> DataFrame:
    """Compute the recognition rate of ended implementation sites per office and likelihood rating.

    The rate is applied to open sites to estimate their expected recognitions.
    """
    has_ended = F.col("actual_end").isNotNull()
    has_recognition = is_recognized(sites_df)
    recognition_rate = F.try_divide(
        F.count_if(has_ended & has_recognition), F.count_if(has_ended)
    )
    return (
        filter_site_type(sites_df.dropna(subset="office"), "yes")
        .groupBy("office", likelihood_or_unknown().alias("likelihood"))
        .agg(
            F.count_if(has_ended).alias("ended_sites"),
            F.count_if(has_ended & has_recognition).alias("recognized_sites"),
            recognition_rate.alias("recognized_share"),
            F.count_if(~has_ended & ~has_recognition).alias("open_sites"),
        )
        .withColumn(
            "expected_recognitions", F.col("open_sites") * F.col("recognized_share")
        )
    )


def anticipation_accuracy(sites_df: DataFrame) -> DataFrame:
    """Summarize the delay in days between anticipated and actual recognition dates, per office."""
    delays_df = sites_df.select(
        "office",
        days_between("anticipated_recognition_date", "recognition_date").alias("days"),
    )
    return _aggregate_delay_stats(delays_df.dropna(), ["office"], "site")


def recognition_curve(sites_df: DataFrame, today: date) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of implementation sites recognized, per office and elapsed days.

    Sites not yet recognized are right-censored at ``today``, so they count as at risk only until then.
    """
    as_of = start_of_day(today)
    has_recognition = days_between("recognition_date", as_of) >= 0
    elapsed_days = days_between("start_date", F.least("recognition_date", as_of)).alias(
        "elapsed_days"
    )
    office_window = Window.partitionBy("office")
    survival_probability = F.product(1 - F.col("recognized") / F.col("at_risk")).over(
        office_window.orderBy("elapsed_days")
    )
    return (
        filter_site_type(sites_df.dropna(subset="office"), "yes")
        .groupBy("office", elapsed_days)
        .agg(
            F.count("*").alias("sites"), F.count_if(has_recognition).alias("recognized")
        )
        .filter(F.col("elapsed_days") >= 0)
        .withColumn(
            "at_risk",
            F.sum("sites").over(office_window.orderBy(F.desc("elapsed_days"))),
        )
        .filter(F.col("recognized") > 0)
        .select(
            "office",
            "elapsed_days",
            "at_risk",
            "recognized",
            (1 - survival_probability).alias("recognized_share"),
        )
    )


def recognition_quantiles(
    sites_df: DataFrame, percents: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return percentiles of the days from start to recognition, per office.

    Durations are whole days, so a frequency table is both exact and smaller than a quantile sketch.
    """
    durations_df = sites_df.select(
        "office", days_between("start_date", "recognition_date").alias("days")
    )
    durations_df = durations_df.filter(
        F.col("office").isNotNull() & (F.col("days") >= 0)
    )
    quantiles = [
        F.struct(F.lit(pct).alias("pct"), percentile("days", pct).alias("wait_days"))
        for pct in percents
    ]
    return (
        cumulative_counts(durations_df, ["office"], "days")
        .groupBy("office")
        .agg(
            F.sum("row_count").alias("site_count"),
            F.array(*quantiles).alias("quantiles"),
        )
        .select("office", "site_count", F.inline("quantiles"))
        .select("office", "pct", "site_count", "wait_days")
    )


def _aggregate_delay_stats(
    df: DataFrame, keys: Sequence[str], entity_name: str
) -> DataFrame:
    """Return the row count, late count (``days`` > 0), and mean, median and 90th percentile of ``days`` per key."""
    days, count = F.col("days"), F.col("row_count")
    return (
        cumulative_counts(df, keys, "days")
        .groupBy(*keys)
        .agg(
            F.sum(count).alias(f"{entity_name}_count"),
            F.sum(F.when(days > 0, count).otherwise(0)).alias(f"late_{entity_name}s"),
            (F.sum(days * count) / F.sum(count)).alias("mean_days"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
        )
    )
