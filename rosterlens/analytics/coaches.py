"""Coach performance, workload, teams and follow-up lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import days_between, start_of_day
from rosterlens.functions.text import is_non_empty
from rosterlens.operators.components import (
    add_component_aggregates,
    label_connected_components,
    build_edges_by_key,
)
from rosterlens.operators.frequencies import rank_descending
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.reports.measures import aggregate_measures, sums
from rosterlens.reports.timeline import cohort_spans
from rosterlens.schema import COHORT_KEYS
from rosterlens.storage import checkpoint


def coach_scorecard(sites_df: DataFrame) -> DataFrame:
    """Return metrics per office and coach, ranked within each office by recognized sites."""
    measures = (
        "site_count",
        "implementation_sites",
        "dropout_sites",
        "completed_sites",
        "recognized_sites",
    )
    scorecard_df = (
        aggregate_measures(
            sites_df.dropna(subset=["office", "coach"]), COHORT_KEYS, measures
        )
        .groupBy("office", "coach")
        .agg(F.count("cohort_name").alias("cohort_count"), *sums(measures))
        .withColumn(
            "recognition_rate", F.try_divide("recognized_sites", "implementation_sites")
        )
    )
    ranked_df = rank_descending(
        checkpoint(scorecard_df), ["office"], "recognized_sites", "office_rank"
    )
    return ranked_df.select(*scorecard_df.columns, "office_rank")


def coach_peak_load(sites_df: DataFrame) -> DataFrame:
    """Return each coach's peak number of concurrent cohorts, first peak day, and number of days with a cohort.

    Uses a sweep line over start and end events, so each window partition has at most one row per calendar day.
    """
    first_day = F.to_date("start_date")
    last_day = F.to_date("planned_end")
    events = F.array(
        F.struct(first_day.alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add(last_day, 1).alias("day"), F.lit(-1).alias("change")),
    )
    coach_window = Window.partitionBy("coach").orderBy("day")
    return (
        cohort_spans(sites_df)
        .filter(first_day <= last_day)
        .select("coach", F.inline(events))
        .groupBy("coach", "day")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("starts"),
        )
        .withColumn("running", F.sum("change").over(coach_window))
        .withColumn("days", days_between("day", F.lead("day").over(coach_window)))
        .groupBy("coach")
        .agg(
            F.sum("starts").alias("cohort_count"),
            F.max("running").alias("peak_cohorts"),
            F.min(F.struct(-F.col("running"), "day"))["day"].alias("peak_day"),
            F.sum(F.when(F.col("running") > 0, F.col("days"))).alias("busy_days"),
        )
    )


def coach_teams(sites_df: DataFrame) -> DataFrame:
    """Group coaches who share a cohort name, directly or transitively, into teams and add team totals."""
    measures = ("site_count", "recognized_sites")
    cohorts_df = checkpoint(
        aggregate_measures(
            sites_df.filter(is_non_empty("coach")), COHORT_KEYS, measures
        )
    )
    valid_df = cohorts_df.filter(is_non_empty("office") & is_non_empty("cohort_name"))
    edges_df = build_edges_by_key(valid_df, "coach", ["office", "cohort_name"])
    teams_df = add_component_aggregates(
        label_connected_components(
            cohorts_df.groupBy("coach").agg(*sums(measures)), "coach", edges_df
        ),
        F.min("coach").alias("team"),
        F.count("*").alias("team_coaches"),
        F.sum("site_count").alias("team_sites"),
        F.sum("recognized_sites").alias("team_recognized"),
    )
    return teams_df.drop("component", "recognized_sites")


def overdue_recognitions(sites_df: DataFrame, today: date) -> DataFrame:
    """Return sites past their anticipated recognition date, ranked per coach by longest time without contact."""
    as_of = start_of_day(today)
    overdue_df = sites_df.filter(
        (F.col("anticipated_recognition_date") < as_of)
        & F.col("recognition_date").isNull()
        & ~F.col("implementation").eqNullSafe("Dropout")
    ).select(
        "row_id",
        *COHORT_KEYS,
        "site_name",
        days_between("anticipated_recognition_date", as_of).alias("days_overdue"),
        days_between("last_contact_date", as_of).alias("days_since_contact"),
    )
    sort_order = [
        F.desc_nulls_first("days_since_contact"),
        F.desc("days_overdue"),
        "row_id",
    ]
    return add_row_numbers(overdue_df, sort_order, "call_order", within=["coach"])
