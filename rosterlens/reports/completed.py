"""Completed cohorts: how many sites finished, and how likely they are to earn recognition.

Sites are pre-aggregated by cohort and rating, so the step that collects a cohort's ratings processes
one row per rating, regardless of how many sites the cohort has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import is_non_empty
from rosterlens.operators.numbering import add_display_order
from rosterlens.reports.measures import is_completed
from rosterlens.schema import COHORT_KEYS, COMPLETED_COHORT_KEYS

OUTCOME_COLUMNS = (*COMPLETED_COHORT_KEYS, "completed_count", "recognition_status")


def likelihood_or_unknown() -> Column:
    """Return the coach's rating, or ``Unknown`` if it is null or empty."""
    return F.when(is_non_empty("likelihood"), F.col("likelihood")).otherwise("Unknown")


def static_rating_counts(active: DataFrame, sheet: Sequence[str] = ()) -> DataFrame:
    """Count sites per completed cohort and rating, dropping null cohort keys. Supports streaming input."""
    return _count_by_rating(active.dropna(subset=COMPLETED_COHORT_KEYS), sheet)


def static_outcomes(rating_counts: DataFrame, sheet: Sequence[str] = ()) -> DataFrame:
    """Return one row per cohort, unordered, listing its non-null ratings by descending frequency."""
    return _aggregate_outcomes(
        rating_counts, [-F.col("site_count"), F.col("first_row")], sheet
    ).drop("first_row")


def static_completed(active: DataFrame, sheet: Sequence[str] = ()) -> DataFrame:
    """Build the batch report's completed cohorts table, latest first."""
    outcomes = static_outcomes(static_rating_counts(active, sheet), sheet)
    ordered_df = add_display_order(
        outcomes, [F.desc("actual_end"), *COHORT_KEYS], sheet
    )
    return ordered_df.select(*sheet, "display_order", *OUTCOME_COLUMNS)


def interactive_completed(active: DataFrame) -> DataFrame:
    """Build the dashboard's completed cohorts table, latest first, keeping null keys and ratings in sheet order."""
    ended_sites = active.filter(F.col("actual_end").isNotNull()).withColumn(
        "likelihood", likelihood_or_unknown()
    )
    outcomes = _aggregate_outcomes(_count_by_rating(ended_sites), [F.col("first_row")])
    return add_display_order(outcomes, [F.desc("actual_end"), "first_row"]).select(
        "display_order", *OUTCOME_COLUMNS
    )


def _count_by_rating(ended_sites: DataFrame, sheet: Sequence[str] = ()) -> DataFrame:
    return ended_sites.groupBy(*sheet, *COMPLETED_COHORT_KEYS, "likelihood").agg(
        F.count("*").alias("site_count"),
        F.count_if(is_completed()).alias("completed_count"),
        F.min("row_id").alias("first_row"),
    )


def _aggregate_outcomes(
    rating_counts: DataFrame, rating_order: Sequence[Column], sheet: Sequence[str] = ()
) -> DataFrame:
    # A null rating produces a null label, which array_join skips; its sites still contribute to completed_count.
    rating_label = F.concat(
        F.col("site_count").cast("string"), F.lit(" "), "likelihood"
    ).alias("text")
    sorted_ratings = F.sort_array(F.collect_list(F.struct(*rating_order, rating_label)))
    return rating_counts.groupBy(*sheet, *COMPLETED_COHORT_KEYS).agg(
        F.sum("completed_count").alias("completed_count"),
        F.array_join(sorted_ratings["text"], ", ").alias("recognition_status"),
        F.min("first_row").alias("first_row"),
    )
