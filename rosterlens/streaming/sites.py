"""Incrementally update report tables as sites are appended to the sheet.

Each job applies the batch report's aggregation to the stream. State is one row per grouping key, and each
micro-batch writes only the keys that changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from rosterlens.analytics.quarters import quarterly_enrolments
from rosterlens.reports.completed import static_outcomes, static_rating_counts
from rosterlens.reports.locations import static_locations
from rosterlens.reports.prepare import filter_active
from rosterlens.reports.timeline import cohort_label, cohort_spans
from rosterlens.schema import COHORT_KEYS, COMPLETED_COHORT_KEYS, LOCATION_KEYS
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.streaming.jobs import StreamJob, upsert_job


def locations_job(
    sites_df: DataFrame, offices: DataFrame, period_start: date, folder: str
) -> StreamJob:
    """Create a job that maintains the map markers."""
    markers_df = static_locations(filter_active(sites_df, period_start), offices).drop(
        "layer", "description"
    )
    return upsert_job(markers_df, LOCATION_KEYS, folder)


def timeline_job(sites_df: DataFrame, period_start: date, folder: str) -> StreamJob:
    """Create a job that maintains each cohort's date range. Late-arriving sites can extend but never shrink it."""
    return upsert_job(
        cohort_spans(filter_active(sites_df, period_start)).withColumn(
            "label", cohort_label()
        ),
        COHORT_KEYS,
        folder,
    )


def enrolments_job(sites_df: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains enrolments per office and quarter, including corrections to closed quarters."""
    return upsert_job(
        quarterly_enrolments(sites_df), ["office", "quarter_start"], folder
    )


def completed_cohorts_job(
    sites_df: DataFrame, period_start: date, folder: str
) -> StreamJob:
    """Create a job that maintains the completed cohorts table.

    The stream aggregates counts per cohort and rating. Each batch upserts the changed counts, then
    regenerates the outcome text of the affected cohorts from all their stored counts.
    """
    spark = sites_df.sparkSession
    counts_df = static_rating_counts(filter_active(sites_df, period_start))
    rating_keys = [*COMPLETED_COHORT_KEYS, "likelihood"]
    counts_table = VersionedTable(
        spark,
        f"{folder}/tallies",
        counts_df.schema,
        rating_keys,
        lookup_keys=COMPLETED_COHORT_KEYS,
    )
    cohorts_table = VersionedTable(
        spark,
        f"{folder}/table",
        static_outcomes(counts_df).schema,
        COMPLETED_COHORT_KEYS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changed_keys_df = counts_table.upsert(batch_df, batch_id).select(
            *COMPLETED_COHORT_KEYS
        )
        cohorts_table.upsert(
            static_outcomes(counts_table.read(only=changed_keys_df)), batch_id
        )

    return StreamJob(counts_df, folder, process_batch, cohorts_table.read)
