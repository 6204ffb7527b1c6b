"""Queries for individual report tables and full reports."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD, read_active_sites
from rosterlens.reports import (
    completed,
    locations,
    offices,
    prepare,
    runs,
    summary,
    tables,
    timeline,
)
from rosterlens.sinks.editions import OutputVersionStore
from rosterlens.sources.json_records import parse_records, records_to_sites
from rosterlens.sources.offices import read_offices
from rosterlens.sources.tables import read_roster, read_table, table_path
from rosterlens.sources.typed_records import read_typed_records
from rosterlens.storage import new_temp_path


def static_report(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Run the batch report on the raw sheet and return the union of its four published tables."""
    version_store = OutputVersionStore(
        spark, folder or new_temp_path(spark, "report"), period
    )
    run = runs.run_report(
        read_roster(spark, data_dir, "sites_raw"),
        read_offices(spark, data_dir),
        version_store,
    )
    return tables.union_sections(run.tables).select(
        F.lit(period.key).alias("period"), "*"
    )


def interactive_report(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Build the dashboard from the raw sheet and return the union of its default view's tables and count."""
    version_store = OutputVersionStore(
        spark, folder or new_temp_path(spark, "report"), period
    )
    raw_df = read_roster(spark, data_dir, "sites_raw")
    run = runs.run_report(
        raw_df, read_offices(spark, data_dir), version_store, interactive=True
    )
    return tables.union_sections(run.tables)


def filtered_report(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = Period.quarter_of(date(2025, 1, 1)),
    site_type: str = "yes",
    chosen: Collection[str] | None = ("BTO", "ITO", "Joint"),
    folder: str = "",
) -> DataFrame:
    """Build the dashboard view for the given filters from the exported JSON records.

    If ``folder`` is set, the records are cached there as a typed table and only reparsed when they change.
    """
    if folder:
        sites_df = read_typed_records(
            spark, table_path(data_dir, "site_records"), folder
        )
    else:
        sites_df = records_to_sites(
            parse_records(
                read_table(spark, data_dir, "site_records"), prepare.REPORT_COLUMNS
            )
        )
    view = tables.dashboard_view(
        sites_df, read_offices(spark, data_dir), period.start, site_type, chosen
    )
    return tables.union_sections(view)


def prepare_sites(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the raw sheet's active rows, cleaned for the batch report."""
    return prepare.prepare_sites(
        read_roster(spark, data_dir, "sites_raw"), period.start
    )


def site_locations_static(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the map markers for the batch report."""
    return locations.static_locations(
        read_active_sites(spark, data_dir, period), read_offices(spark, data_dir)
    )


def site_locations_interactive(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the map markers for the dashboard."""
    active_df = read_active_sites(spark, data_dir, period)
    return locations.interactive_locations(active_df, read_offices(spark, data_dir))


def cohort_timeline_static(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the timeline bars for the batch report."""
    return timeline.static_timeline(read_active_sites(spark, data_dir, period))


def cohort_timeline_interactive(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the timeline bars for the dashboard."""
    return timeline.interactive_timeline(read_active_sites(spark, data_dir, period))


def office_summary_static(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return site counts, participant counts and recognition rate per office for the batch report."""
    return summary.static_summary(read_active_sites(spark, data_dir, period))


def office_summary_interactive(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return site counts, participant counts and recognition rate per office for the dashboard."""
    return summary.interactive_summary(read_active_sites(spark, data_dir, period))


def completed_cohorts_static(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the outcome of each completed cohort for the batch report."""
    return completed.static_completed(read_active_sites(spark, data_dir, period))


def completed_cohorts_interactive(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the outcome of each completed cohort for the dashboard."""
    return completed.interactive_completed(read_active_sites(spark, data_dir, period))


def timeline_series(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return each office's timeline bars as paginated arrays for a chart."""
    return timeline.timeline_series(
        read_active_sites(spark, data_dir, period), read_offices(spark, data_dir)
    )


def point_series(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return each office's export points as paginated arrays for a map."""
    return locations.point_series(
        read_active_sites(spark, data_dir, period), read_offices(spark, data_dir)
    )


def office_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the options for the dashboard's office filter."""
    return offices.office_choices(
        read_roster(spark, data_dir), read_offices(spark, data_dir)
    )


def load_counts(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the loaded row count, the row count after each filter, and the earliest start date."""
    return tables.load_counts(read_roster(spark, data_dir), period.start)
