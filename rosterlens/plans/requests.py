"""Jobs that process the report and dashboard request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import requests
from rosterlens.reports.measures import SUMMARY_MEASURES
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.sources.tables import read_roster, read_table
from rosterlens.storage import new_temp_path


def resolve_report_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and resolve its period, output key, date labels and site type, applying defaults."""
    return requests.resolve_requests(read_table(spark, data_dir, "report_requests"))


def filter_measure_table(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Write precomputed office measures for every start date and site type, so any summary is a lookup."""
    totals_df = requests.cumulative_totals_by_filter(
        read_roster(spark, data_dir), ["office"], ["site_count", *SUMMARY_MEASURES]
    )
    return overwrite_table(
        totals_df, f"{folder or new_temp_path(spark, 'lookup')}/filter_measures"
    )


def request_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the office summary for each valid request."""
    return requests.request_summaries(
        read_table(spark, data_dir, "report_requests"), read_roster(spark, data_dir)
    )


def request_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, timeline bars, completed cohorts and map markers shown for each valid request."""
    return requests.request_view_counts(
        read_table(spark, data_dir, "report_requests"), read_roster(spark, data_dir)
    )


def replay_requests_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each past request's point-in-time counts with the counts from the latest snapshot."""
    return requests.replay_requests(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "snapshots"),
        read_roster(spark, data_dir, "snapshot_sites"),
    )
