"""Streaming jobs that process all available input. Rerunning with the same ``folder`` resumes a job."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD
from rosterlens.sinks.editions import OutputVersionStore
from rosterlens.sources.offices import read_offices
from rosterlens.sources.tables import read_roster, stream_table
from rosterlens.storage import new_temp_path
from rosterlens.streaming import records, refresh, requests, sites, workbooks
from rosterlens.streaming.refresh_log import RefreshLog
from rosterlens.streaming.roster_reports import roster_reports_job


def refresh_on_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    folder: str = "",
    keep: int | None = None,
) -> DataFrame:
    """Publish the four report tables, the CSV files and the JSON records for the latest roster snapshot."""
    return refresh.refresh_job(
        stream_table(spark, data_dir, "snapshots"),
        partial(read_roster, spark, data_dir, "snapshot_sites"),
        read_offices(spark, data_dir),
        OutputVersionStore(
            spark,
            folder or new_temp_path(spark, "stream"),
            period,
            refresh.REFRESH,
            keep,
        ),
    ).catch_up()


def snapshot_refresh_log(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Return the refresh outcome, row counts and any error for each roster snapshot.

    Reads the log that ``refresh_on_snapshot`` writes to ``folder``. If no folder is given, runs that job first.
    """
    if not folder:
        folder = new_temp_path(spark, "stream")
        refresh_on_snapshot(spark, data_dir, period=period, folder=folder)
    return RefreshLog(OutputVersionStore(spark, folder, period, refresh.REFRESH)).read()


def publish_quarterly_files(
    spark: SparkSession, data_dir: str, *, folder: str = "", keep: int | None = None
) -> DataFrame:
    """Publish both CSV files and the JSON records for the last closed quarter as of each snapshot."""
    snapshot_stream = stream_table(spark, data_dir, "snapshots")
    read_snapshots = partial(read_roster, spark, data_dir, "snapshot_sites")
    return refresh.quarterly_files_job(
        snapshot_stream, read_snapshots, folder or new_temp_path(spark, "stream"), keep
    ).catch_up()


def refresh_outcome_log(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Atomically rebuild each roster's report as its downloads arrive, and return each download's outcome."""
    download_stream = stream_table(spark, data_dir, "workbooks")
    offices = read_offices(spark, data_dir)
    return roster_reports_job(
        download_stream, offices, period, _period_folder(spark, folder, period)
    ).catch_up()


def stream_site_locations(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Incrementally update the map markers as sites are appended."""
    site_stream = stream_table(spark, data_dir, "sites")
    offices = read_offices(spark, data_dir)
    return sites.locations_job(
        site_stream, offices, period.start, _period_folder(spark, folder, period)
    ).catch_up()


def stream_cohort_timeline(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Incrementally update each cohort's date range as sites are appended."""
    site_stream = stream_table(spark, data_dir, "sites")
    return sites.timeline_job(
        site_stream, period.start, _period_folder(spark, folder, period)
    ).catch_up()


def stream_completed_cohorts(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Incrementally update each completed cohort's outcome as sites are appended."""
    site_stream = stream_table(spark, data_dir, "sites")
    return sites.completed_cohorts_job(
        site_stream, period.start, _period_folder(spark, folder, period)
    ).catch_up()


def stream_quarterly_enrolments(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Incrementally update enrolments per office and quarter as sites are appended."""
    site_stream = stream_table(spark, data_dir, "sites")
    return sites.enrolments_job(
        site_stream, folder or new_temp_path(spark, "stream")
    ).catch_up()


def stream_office_summary(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Incrementally update the dashboard's office summary as JSON records arrive."""
    record_stream = stream_table(spark, data_dir, "site_records")
    return records.record_summary_job(
        record_stream, period.start, _period_folder(spark, folder, period)
    ).catch_up()


def replace_workbook_rows(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Maintain a single site table in which each new workbook replaces the previous rows from the same file."""
    download_stream = stream_table(spark, data_dir, "workbooks")
    return workbooks.workbook_rows_job(
        download_stream, folder or new_temp_path(spark, "stream")
    ).catch_up()


def stream_workbook_summary(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Maintain a single office summary across all rosters as workbooks arrive."""
    download_stream = stream_table(spark, data_dir, "workbooks")
    return workbooks.workbook_summary_job(
        download_stream, period.start, _period_folder(spark, folder, period)
    ).catch_up()


def stream_request_answers(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Compute the headline totals once for each incoming dashboard request."""
    request_stream = stream_table(spark, data_dir, "report_requests")
    roster = read_roster(spark, data_dir)
    return requests.request_totals_job(
        request_stream, roster, folder or new_temp_path(spark, "stream")
    ).catch_up()


def _period_folder(spark: SparkSession, folder: str, period: Period) -> str:
    """Return a per-period state directory, since a job's state only covers the sites active in its period."""
    return f"{folder or new_temp_path(spark, 'stream')}/period={period.key}"
