"""Jobs that process successive snapshots of the sheet."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import changes, history
from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD
from rosterlens.reports.runs import archive_completed_cohorts
from rosterlens.sinks.periods import read_all_periods
from rosterlens.sinks.working_table import replace_working_table
from rosterlens.sources.snapshots import Snapshots, read_snapshots
from rosterlens.storage import new_temp_path


def ingest_snapshot(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Overwrite the working site table with the latest complete snapshot."""
    return _apply_latest_snapshot(replace_working_table, spark, data_dir, folder)


def merge_site_register(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Upsert the complete snapshots into the register of all current and historical sites."""
    return _apply_latest_snapshot(history.update_site_register, spark, data_dir, folder)


def cohort_span_history(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Merge the complete snapshots into the versioned history of each cohort's date range."""
    return _apply_latest_snapshot(history.update_span_history, spark, data_dir, folder)


def write_period_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive completed cohorts for three quarters, then overwrite the third quarter and clear the first."""
    snapshots = read_snapshots(spark, data_dir)
    folder = new_temp_path(spark, "archive")
    q1, q2, q3 = Period(date(2025, 1, 1), date(2025, 9, 30)).quarters()
    archive_completed_cohorts(
        dict.fromkeys((q1, q2, q3), snapshots.before_newest().newest().rows), folder
    )
    archive_completed_cohorts(
        {q3: snapshots.newest().rows, q1: snapshots.only([]).rows}, folder
    )
    return read_all_periods(spark, folder, "completed_archive")


def summary_by_snapshot(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Return the change in each office's metrics between consecutive snapshots."""
    return changes.summary_by_snapshot(read_snapshots(spark, data_dir), period)


def snapshot_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed rows for each cohort that changed in a snapshot."""
    return changes.count_row_changes(read_snapshots(spark, data_dir))


def track_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sites that joined, left or changed track between snapshots, per office."""
    return changes.track_transitions(read_snapshots(spark, data_dir))


def _apply_latest_snapshot(
    update: Callable[[Snapshots, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    folder: str,
) -> DataFrame:
    """Update the table in ``folder``. If none is given, first seed a temporary table from the earlier snapshots."""
    snapshots = read_snapshots(spark, data_dir)
    if not folder:
        folder = new_temp_path(spark, "snapshots")
        update(snapshots.before_newest(), folder)
    return update(snapshots, folder)
