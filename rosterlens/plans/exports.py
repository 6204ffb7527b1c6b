"""CSV, JSON and map exports for downstream tools."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD, read_active_sites
from rosterlens.reports import locations
from rosterlens.reports.completed import static_outcomes, static_rating_counts
from rosterlens.reports.prepare import filter_site_type
from rosterlens.reports.summary import static_summary
from rosterlens.schema import DATE_COLUMNS
from rosterlens.sinks import csv_files, json_records
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.json_records import (
    parse_records,
    read_array_records,
    read_exported_raw_records,
    records_to_sites,
    rejected_records,
)
from rosterlens.sources.offices import read_offices
from rosterlens.sources.tables import read_roster, read_table
from rosterlens.storage import checkpoint, measured, new_temp_path


def write_summary_csv(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Write the office summary as CSV and return the written records."""
    outputs = PeriodOutputs(folder or new_temp_path(spark, "csv"), period)
    path = csv_files.write_summary_csv(
        static_summary(read_active_sites(spark, data_dir, period)), outputs
    )
    return csv_files.read_csv_records(spark, path)


def write_completed_csv(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Write the completed cohorts as CSV and return the written records."""
    outputs = PeriodOutputs(folder or new_temp_path(spark, "csv"), period)
    outcomes_df = checkpoint(
        static_outcomes(
            static_rating_counts(read_active_sites(spark, data_dir, period))
        )
    )
    return csv_files.read_csv_records(
        spark, csv_files.write_completed_csv(outcomes_df, outputs)
    )


def write_json_records(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Export the raw sheet as JSON and return each written record with its dates and null count."""
    outputs = PeriodOutputs(folder or new_temp_path(spark, "json"), period)
    path = json_records.write_json_records(
        read_roster(spark, data_dir, "sites_raw"), outputs
    )
    return read_exported_raw_records(spark, path, DATE_COLUMNS)


def scan_json_records(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Parse the JSON records into a typed site table, quarantining malformed records."""
    rejects_path = f"{folder or new_temp_path(spark, 'json')}/rejected_records"
    return _parse_valid_sites(read_table(spark, data_dir, "site_records"), rejects_path)


def json_array_round_trip(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Export the raw sheet as a single JSON array in row order, then read it back as a typed table.

    If ``data_dir`` is a ``.json`` file, it is read directly. Elements that are not valid records are quarantined.
    """
    outputs = PeriodOutputs(folder or new_temp_path(spark, "json"), period)
    json_path = data_dir
    if not data_dir.endswith(".json"):
        json_path = json_records.write_json_array(
            read_roster(spark, data_dir, "sites_raw"), outputs
        )
    sites_df = _parse_valid_sites(
        read_array_records(spark, json_path), f"{outputs.folder}/rejected_elements"
    )
    return sites_df.withColumnRenamed("row_id", "record_no")


def export_points(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    site_type: str = "all",
    chosen: Collection[str] | None = None,
    folder: str = "",
) -> DataFrame:
    """Write the point table of the dashboard's map export for the given filters."""
    filtered_df = filter_site_type(
        read_active_sites(spark, data_dir, period), site_type
    )
    points_df = locations.export_points(
        filtered_df, read_offices(spark, data_dir), chosen
    )
    return overwrite_table(
        points_df, f"{folder or new_temp_path(spark, 'export')}/points"
    )


def project_map_points(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = PERIOD,
    site_type: str = "all",
    chosen: Collection[str] | None = None,
) -> DataFrame:
    """Return the map export's points with their panel and position in an equal-area US projection."""
    filtered_df = filter_site_type(
        read_active_sites(spark, data_dir, period), site_type
    )
    return locations.add_map_positions(
        locations.export_points(filtered_df, read_offices(spark, data_dir), chosen)
    )


def _parse_valid_sites(records_df: DataFrame, rejects_path: str) -> DataFrame:
    parsed_df = measured(parse_records(records_df))
    overwrite_table(rejected_records(parsed_df), rejects_path)
    return records_to_sites(parsed_df)
