"""Batch jobs that process downloaded workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.analytics.downloads import count_download_changes
from rosterlens.operators.joins import union_all
from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD
from rosterlens.reports.pages import read_report_pages, write_report_pages
from rosterlens.reports.runs import run_workbook_reports
from rosterlens.reports.tables import union_sections
from rosterlens.sinks import csv_files
from rosterlens.sinks.editions import OutputVersionStore
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.sinks.workbook_records import (
    read_workbook_fields,
    write_workbook_records,
)
from rosterlens.sources.offices import read_offices
from rosterlens.sources.workbooks import (
    check_workbooks,
    decode_workbooks,
    read_downloads,
    rejected_workbooks,
    sheet_rows,
)
from rosterlens.storage import measured, new_temp_path


def validate_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each download is readable and has the required headers, and report its row count."""
    return check_workbooks(
        decode_workbooks(read_downloads(spark, data_dir), columns=())
    ).drop("downloaded_at")


def scan_workbooks(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Load all valid downloads into one raw site table and quarantine the rest with a rejection reason."""
    decoded_df = measured(decode_workbooks(read_downloads(spark, data_dir)))
    overwrite_table(
        rejected_workbooks(decoded_df),
        f"{folder or new_temp_path(spark, 'workbooks')}/rejected_workbooks",
    )
    return sheet_rows(decoded_df)


def workbook_download_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows between consecutive valid downloads of the same file."""
    return count_download_changes(read_downloads(spark, data_dir))


def workbook_reports(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Run the batch report for every valid download and return its summary and completed cohorts."""
    with OutputVersionStore(
        spark, folder or new_temp_path(spark, "workbooks"), period, "workbook_reports"
    ).publishing() as outputs:
        report = run_workbook_reports(
            read_downloads(spark, data_dir), read_offices(spark, data_dir), outputs
        )
        section_paths = csv_files.write_workbook_csvs(report, outputs)
    return union_sections(
        {name: report[name] for name in section_paths}, keys=["workbook_id"]
    )


def write_workbook_csvs(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Write each valid download's summary and completed cohorts as CSV, and return the written records."""
    downloads = read_downloads(spark, data_dir)
    offices = read_offices(spark, data_dir)
    with OutputVersionStore(
        spark, folder or new_temp_path(spark, "workbooks"), period, "workbook_csvs"
    ).publishing() as outputs:
        report = run_workbook_reports(
            downloads, offices, outputs, sections=["summary", "completed"]
        )
        section_paths = csv_files.write_workbook_csvs(report, outputs)
    records = union_all(
        csv_files.read_workbook_csv_records(spark, path).withColumn(
            "output", F.lit(section)
        )
        for section, path in section_paths.items()
    )
    return records.select(
        "workbook_id",
        F.lit(period.key).alias("period"),
        "output",
        "record_no",
        "record",
    )


def export_workbook_records(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Export every readable download as JSON records with all its columns, and return the written fields."""
    path = write_workbook_records(
        read_downloads(spark, data_dir), folder or new_temp_path(spark, "workbooks")
    )
    return read_workbook_fields(spark, path)


def workbook_report_pages(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """Write an HTML report for every valid download and return the written pages."""
    offices = read_offices(spark, data_dir)
    with OutputVersionStore(
        spark, folder or new_temp_path(spark, "workbooks"), period, "workbook_pages"
    ).publishing() as outputs:
        report = run_workbook_reports(read_downloads(spark, data_dir), offices, outputs)
        write_report_pages(report, offices, outputs)
    return (
        report["workbooks"]
        .drop("downloaded_at")
        .join(read_report_pages(spark, outputs), "workbook_id")
    )
