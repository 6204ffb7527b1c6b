"""Export the summary and completed cohorts as CSV files for spreadsheet users.

Large outputs are written in parallel. Each file includes the header, and sorting by file name preserves row order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions.dates import format_iso_day, format_seconds
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.schema import COMPLETED_COHORT_KEYS
from rosterlens.session import run_concurrently
from rosterlens.sinks.periods import PeriodOutputs, read_file_per_workbook

# Column names mapped to CSV headers for the two published tables.
SUMMARY_HEADERS = {
    "office": "Office",
    "implementation_sites": "Implementation Track Sites",
    "training_sites": "Training Only Sites",
    "dropout_sites": "Dropout Sites",
    "total_participants": "Total Participants",
    "recognized_sites": "Recognized Sites",
    "pct_recognized": "% of Implementation Track Sites Recognized",
}
COMPLETED_HEADERS = {
    "office": "Office",
    "cohort_name": "Cohort Name",
    "coach": "Coach",
    "actual_end": "Actual End Date",
    "completed_count": "Completed Program",
    "recognition_status": "Ready Recognition Status",
}

RECORDS_PER_FILE = 250_000

# RFC 4180 with minimal quoting. By default Spark trims fields, escapes with a backslash, and quotes
# both empty strings and records that start with the comment character.
_MINIMAL_QUOTING_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "comment": "\n",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches one CSV record, up to the first unquoted line feed.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def write_summary_csv(summary: DataFrame, outputs: PeriodOutputs) -> str:
    """Write the summary in display order, with the Total row last. Returns the output directory."""
    return _write(
        summary.orderBy("display_order"), SUMMARY_HEADERS, outputs, "summary_csv"
    )


def write_completed_csv(completed: DataFrame, outputs: PeriodOutputs) -> str:
    """Write the completed cohorts sorted by key, including times only if any ``actual_end`` has a time of day.

    ``completed`` is evaluated more than once, so it should be materialized or checkpointed.
    """
    actual_end = F.col("actual_end")
    is_date_only = completed.filter(_has_time_of_day(actual_end)).isEmpty()
    formatted_end = (
        format_iso_day(actual_end) if is_date_only else format_seconds(actual_end)
    )
    sorted_df = completed.orderBy(*COMPLETED_COHORT_KEYS).withColumn(
        "actual_end", formatted_end
    )
    return _write(sorted_df, COMPLETED_HEADERS, outputs, "completed_csv")


def write_workbook_csvs(
    report: Mapping[str, DataFrame], outputs: PeriodOutputs
) -> dict[str, str]:
    """Write a summary CSV and a completed CSV per workbook. Returns the output directories keyed by section."""
    actual_end = F.col("actual_end")
    workbook_window = Window.partitionBy("workbook_id")
    has_times = F.bool_or(_has_time_of_day(actual_end)).over(workbook_window)
    display_columns = {
        "actual_end": F.when(has_times, format_seconds(actual_end)).otherwise(
            format_iso_day(actual_end)
        ),
        "display_order": F.row_number().over(
            workbook_window.orderBy(*COMPLETED_COHORT_KEYS)
        ),
    }

    def write_section(section: str, df: DataFrame, headers: Mapping[str, str]) -> str:
        # Write the header as a data row, so that a workbook with no other rows still gets a file.
        header_columns = [F.lit(header).alias(name) for name, header in headers.items()]
        header_df = report["workbooks"].select(
            "workbook_id", F.lit(0).alias("display_order"), *header_columns
        )
        body_df = df.select(
            "workbook_id",
            "display_order",
            *[F.col(name).cast("string") for name in headers],
        )
        return outputs.write_file_per_workbook(
            f"workbook_{section}_csv",
            header_df.unionByName(body_df),
            ["display_order"],
            list(headers),
            **_MINIMAL_QUOTING_OPTIONS,
        )

    summary_path, completed_path = run_concurrently(
        lambda: write_section("summary", report["summary"], SUMMARY_HEADERS),
        lambda: write_section(
            "completed",
            report["completed"].withColumns(display_columns),
            COMPLETED_HEADERS,
        ),
    )
    return {"summary": summary_path, "completed": completed_path}


def read_workbook_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record, numbered per workbook with the header as record 0."""
    exploded_records = F.posexplode(
        F.regexp_extract_all("value", F.lit(_CSV_RECORD_PATTERN))
    ).alias("record_no", "record")
    records_df = read_file_per_workbook(spark, path).select(
        "workbook_id", exploded_records
    )
    return records_df.withColumn("record_no", F.col("record_no").cast("long"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each CSV record, numbered across files with the deduplicated header as record 0.

    Each file is read whole, since records can span lines; :data:`RECORDS_PER_FILE` keeps the files small.
    """
    records_df = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"),
        F.posexplode(F.regexp_extract_all("value", F.lit(_CSV_RECORD_PATTERN))).alias(
            "position", "record"
        ),
    )
    is_header = F.col("position") == 0
    header_df = (
        records_df.filter(is_header)
        .select("record")
        .distinct()
        .withColumn("record_no", F.lit(0))
    )
    body_df = add_row_numbers(
        records_df.filter(~is_header), ["file", "position"], "record_no"
    )
    return body_df.select("record_no", "record").unionByName(header_df)


def _has_time_of_day(timestamp: Column) -> Column:
    return timestamp != F.to_date(timestamp).cast("timestamp_ntz")


def _write(
    sorted_df: DataFrame,
    headers: Mapping[str, str],
    outputs: PeriodOutputs,
    output: str,
) -> str:
    renamed_df = sorted_df.select(*headers).toDF(*headers.values())
    return outputs.write_files(
        output,
        renamed_df,
        "csv",
        header=True,
        maxRecordsPerFile=RECORDS_PER_FILE,
        **_MINIMAL_QUOTING_OPTIONS,
    )
