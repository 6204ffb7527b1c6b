"""Rebuild each roster's report as its downloads arrive, and log the outcome of every download.

Each batch writes the four tables of the refreshed rosters to its own folder. A single upsert into the table of
published downloads then commits them atomically, so readers see all four of a roster's tables from the same download,
or none of them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.joins import union_all
from rosterlens.period import Period
from rosterlens.reports.prepare import REPORT_COLUMNS, prepare_sites
from rosterlens.reports.runs import write_static_tables
from rosterlens.reports.tables import SECTIONS, union_sections
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.sources.tables import create_literal_df
from rosterlens.sources.workbooks import (
    DOWNLOAD_COLUMNS,
    check_workbooks,
    parse_sheet_dates,
    decode_workbooks,
)
from rosterlens.storage import scratch_folder, write_table
from rosterlens.streaming.jobs import StreamJob
from rosterlens.streaming.journal import explain
from rosterlens.streaming.workbooks import get_latest_downloads

WRITE_FAILED = "write_failed"

_DOWNLOAD_SCHEMA = "workbook_id long, file_name string, downloaded_at timestamp_ntz"
_LOG_SCHEMA = f"{_DOWNLOAD_SCHEMA}, error string, message string, loaded_rows long, active_rows long"
_ROSTER_KEYS = ["workbook_id", "file_name"]
_ROW_COUNT_COLUMNS = dict(
    zip(SECTIONS, ("location_rows", "timeline_rows", "summary_rows", "completed_rows"))
)


def roster_reports_job(
    downloads_df: DataFrame, offices: DataFrame, period: Period, folder: str
) -> StreamJob:
    """Create a job that publishes each file's report from its latest valid download. Its table is the outcome log."""
    reports = RosterReports(downloads_df.sparkSession, folder, period)
    metrics = {
        "downloads": F.count("*"),
        "bytes": F.sum(F.length("file_bytes")),
        "last_id": F.max("workbook_id"),
    }
    return StreamJob(
        downloads_df,
        folder,
        partial(reports.refresh, offices=offices),
        reports.outcomes,
        metrics,
    )


class RosterReports:
    """The published reports of all rosters for one period, and their refresh log."""

    def __init__(self, spark: SparkSession, folder: str, period: Period):
        self._spark = spark
        self._folder = folder
        self._period = period
        self._published = VersionedTable(
            spark,
            f"{folder}/published",
            f"{_DOWNLOAD_SCHEMA}, batch long",
            ["file_name"],
        )
        self._log = VersionedTable(spark, f"{folder}/log", _LOG_SCHEMA, ["workbook_id"])

    def refresh(self, batch_df: DataFrame, batch_id: int, offices: DataFrame) -> None:
        """Publish the reports updated by a batch of downloads, and log every download in the batch.

        Invalid downloads are only logged. A write failure is logged for the downloads being published and
        re-raised, so the query replays the batch on restart.
        """
        with scratch_folder(self._spark, "refresh") as scratch_dir:
            decoded_df = write_table(
                decode_workbooks(batch_df, REPORT_COLUMNS), f"{scratch_dir}/decoded"
            )
            active_df = write_table(
                prepare_sites(
                    parse_sheet_dates(decoded_df), self._period.start, _ROSTER_KEYS
                ),
                f"{scratch_dir}/active",
            )
            entries_df = write_table(
                _build_log_entries(check_workbooks(decoded_df), active_df),
                f"{scratch_dir}/entries",
            )

            valid_df = entries_df.filter(F.col("error").isNull()).select(
                *DOWNLOAD_COLUMNS
            )
            published_df = self._published.read(
                before=batch_id, only=valid_df.select("file_name")
            ).select(*DOWNLOAD_COLUMNS)
            latest_df = write_table(
                get_latest_downloads(valid_df, published_df), f"{scratch_dir}/winners"
            )
            try:
                # Replaying an already published batch must not overwrite files that readers are using.
                if self._published.latest_version() != batch_id:
                    self._publish(latest_df, active_df, offices, batch_id)
            except Exception as error:
                self._log.upsert(
                    _mark_write_failed(entries_df, latest_df, explain(error)), batch_id
                )
                raise
            self._log.upsert(entries_df, batch_id)

    def tables(self, file_name: str | None = None) -> dict[str, DataFrame]:
        """Return the four published tables by section, for one file or all files; empty if nothing is published."""
        filter_df = (
            None
            if file_name is None
            else create_literal_df(self._spark, [[file_name]], "file_name string")
        )
        return self._tables(self._published.read(only=filter_df))

    def outcomes(self) -> DataFrame:
        """Return each download's outcome (``failed``, ``published`` or ``superseded``) and published row counts."""
        published_df = self._published.read()
        tables = self._tables(published_df) or {
            "summary": create_literal_df(self._spark, [], "workbook_id long")
        }
        report_df = union_sections(tables, keys=["workbook_id"])
        row_counts_df = report_df.groupBy("workbook_id").agg(
            *[
                F.count_if(F.col("section") == section).alias(name)
                for section, name in _ROW_COUNT_COLUMNS.items()
            ]
        )
        published_ids_df = published_df.select(
            "file_name", F.col("workbook_id").alias("published_workbook_id")
        )
        outcome = (
            F.when(F.col("error").isNotNull(), "failed")
            .when(F.col("workbook_id") == F.col("published_workbook_id"), "published")
            .otherwise("superseded")
        )
        log_df = (
            self._log.read()
            .join(published_ids_df, "file_name", "left")
            .join(row_counts_df, "workbook_id", "left")
        )
        return log_df.select(
            *DOWNLOAD_COLUMNS,
            outcome.alias("outcome"),
            *log_df.drop(*DOWNLOAD_COLUMNS).columns,
        )

    def _publish(
        self,
        latest_df: DataFrame,
        active_df: DataFrame,
        offices: DataFrame,
        batch_id: int,
    ) -> None:
        if not latest_df.isEmpty():
            sites_df = active_df.join(latest_df, "workbook_id", "left_semi")
            write_static_tables(
                sites_df,
                offices,
                self._outputs(batch_id),
                latest_df.select(*_ROSTER_KEYS),
            )
            self._published.upsert(
                latest_df.withColumn("batch", F.lit(batch_id).cast("long")), batch_id
            )

    def _tables(self, published_df: DataFrame) -> dict[str, DataFrame]:
        # Collects one row per batch that still has a published report, so other batch folders are never listed.
        batch_ids = [
            batch_id for [batch_id] in published_df.select("batch").distinct().collect()
        ]

        def read_section(section: str) -> DataFrame:
            paths = [
                self._outputs(batch_id).path(f"workbook_{section}")
                for batch_id in batch_ids
            ]
            return self._spark.read.parquet(*paths).join(
                published_df, "workbook_id", "left_semi"
            )

        return {section: read_section(section) for section in SECTIONS if batch_ids}

    def _outputs(self, batch_id: int) -> PeriodOutputs:
        return PeriodOutputs(f"{self._folder}/reports/{batch_id}", self._period)


def _build_log_entries(validation_df: DataFrame, active_df: DataFrame) -> DataFrame:
    status = F.col("status")
    is_valid = status == "ok"
    message = F.when(
        status == "unreadable", "not an .xlsx workbook with a readable first sheet"
    ).when(
        ~is_valid,
        F.concat(
            F.lit("row 1 lacks the required headers "),
            F.array_join("missing_required", ", "),
        ),
    )
    return validation_df.join(
        active_df.groupBy("workbook_id").count(), "workbook_id", "left"
    ).select(
        *DOWNLOAD_COLUMNS,
        F.when(~is_valid, status).alias("error"),
        message.alias("message"),
        F.when(is_valid, F.col("data_rows")).alias("loaded_rows"),
        F.when(is_valid, F.coalesce("count", F.lit(0))).alias("active_rows"),
    )


def _mark_write_failed(
    entries_df: DataFrame, latest_df: DataFrame, message: str
) -> DataFrame:
    failed_df = latest_df.withColumns(
        {"error": F.lit(WRITE_FAILED), "message": F.lit(message)}
    )
    return union_all(
        [entries_df.join(latest_df, "workbook_id", "left_anti"), failed_df]
    )
