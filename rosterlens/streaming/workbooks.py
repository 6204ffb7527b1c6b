"""Incrementally update tables as workbooks arrive, with each valid download replacing its file's previous rows.

Only the latest valid download per ``file_name`` is used, with ties broken by the higher id. Late-arriving
older downloads and invalid newer ones therefore have no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_any_date
from rosterlens.operators.joins import union_all
from rosterlens.reports.measures import SUMMARY_MEASURES
from rosterlens.reports.prepare import filter_active, parse_dates
from rosterlens.reports.summary import (
    STATIC_SCHEMA,
    SUMMARY_COLUMNS,
    office_measures,
    format_static_summary,
)
from rosterlens.schema import SHEET_COLUMNS
from rosterlens.sinks.partitions import (
    overwrite_and_read_partition,
    overwrite_partition,
)
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.sources.tables import create_literal_df
from rosterlens.sources.workbooks import (
    DOWNLOAD_COLUMNS,
    decode_workbooks,
    get_valid_workbooks,
    rejected_workbooks,
    sheet_rows,
)
from rosterlens.storage import cached
from rosterlens.streaming.jobs import StreamJob


def workbook_rows_job(downloads: DataFrame, folder: str) -> StreamJob:
    """Create a job that maintains a single raw site table across all files."""
    sites_table = _PerFileTable(downloads, folder, sheet_rows, SHEET_COLUMNS)
    return StreamJob(downloads, folder, sites_table.store_batch, sites_table.read)


def workbook_summary_job(
    downloads: DataFrame, period_start: date, folder: str
) -> StreamJob:
    """Create a job that maintains one office summary across all files, storing per-file measures rather than sites.

    Each batch adds the measures of its new downloads to the totals and retracts those of the downloads they replace.
    Participants are summed as decimals because, unlike doubles, they leave no rounding error after a retraction.
    """

    def compute_file_measures(decoded_df: DataFrame) -> DataFrame:
        sites_df = parse_dates(sheet_rows(decoded_df), ["planned_end"], parse_any_date)
        measures_df = office_measures(
            filter_active(sites_df, period_start), by=["workbook_id", "file_name"]
        )
        in_range = F.abs("total_participants") < 2.0**63
        decimal_total = (
            F.when(in_range, F.col("total_participants"))
            .otherwise(0)
            .cast("decimal(38,16)")
        )
        return measures_df.withColumns(
            {"total_participants": decimal_total, "overflows": (~in_range).cast("long")}
        )

    spark = downloads.sparkSession
    measure_columns = [*SUMMARY_MEASURES, "overflows"]
    measures_table = _PerFileTable(
        downloads, folder, compute_file_measures, SUMMARY_COLUMNS
    )
    totals_table = VersionedTable(
        spark,
        f"{folder}/totals",
        measures_table.read().select("office", *measure_columns).schema,
    )
    summary_table = VersionedTable(spark, f"{folder}/summary", STATIC_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        added_df, replaced_df = measures_table.store_batch(batch_df, batch_id)
        retractions_df = replaced_df.withColumns(
            {name: -F.col(name) for name in measure_columns}
        )
        combined_df = union_all(
            [totals_table.read(before=batch_id), added_df, retractions_df]
        )
        totals_table.replace(
            combined_df.groupBy("office").agg(
                *[F.sum(name).alias(name) for name in measure_columns]
            ),
            batch_id,
        )
        participants = F.when(
            F.col("overflows") == 0, F.col("total_participants")
        ).otherwise(float("inf"))
        summary_table.replace(
            format_static_summary(
                totals_table.read().withColumn("total_participants", participants)
            ),
            batch_id,
        )

    empty_summary_df = format_static_summary(
        create_literal_df(spark, [], STATIC_SCHEMA)
    )
    return StreamJob(
        downloads,
        folder,
        process_batch,
        lambda: summary_table.read_or(empty_summary_df),
    )


def get_latest_downloads(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the latest incoming download for each file, provided it is newer than the stored one."""
    return (
        incoming_df.withColumn("is_stored", F.lit(False))
        .unionByName(stored_df.withColumn("is_stored", F.lit(True)))
        .groupBy("file_name")
        .agg(
            F.max(F.struct("downloaded_at", "workbook_id", "is_stored")).alias("latest")
        )
        .filter(~F.col("latest.is_stored"))
        .select("latest.workbook_id", "file_name", "latest.downloaded_at")
    )


class _PerFileTable:
    """A table of the rows that ``transform`` derives from the given columns of each file's latest valid download."""

    def __init__(
        self,
        downloads: DataFrame,
        folder: str,
        transform: Callable[[DataFrame], DataFrame],
        columns: Collection[str],
    ):
        spark = downloads.sparkSession
        self._derive, self._columns = transform, columns
        self._accepted = f"{folder}/accepted_workbooks"
        self._rejected = f"{folder}/rejected_workbooks"
        self._current = VersionedTable(
            spark,
            f"{folder}/downloads",
            downloads.select(*DOWNLOAD_COLUMNS).schema,
            ["file_name"],
        )
        self._rows = VersionedTable(
            spark,
            f"{folder}/table",
            transform(decode_workbooks(downloads)).schema,
            ["file_name"],
        )

    def read(self) -> DataFrame:
        return self._rows.read().dropna(subset="workbook_id")

    def store_batch(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Upsert a batch and return the added rows and the rows they replaced."""
        with cached(decode_workbooks(batch_df, self._columns)) as decoded_df:
            overwrite_partition(
                rejected_workbooks(decoded_df), self._rejected, "batch", batch_id
            )
            latest_df = self._current.upsert(
                self._winners(decoded_df, batch_id), batch_id
            )
            rows_df = self._derive(decoded_df).join(
                latest_df, "workbook_id", "left_semi"
            )
            files_df = latest_df.select("file_name")
            # A tombstone row holding only the file name replaces the file's old rows even if the new sheet is empty.
            added_df = self._rows.upsert(
                rows_df.unionByName(files_df, allowMissingColumns=True), batch_id
            )
        replaced_df = self._rows.read(before=batch_id, only=files_df)
        return added_df.dropna(subset="workbook_id"), replaced_df.dropna(
            subset="workbook_id"
        )

    def _winners(self, decoded_df: DataFrame, batch_id: int) -> DataFrame:
        incoming_df = overwrite_and_read_partition(
            get_valid_workbooks(decoded_df), self._accepted, "batch", batch_id
        )
        return get_latest_downloads(
            incoming_df,
            self._current.read(before=batch_id, only=incoming_df.select("file_name")),
        )
