"""Republish reports whenever a newer full snapshot of the sheet is announced.

The jobs call ``read_downloads`` for every batch, because a DataFrame does not pick up files added after it was
created. They log every announced snapshot (see ``refresh_log``) and journal their runs (see ``journal``). For
``keep``, the number of output versions to retain, see ``sinks.editions.OutputVersionStore``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions.dates import quarter_start
from rosterlens.operators.joins import union_all
from rosterlens.period import Period
from rosterlens.reports.completed import static_outcomes, static_rating_counts
from rosterlens.reports.prepare import prepare_sites
from rosterlens.reports.runs import write_batch_report
from rosterlens.reports.summary import static_summary
from rosterlens.reports.tables import SECTIONS, STATIC_REPORT_SCHEMA, union_sections
from rosterlens.session import run_concurrently
from rosterlens.sinks.csv_files import (
    read_csv_records,
    write_completed_csv,
    write_summary_csv,
)
from rosterlens.sinks.editions import OutputVersionStore, list_version_stores
from rosterlens.sinks.json_records import write_json_array, write_json_records
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.json_records import read_exported_raw_records
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import cached
from rosterlens.streaming.jobs import StreamJob
from rosterlens.streaming.refresh_log import RefreshLog, collect_announced_snapshots

# Job names under which the two jobs publish their output versions.
REFRESH, QUARTERLY = "refresh", "quarterly"

_FILE_RECORDS_SCHEMA = """
    period string, snapshot_id long, output string, record_no long, record string, record_json string,
    office string, planned_end string, last_contact_date string, null_members int
"""


def refresh_job(
    announcements_df: DataFrame,
    read_downloads: Callable[[], DataFrame],
    offices: DataFrame,
    editions: OutputVersionStore,
    as_array: bool = False,
) -> StreamJob:
    """Create a job that publishes a period's outputs from the announced snapshot with the highest id.

    The outputs are four tables, two CSV files and the JSON records. With ``as_array``, the records are also
    published as a single JSON array for the dashboard page to load.
    """
    json_writers = (
        [write_json_records, write_json_array] if as_array else [write_json_records]
    )

    def write_outputs(sheet: DataFrame, outputs: PeriodOutputs) -> None:
        write_report = partial(
            write_batch_report,
            prepare_sites(sheet, outputs.period.start),
            offices,
            outputs,
        )
        run_concurrently(
            write_report, *[partial(writer, sheet, outputs) for writer in json_writers]
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if snapshots := collect_announced_snapshots(batch_df):
            RefreshLog(editions).refresh(
                snapshots, read_downloads, write_outputs, batch_id
            )

    folder = f"{editions.folder}/{editions.job}/period={editions.period.key}"
    return StreamJob(
        announcements_df,
        folder,
        process_batch,
        partial(read_published_report, editions),
        _observed_metrics(),
    )


def read_published_report(editions: OutputVersionStore) -> DataFrame:
    """Return the union of the four published tables with their ``snapshot_id``; empty if nothing is published yet."""
    if (version := editions.published()) is None:
        return create_literal_df(
            editions.spark, [], f"snapshot_id long, {STATIC_REPORT_SCHEMA}"
        )
    reader = editions.spark.read.schema(STATIC_REPORT_SCHEMA)
    tables = {
        section: reader.parquet(version.outputs.path(section)) for section in SECTIONS
    }
    return union_sections(tables).select(
        F.lit(version.snapshot_id).cast("long").alias("snapshot_id"), "*"
    )


def quarterly_files_job(
    announcements_df: DataFrame,
    read_downloads: Callable[[], DataFrame],
    folder: str,
    keep: int | None = None,
) -> StreamJob:
    """Create a job that publishes each snapshot's files for the latest closed quarter as of its announcement."""
    spark = announcements_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        snapshots = collect_announced_snapshots(
            batch_df.withColumn("day", quarter_start("announced_at")), "day"
        )

        def refresh_quarter(day: date) -> None:
            log = RefreshLog(
                OutputVersionStore(
                    spark, folder, Period.latest_closed_quarter(day), QUARTERLY, keep
                )
            )
            quarter_snapshots = [
                snapshot[1:] for snapshot in snapshots if snapshot.day == day
            ]
            log.refresh(
                quarter_snapshots, read_downloads, _write_quarterly_files, batch_id
            )

        run_concurrently(
            *[
                partial(refresh_quarter, day)
                for day in {snapshot.day for snapshot in snapshots}
            ]
        )

    read_files = partial(read_quarterly_files, spark, folder)
    return StreamJob(
        announcements_df,
        f"{folder}/{QUARTERLY}",
        process_batch,
        read_files,
        _observed_metrics(),
    )


def publish_quarter(
    sheet: DataFrame,
    snapshot_id: int,
    folder: str,
    today: date | None = None,
    keep: int | None = None,
) -> None:
    """Publish a snapshot's two CSV files and JSON records for the latest closed quarter as of ``today``.

    ``today`` defaults to the current date. Nothing changes if a newer snapshot is already published for that quarter.
    Other quarters are not affected.
    """
    period = Period.latest_closed_quarter(today or date.today())
    with OutputVersionStore(
        sheet.sparkSession, folder, period, QUARTERLY, keep
    ).publishing(snapshot_id) as outputs:
        _write_quarterly_files(sheet, outputs)


def read_quarterly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from every quarter's published files, tagged with their source snapshot."""

    def read_output(
        snapshot_id: int, outputs: PeriodOutputs, output_name: str
    ) -> DataFrame:
        if output_name == "records":
            records_df = read_exported_raw_records(
                spark,
                outputs.path(output_name),
                ["office", "planned_end", "last_contact_date"],
            )
        else:
            records_df = read_csv_records(spark, outputs.path(f"{output_name}_csv"))
        metadata = {
            "period": F.lit(outputs.period.key),
            "snapshot_id": F.lit(snapshot_id),
            "output": F.lit(output_name),
        }
        return records_df.withColumnRenamed("row_id", "record_no").withColumns(metadata)

    published_versions = [
        store.published() for store in list_version_stores(spark, folder, QUARTERLY)
    ]
    readers = [
        partial(read_output, version.snapshot_id, version.outputs, output_name)
        for version in published_versions
        for output_name in ("summary", "completed", "records")
    ]
    return union_all(
        [
            create_literal_df(spark, [], _FILE_RECORDS_SCHEMA),
            *run_concurrently(*readers),
        ]
    )


def _write_quarterly_files(sheet: DataFrame, outputs: PeriodOutputs) -> None:
    active_df = prepare_sites(sheet, outputs.period.start)
    with cached(static_outcomes(static_rating_counts(active_df))) as completed_df:
        run_concurrently(
            partial(write_summary_csv, static_summary(active_df), outputs),
            partial(write_completed_csv, completed_df, outputs),
            partial(write_json_records, sheet, outputs),
        )


def _observed_metrics() -> dict[str, Column]:
    return {"announcements": F.count("*"), "highest_snapshot_id": F.max("snapshot_id")}
