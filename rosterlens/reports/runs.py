"""Run reports on a raw sheet or multiple workbooks, and publish the outputs by period."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import parse_iso_date
from rosterlens.period import Period
from rosterlens.reports.completed import (
    static_completed,
    static_outcomes,
    static_rating_counts,
)
from rosterlens.reports.locations import static_locations
from rosterlens.reports.offices import office_choices
from rosterlens.reports.pages import write_single_page
from rosterlens.reports.prepare import (
    REPORT_COLUMNS,
    filter_active,
    parse_dates,
    prepare_sites,
)
from rosterlens.reports.summary import static_summary
from rosterlens.reports.tables import (
    SECTIONS,
    load_counts_by_group,
    dashboard_view,
    sum_load_counts,
)
from rosterlens.reports.timeline import static_timeline
from rosterlens.schema import SCHEDULE_COLUMNS, conform_schema
from rosterlens.session import run_concurrently
from rosterlens.sinks.csv_files import write_completed_csv, write_summary_csv
from rosterlens.sinks.editions import OutputVersionStore
from rosterlens.sinks.json_records import write_json_array, write_json_records
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.json_records import read_exported_sites
from rosterlens.sources.workbooks import (
    parse_sheet_dates,
    decode_workbooks,
    get_valid_workbooks,
    rejected_workbooks,
)
from rosterlens.storage import cached, checkpoint, measured

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportRun:
    """Result of a report run: the loaded and active row counts, and the tables keyed by section."""

    loaded_rows: int
    active_rows: int
    tables: dict[str, DataFrame]


def run_report(
    sheet: DataFrame,
    offices: DataFrame,
    version_store: OutputVersionStore,
    *,
    interactive: bool = False,
    as_array: bool = False,
    extra_columns: bool = False,
    page_title: str | None = None,
) -> ReportRun:
    """Publish the batch report of a sheet: its four tables, and the summary and completed cohorts as CSV.

    With ``interactive``, also build the dashboard, and return its results instead. With ``as_array``, also write
    the records as one JSON array; ``extra_columns`` passes unknown columns through to the records. With ``page_title``,
    also write the HTML page. All outputs are published atomically as one version, so a failure leaves the previous
    report intact. A sheet that lacks a required column is rejected before anything is written.
    """
    active = prepare_sites(sheet, version_store.period.start)
    with version_store.publishing() as outputs:
        batch_report_task = partial(write_batch_report, active, offices, outputs)
        json_array_tasks = (
            [partial(write_json_array, sheet, outputs, extra_columns)]
            if as_array
            else []
        )
        if interactive:
            dashboard_task = partial(
                _write_dashboard, sheet, offices, outputs, extra_columns
            )
            run, (_, tables), *_ = run_concurrently(
                dashboard_task, batch_report_task, *json_array_tasks
            )
        else:
            loaded_rows, (active_rows, tables), *_ = run_concurrently(
                sheet.count, batch_report_task, *json_array_tasks
            )
            run = ReportRun(loaded_rows, active_rows, tables)
        if page_title is not None:
            write_single_page(tables, page_title, offices, outputs)
    log.info(
        "%s: loaded %d rows, %d left after filtering",
        outputs.period.key,
        run.loaded_rows,
        run.active_rows,
    )
    log.info("published %s", outputs.folder)
    return run


def run_workbook_reports(
    downloads: DataFrame,
    offices: DataFrame,
    outputs: PeriodOutputs,
    sections: Sequence[str] = SECTIONS,
) -> dict[str, DataFrame]:
    """Write the batch report for every valid workbook, as one table per section, keyed by ``workbook_id``.

    Returns those tables plus ``workbooks``, which lists the valid workbooks. Invalid ones go to ``rejected_workbooks``.
    """
    decoded_df = measured(decode_workbooks(downloads, REPORT_COLUMNS))
    workbooks, _, active = run_concurrently(
        partial(outputs.write_table, "workbooks", get_valid_workbooks(decoded_df)),
        partial(
            outputs.write_table, "rejected_workbooks", rejected_workbooks(decoded_df)
        ),
        lambda: measured(
            prepare_sites(
                parse_sheet_dates(decoded_df),
                outputs.period.start,
                keep=["workbook_id"],
            )
        ),
    )
    tables = write_static_tables(
        active, offices, outputs, workbooks.select("workbook_id"), sections
    )
    return {"workbooks": workbooks, **tables}


def archive_completed_cohorts(
    snapshots_by_period: Mapping[Period, DataFrame], folder: str
) -> None:
    """Write the completed cohorts from each period's snapshot to ``completed_archive``.

    Only the given periods are overwritten. A snapshot with no completed cohorts clears its period's partition.
    """

    def archive_period(period: Period, snapshot: DataFrame) -> None:
        rating_counts = static_rating_counts(
            filter_active(snapshot, period.start), ["snapshot_id"]
        )
        PeriodOutputs(folder, period).write_table(
            "completed_archive", static_outcomes(rating_counts, ["snapshot_id"])
        )

    run_concurrently(
        *[partial(archive_period, *entry) for entry in snapshots_by_period.items()]
    )


def write_static_tables(
    active: DataFrame,
    offices: DataFrame,
    outputs: PeriodOutputs,
    workbook_keys_df: DataFrame | None = None,
    sections: Sequence[str] = SECTIONS,
) -> dict[str, DataFrame]:
    """Build and write the requested batch report tables concurrently, and return them keyed by section.

    If ``workbook_keys_df`` is given (one row of key columns per workbook), each workbook is reported separately.
    """
    key_cols = [] if workbook_keys_df is None else workbook_keys_df.columns
    builders = {
        "locations": partial(static_locations, active, offices, key_cols),
        "timeline": partial(static_timeline, active, key_cols),
        "summary": partial(static_summary, active, workbook_keys_df),
        "completed": partial(static_completed, active, key_cols),
    }

    def write_section(section: str, build: Callable[[], DataFrame]) -> DataFrame:
        return outputs.write_table(
            f"workbook_{section}" if key_cols else section, build()
        )

    written_tables = run_concurrently(
        *[partial(write_section, section, builders[section]) for section in sections]
    )
    return dict(zip(sections, written_tables))


def write_batch_report(
    active: DataFrame, offices: DataFrame, outputs: PeriodOutputs
) -> tuple[int, dict[str, DataFrame]]:
    """Write the four tables and the two CSV files. Returns the number of active sites and the tables."""
    with cached(active):
        active_rows = active.count()
        tables = write_static_tables(active, offices, outputs)
    run_concurrently(
        partial(write_summary_csv, tables["summary"], outputs),
        partial(write_completed_csv, tables["completed"], outputs),
    )
    return active_rows, tables


def _write_dashboard(
    sheet: DataFrame, offices: DataFrame, outputs: PeriodOutputs, extra_columns: bool
) -> ReportRun:
    """Export the sheet, then build the initial dashboard view from the export so it matches what the browser loads.

    The office list and the load counts need only a few columns, so they share one pass that bypasses the JSON.
    """
    period_start = outputs.period.start
    parsed_df = parse_dates(conform_schema(sheet), SCHEDULE_COLUMNS, parse_iso_date)
    records, counts_by_office = run_concurrently(
        partial(write_json_records, sheet, outputs, extra_columns),
        partial(checkpoint, load_counts_by_group(parsed_df, ["office"], period_start)),
    )
    view, counts, _ = run_concurrently(
        partial(
            dashboard_view,
            read_exported_sites(sheet.sparkSession, records),
            offices,
            period_start,
        ),
        partial(
            outputs.write_table,
            "dashboard_counts",
            sum_load_counts(counts_by_office, period_start),
        ),
        partial(
            outputs.write_table,
            "office_choices",
            office_choices(counts_by_office, offices),
        ),
    )
    load_stats = counts.first()
    view["count"] = view["count"].withColumn(
        "start_date", F.lit(load_stats.earliest_start).cast("timestamp_ntz")
    )
    return ReportRun(load_stats.loaded_rows, load_stats.active_rows, view)
