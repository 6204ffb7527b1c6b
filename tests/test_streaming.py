"""Streaming results must match batch results regardless of micro-batch boundaries, restarts and replays."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from rosterlens.period import Period
from rosterlens.plans import reports, streams
from rosterlens.plans.workbooks import scan_workbooks, validate_workbooks
from rosterlens.sinks.editions import OutputVersionStore
from rosterlens.sources.tables import stream_table
from rosterlens.streaming.refresh import REFRESH, publish_quarter, read_quarterly_files
from rosterlens.streaming.sites import enrolments_job
from tests.support.compare import connect_duckdb, collect_sorted
from tests.support.small_roster import PERIOD, SITES
from tests.support.streams import run_stream_with_restarts
from tests.support.tables import (
    append_file,
    create_arrow_table,
    at,
    create_df,
    make_site,
)
from tests.support.workbook_files import make_download_row, build_roster_workbook

STREAMED_TABLES = {
    "stream_site_locations": "sites",
    "stream_cohort_timeline": "sites",
    "stream_completed_cohorts": "sites",
    "stream_quarterly_enrolments": "sites",
    "stream_office_summary": "site_records",
    "stream_request_answers": "report_requests",
    "refresh_on_snapshot": "snapshots",
}


def test_running_query_picks_up_files_with_old_modification_times(spark, tmp_path):
    append_file(tmp_path, "sites", [make_site()])
    job = enrolments_job(
        stream_table(spark, str(tmp_path), "sites"), str(tmp_path / "job")
    )
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            create_arrow_table("sites", [make_site(), make_site()]), late_file
        )
        os.utime(late_file, (0, at("2020-01-01").timestamp()))
        (tmp_path / "sites.parquet" / late_file.name).hardlink_to(late_file)
        # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.read(), "site_count") == [(3,)]


@pytest.fixture(scope="module")
def winning_rows(spark, awkward_dir):
    """Return the rows of each file's latest valid download, computed independently from a batch scan."""
    valid_ids = {
        row.workbook_id
        for row in validate_workbooks(spark, awkward_dir).collect()
        if row.status == "ok"
    }
    downloads = pq.read_table(f"{awkward_dir}/workbooks.parquet").to_pylist()
    downloads.sort(key=lambda row: (row["downloaded_at"], row["workbook_id"]))
    latest_id_by_file = {
        row["file_name"]: row["workbook_id"]
        for row in downloads
        if row["workbook_id"] in valid_ids
    }
    rows_df = scan_workbooks(spark, awkward_dir)
    return rows_df.filter(rows_df.workbook_id.isin(*latest_id_by_file.values()))


def test_workbook_rows_match_latest_valid_downloads(
    spark, awkward_dir, tmp_path, winning_rows
):
    result_df = run_stream_with_restarts(
        spark, streams.replace_workbook_rows, "workbooks", awkward_dir, tmp_path
    )
    assert (
        result_df.dtypes == winning_rows.dtypes
        and collect_sorted(result_df) == collect_sorted(winning_rows) != []
    )
    assert spark.read.parquet(str(tmp_path / "job" / "rejected_workbooks")).count() == 4


def test_only_newer_valid_download_replaces_file_rows(spark, tmp_path):
    def ingest_downloads(*downloads):
        append_file(tmp_path, "workbooks", downloads)
        return collect_sorted(
            streams.replace_workbook_rows(
                spark, str(tmp_path), folder=str(tmp_path / "job")
            ),
            "workbook_id",
        )

    one_site = build_roster_workbook([make_site()])
    two_sites = build_roster_workbook([make_site(), make_site()])
    assert ingest_downloads(
        make_download_row(1, two_sites, day=5),
        make_download_row(2, one_site, "other.xlsx"),
    ) == [(1,), (1,), (2,)]
    assert ingest_downloads(
        make_download_row(3, two_sites, day=4), make_download_row(4, b"", day=6)
    ) == [(1,), (1,), (2,)]
    assert ingest_downloads(make_download_row(5, build_roster_workbook([]), day=5)) == [
        (2,)
    ]


def test_only_newer_snapshot_is_published(spark, tmp_path):
    def ingest_snapshot(snapshot_id, *offices):
        append_file(
            tmp_path,
            "snapshot_sites",
            [make_site(snapshot_id=snapshot_id, office=office) for office in offices],
        )
        append_file(
            tmp_path,
            "snapshots",
            [{"snapshot_id": snapshot_id, "announced_at": at("2025-10-01")}],
        )
        report_df = streams.refresh_on_snapshot(
            spark, str(tmp_path), folder=str(tmp_path / "job")
        )
        return set(collect_sorted(report_df, "snapshot_id", "office"))

    assert ingest_snapshot(2, "BTO", "ITO") == {(2, "BTO"), (2, "ITO"), (2, "Total")}
    assert ingest_snapshot(4, "ITO") == {(4, "ITO"), (4, "Total")}
    assert ingest_snapshot(3, "BTO") == {(4, "ITO"), (4, "Total")}
    assert ingest_snapshot(5) == {(5, "Total")}
    versions = list(
        OutputVersionStore(spark, str(tmp_path / "job"), PERIOD, REFRESH).history()
    )
    assert [version.snapshot_id for version in versions] == [5, 4, 2]
    assert set(os.listdir(versions[1].outputs.folder)) >= {
        "summary_csv",
        "completed_csv",
        "records",
    }


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_office_summary", "site_records"),
        ("stream_workbook_summary", "workbooks"),
    ],
)
def test_summary_has_total_row_for_empty_source(spark, tmp_path, name, table):
    (tmp_path / f"{table}.parquet").mkdir()
    summary_df = getattr(streams, name)(spark, str(tmp_path))
    assert collect_sorted(summary_df, "office", "is_total", "total_participants") == [
        ("Total", True, 0)
    ]


def test_stream_matches_batch_when_periods_share_job_directory(spark, tmp_path):
    append_file(tmp_path, "sites", SITES)
    for period in (PERIOD, Period.quarter_of(date(2026, 1, 1))):
        streamed_df = streams.stream_cohort_timeline(
            spark, str(tmp_path), period=period, folder=str(tmp_path / "job")
        )
        batch_df = reports.cohort_timeline_static(spark, str(tmp_path), period=period)
        common_columns = streamed_df.drop("site_count").columns
        assert collect_sorted(streamed_df, *common_columns) == collect_sorted(
            batch_df, *common_columns
        )


def test_superseded_download_does_not_affect_summary(spark, tmp_path):
    def ingest_downloads(*downloads):
        append_file(tmp_path, "workbooks", downloads)
        summary_df = streams.stream_workbook_summary(
            spark, str(tmp_path), folder=str(tmp_path / "job")
        )
        return collect_sorted(summary_df, "office", "total_participants")

    outlier_workbook = build_roster_workbook(
        [make_site(participants=1e18), make_site(office="ITO", participants=1e300)]
    )
    other_download = make_download_row(
        1, build_roster_workbook([make_site(participants=3)]), "other.xlsx"
    )
    assert ("ITO", None) in ingest_downloads(
        other_download, make_download_row(2, outlier_workbook)
    )
    assert ingest_downloads(
        make_download_row(
            3, build_roster_workbook([make_site(participants=0.5)]), day=2
        )
    ) == [("BTO", 3), ("Total", 3)]


def test_each_quarter_publishes_its_highest_announced_snapshot_id(spark, tmp_path):
    def ingest_announcements(*announcements):
        append_file(
            tmp_path,
            "snapshots",
            [{"snapshot_id": n, "announced_at": at(day)} for n, day in announcements],
        )
        return streams.publish_quarterly_files(spark, str(tmp_path), folder=job_dir)

    def collect_totals(df):
        return collect_sorted(
            df.filter("record LIKE 'Total,%'"), "period", "snapshot_id", "record"
        )

    job_dir = str(tmp_path / "job")
    q2_key = "20250401_to_20250630"
    append_file(
        tmp_path,
        "snapshot_sites",
        [{**row, "snapshot_id": 2} for row in SITES] + [make_site(snapshot_id=1)],
    )
    published_df = ingest_announcements((2, "2025-09-30T23:59"), (2, "2025-10-01"))
    expected_totals = [
        (q2_key, 2, "Total,4,4,1,122,5,125%"),
        (PERIOD.key, 2, "Total,3,4,1,22,4,133%"),
    ]
    assert collect_totals(published_df) == expected_totals
    last_records_df = published_df.filter("output = 'records' AND record_no = 11")
    assert (
        collect_sorted(
            last_records_df, "office", "planned_end", "null_members", "record"
        )
        == [("BTO", None, 7, None)] * 2
    )
    assert (
        collect_totals(ingest_announcements((1, "2025-11-01"), (2, "2025-12-01")))
        == expected_totals
    )

    # Snapshot 3 is an empty sheet.
    assert (
        ingest_announcements((3, "2025-12-31"))
        .filter(f"period = '{PERIOD.key}'")
        .count()
        == 3
    )
    publish_quarter(create_df(spark, [make_site()]), 3, job_dir, date(2025, 10, 5))
    assert collect_totals(read_quarterly_files(spark, job_dir)) == [
        expected_totals[0],
        (PERIOD.key, 3, "Total,1,0,0,1,0,0%"),
    ]
