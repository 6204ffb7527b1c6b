"""Check that every refresh logs its outcome, whether it succeeds or fails."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from rosterlens.plans import streams
from rosterlens.plans.workbooks import validate_workbooks
from rosterlens.reports.prepare import prepare_sites
from rosterlens.reports.runs import run_workbook_reports
from rosterlens.reports.tables import SECTIONS
from rosterlens.schema import SHEET_COLUMNS
from rosterlens.sinks.editions import list_version_stores
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.offices import read_offices
from rosterlens.sources.workbooks import (
    parse_sheet_dates,
    decode_workbooks,
    read_downloads,
)
from rosterlens.streaming.journal import read_journal
from rosterlens.streaming.refresh import QUARTERLY
from rosterlens.streaming.refresh_log import RefreshLog
from rosterlens.streaming.roster_reports import RosterReports
from tests.support.compare import collect_sorted
from tests.support.small_roster import PERIOD, SITES
from tests.support.streams import run_stream_with_restarts
from tests.support.tables import append_file, at, make_site
from tests.support.workbook_files import make_download_row, build_roster_workbook

INJECTED_FAILURE = Mock(side_effect=OSError("planned failure"))


def append_snapshot(
    data_dir: Path,
    snapshot_id: int,
    sites: list[dict],
    announced_at: str = "2025-10-01",
) -> None:
    append_file(
        data_dir,
        "snapshot_sites",
        [{**row, "snapshot_id": snapshot_id} for row in sites],
    )
    append_file(
        data_dir,
        "snapshots",
        [{"snapshot_id": snapshot_id, "announced_at": at(announced_at)}],
    )


def test_failed_refresh_is_logged_and_recovers_on_restart(spark, tmp_path, monkeypatch):
    def refresh():
        return set(
            collect_sorted(
                streams.refresh_on_snapshot(spark, str(tmp_path), folder=job_dir),
                "snapshot_id",
            )
        )

    def read_log():
        columns = "snapshot_id outcome announcements loaded_rows active_rows failed_attempts message".split()
        return collect_sorted(
            streams.snapshot_refresh_log(spark, str(tmp_path), folder=job_dir), *columns
        )

    job_dir = str(tmp_path / "job")
    assert read_log() == []
    append_snapshot(tmp_path, 2, SITES)
    assert refresh() == {(2,)}

    append_snapshot(tmp_path, 3, [make_site()])
    append_snapshot(tmp_path, 1, [])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("rosterlens.reports.runs.write_completed_csv", INJECTED_FAILURE)
        refresh()
    late_entry = (1, "superseded", 1, 0, 0, 0, None)
    assert read_log() == [
        late_entry,
        (2, "published", 1, 11, 9, 0, None),
        (3, "failed", 1, 1, 1, 1, "planned failure"),
    ]

    assert refresh() == {(3,)}
    assert read_log() == [
        late_entry,
        (2, "superseded", 1, 11, 9, 0, None),
        (3, "published", 1, 1, 1, 1, "planned failure"),
    ]

    journal = (
        read_journal(spark, f"{job_dir}/refresh/period={PERIOD.key}")
        .orderBy("logged_at")
        .collect()
    )
    assert [(row.event, row.batch_id, row.observed) for row in journal] == [
        ("batch", 0, {"announcements": 1, "highest_snapshot_id": 2}),
        ("stopped", None, None),
        ("failed", None, None),
        ("batch", 1, {"announcements": 2, "highest_snapshot_id": 3}),
        ("stopped", None, None),
    ]
    assert (
        "planned failure" in journal[2].message
        and len({row.run_id for row in journal}) == 3
    )
    assert not spark.streams._jsqm.listListeners()


def test_unreadable_snapshot_is_logged_without_row_counts(spark, tmp_path):
    append_file(
        tmp_path, "snapshots", [{"snapshot_id": 1, "announced_at": at("2025-10-01")}]
    )
    with pytest.raises(StreamingQueryException):
        streams.refresh_on_snapshot(spark, str(tmp_path), folder=str(tmp_path))
    [row] = streams.snapshot_refresh_log(
        spark, str(tmp_path), folder=str(tmp_path)
    ).collect()
    assert (row.outcome, row.loaded_rows, row.error) == (
        "failed",
        None,
        "AnalysisException",
    )
    assert "snapshot_sites" in row.message


def test_each_quarter_has_separate_log(spark, tmp_path):
    append_snapshot(tmp_path, 1, SITES, "2025-07-01")
    append_snapshot(tmp_path, 1, [], "2025-10-01")
    append_snapshot(tmp_path, 2, [make_site()], "2025-12-31")
    streams.publish_quarterly_files(spark, str(tmp_path), folder=str(tmp_path))
    log_dfs = [
        RefreshLog(store).read()
        for store in list_version_stores(spark, str(tmp_path), QUARTERLY)
    ]
    assert [
        collect_sorted(log_df, "snapshot_id", "outcome", "active_rows")
        for log_df in log_dfs
    ] == [
        [(1, "published", 10)],
        [(1, "superseded", 9), (2, "published", 1)],
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_streaming_download_outcomes_match_batch_jobs(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    if folder == "awkward_dir":
        log_df = run_stream_with_restarts(
            spark, streams.refresh_outcome_log, "workbooks", data_dir, tmp_path
        )
    else:
        log_df = streams.refresh_outcome_log(
            spark, data_dir, folder=str(tmp_path / "job")
        )

    downloads_df = read_downloads(spark, data_dir)
    validations = {
        row.workbook_id: row for row in validate_workbooks(spark, data_dir).collect()
    }
    downloads = collect_sorted(
        downloads_df, "downloaded_at", "workbook_id", "file_name"
    )
    latest_valid_ids = {
        name: workbook_id
        for _, workbook_id, name in downloads
        if validations[workbook_id].status == "ok"
    }
    batch_report = run_workbook_reports(
        downloads_df,
        read_offices(spark, data_dir),
        PeriodOutputs(str(tmp_path), PERIOD),
    )
    sites_df = prepare_sites(
        parse_sheet_dates(decode_workbooks(downloads_df)), PERIOD.start, ["workbook_id"]
    )
    active_counts, *section_counts = (
        Counter(collect_sorted(df, "workbook_id"))
        for df in (sites_df, *map(batch_report.get, SECTIONS))
    )

    def build_expected_row(downloaded_at, workbook_id, name):
        validation = validations[workbook_id]
        key = (workbook_id,)
        outcome = (
            "superseded",
            None,
            validation.data_rows,
            active_counts[key],
            latest_valid_ids.get(name),
            *[None] * 4,
        )
        if validation.status != "ok":
            outcome = ("failed", validation.status, None, None, *outcome[4:])
        elif latest_valid_ids[name] == workbook_id:
            outcome = (
                "published",
                *outcome[1:5],
                *(counts[key] for counts in section_counts),
            )
        return workbook_id, name, downloaded_at, *outcome

    assert collect_sorted(log_df.drop("message")) == sorted(
        build_expected_row(*download) for download in downloads
    )
    for section, actual_df in (
        RosterReports(spark, f"{tmp_path}/job/period={PERIOD.key}", PERIOD)
        .tables()
        .items()
    ):
        expected_df = batch_report[section].filter(
            batch_report[section].workbook_id.isin(*latest_valid_ids.values())
        )
        assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
            expected_df
        )


def test_invalid_downloads_and_failed_writes_leave_report_unchanged(
    spark, tmp_path, monkeypatch
):
    def ingest(*downloads):
        append_file(tmp_path, "workbooks", downloads)
        streams.refresh_outcome_log(spark, str(tmp_path), folder=str(tmp_path))

    def read_published_tables():
        return {section: collect_sorted(df) for section, df in reports.tables().items()}

    def read_log():
        return collect_sorted(reports.outcomes().drop("file_name", "downloaded_at"))

    reports = RosterReports(spark, f"{tmp_path}/period={PERIOD.key}", PERIOD)
    null_counts = [None] * 4
    ingest(make_download_row(1, build_roster_workbook(SITES), day=2))
    initial_tables = read_published_tables()
    # Download 2 is deliberately truncated.
    ingest(
        make_download_row(2, build_roster_workbook(SITES)[:-40], day=3),
        make_download_row(3, build_roster_workbook(SITES, SHEET_COLUMNS[2:]), day=3),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr("rosterlens.reports.runs.static_completed", INJECTED_FAILURE)
        ingest(
            make_download_row(4, build_roster_workbook([make_site()]), day=1),
            make_download_row(5, build_roster_workbook([]), day=2),
        )
    assert read_published_tables() == initial_tables
    assert read_log() == [
        (1, "published", None, None, 11, 9, 1, 5, 4, 5, 2),
        (
            2,
            "failed",
            "unreadable",
            "not an .xlsx workbook with a readable first sheet",
            None,
            None,
            1,
            *null_counts,
        ),
        (
            3,
            "failed",
            "missing_columns",
            "row 1 lacks the required headers Cohort Name, Office",
            None,
            None,
            1,
        )
        + tuple(null_counts),
        (4, "superseded", None, None, 1, 1, 1, *null_counts),
        (5, "failed", "write_failed", "planned failure", None, None, 1, *null_counts),
    ]

    ingest()
    assert [row[1] for row in read_log()] == [
        "superseded",
        "failed",
        "failed",
        "superseded",
        "published",
    ]
    assert read_log()[-1] == (5, "published", None, None, 0, 0, 5, 0, 0, 1, 0)
    journal = read_journal(spark, f"{tmp_path}/period={PERIOD.key}").collect()
    assert sum(row.observed["downloads"] for row in journal if row.observed) == 5
    assert [
        "planned failure" in row.message for row in journal if row.event == "failed"
    ] == [True]


def test_rosters_are_refreshed_and_read_independently(spark, tmp_path):
    def ingest(*downloads):
        append_file(tmp_path, "workbooks", downloads)
        return streams.refresh_outcome_log(spark, str(tmp_path), folder=str(tmp_path))

    reports = RosterReports(spark, f"{tmp_path}/period={PERIOD.key}", PERIOD)
    empty_log_df = ingest()
    assert empty_log_df.isEmpty() and reports.tables() == {}
    ingest(
        make_download_row(1, build_roster_workbook(SITES), "a.xlsx"),
        make_download_row(2, build_roster_workbook(SITES), "b.xlsx"),
    )
    assert (
        ingest(
            make_download_row(
                3, build_roster_workbook([make_site(office="ITO")]), "b.xlsx"
            )
        ).dtypes
        == empty_log_df.dtypes
    )
    assert collect_sorted(
        reports.tables("b.xlsx")["summary"], "workbook_id", "office"
    ) == [(3, "ITO"), (3, "Total")]
    assert (
        collect_sorted(reports.tables("a.xlsx")["completed"], "file_name")
        == [("a.xlsx",)] * 2
    )
    assert reports.tables("A.xlsx") == {}
