"""Tests for atomic publishing of a run's outputs and retention of old output versions."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from rosterlens import storage
from rosterlens.cli import main
from rosterlens.period import Period
from rosterlens.plans.catalog import named_queries
from rosterlens.reports.runs import run_report
from rosterlens.sinks.editions import OutputVersionStore, read_published
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.streaming.refresh import QUARTERLY, REFRESH, publish_quarter
from tests.support.compare import collect_sorted
from tests.support.file_systems import mount_hadoop_path
from tests.support.small_roster import PERIOD, SITES
from tests.support.tables import append_file, at, create_df, make_site
from tests.support.workbook_files import make_download_row, build_roster_workbook

INJECTED_FAILURE = Mock(side_effect=OSError("planned failure"))


def read_all_files(directory: Path | str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def publish_note(
    store: OutputVersionStore, text: str, snapshot_id: int | None = None
) -> None:
    with store.publishing(snapshot_id) as outputs:
        storage.create_file_if_absent(store.spark, f"{outputs.folder}/note", text)


def read_notes(output_dir: Path) -> list[str]:
    return sorted(path.read_text() for path in output_dir.glob("editions/*/note"))


@pytest.mark.parametrize(
    "step",
    ["static_summary", "write_completed_csv", "write_json_array", "write_single_page"],
)
def test_failure_at_any_step_preserves_previous_report(
    spark, offices, tmp_path, monkeypatch, step
):
    store = OutputVersionStore(spark, str(tmp_path), PERIOD)
    run_report(create_df(spark, SITES), offices, store)
    files_before = read_all_files(tmp_path)
    monkeypatch.setattr(f"rosterlens.reports.runs.{step}", INJECTED_FAILURE)
    with pytest.raises(OSError, match="planned failure"):
        run_report(
            create_df(spark, SITES[8:]),
            offices,
            store,
            as_array=True,
            page_title="roster.xlsx",
        )
    assert read_all_files(tmp_path) == files_before
    assert read_published(spark, str(tmp_path), "locations").count() == 5


@pytest.mark.parametrize(
    "name", ["workbook_reports", "write_workbook_csvs", "workbook_report_pages"]
)
def test_failed_rerun_preserves_workbook_outputs(spark, tmp_path, monkeypatch, name):
    query = named_queries()[name]
    output_dir = tmp_path / "out"
    append_file(
        tmp_path, "workbooks", [make_download_row(1, build_roster_workbook(SITES))]
    )
    query(spark, str(tmp_path), folder=str(output_dir))
    files_before = read_all_files(output_dir)
    append_file(
        tmp_path,
        "workbooks",
        [make_download_row(2, build_roster_workbook([make_site()]))],
    )
    monkeypatch.setattr(PeriodOutputs, "write_file_per_workbook", INJECTED_FAILURE)
    with pytest.raises(OSError, match="planned failure"):
        query(spark, str(tmp_path), folder=str(output_dir))
    assert read_all_files(output_dir) == files_before


def test_rerun_of_same_snapshot_preserves_published_files(spark, tmp_path):
    store = OutputVersionStore(spark, str(tmp_path), PERIOD, QUARTERLY)
    publish_quarter(create_df(spark, SITES), 3, str(tmp_path), date(2025, 10, 5))
    first_version = store.published()
    files_before = read_all_files(first_version.outputs.folder)
    publish_quarter(
        create_df(spark, [make_site()]), 3, str(tmp_path), date(2025, 10, 5)
    )
    assert read_all_files(first_version.outputs.folder) == files_before
    assert store.published()[:2] == (2, 3)


def test_uncommitted_outputs_are_not_visible_to_readers(spark, tmp_path):
    store = OutputVersionStore(spark, mount_hadoop_path(spark, tmp_path), PERIOD)
    with store.publishing() as outputs:
        outputs.write_table("numbers", spark.range(1))
        with pytest.raises(ValueError, match="published no numbers"):
            read_published(spark, store.folder, "numbers")
    with store.publishing() as outputs:
        outputs.write_table("numbers", spark.range(0))
        assert collect_sorted(read_published(spark, store.folder, "numbers")) == [
            (PERIOD.key, 0)
        ]
    assert read_published(spark, store.folder, "numbers").isEmpty()


def test_slow_run_of_older_snapshot_does_not_replace_newer_version(spark, tmp_path):
    store = OutputVersionStore(spark, str(tmp_path), PERIOD)
    with store.publishing(snapshot_id=1):
        publish_note(store, "newer", snapshot_id=2)
    assert (
        store.published()[:2] == (1, 2) and len(list(tmp_path.glob("editions/*"))) == 1
    )


def test_concurrent_runs_get_unique_version_numbers(spark, tmp_path):
    store = OutputVersionStore(spark, str(tmp_path), PERIOD)
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda text: publish_note(store, text), "abcdef"))
    history = list(store.history())
    assert [version.number for version in history] == [6, 5, 4, 3, 2, 1]
    assert sorted(
        Path(version.outputs.folder, "note").read_text() for version in history
    ) == list("abcdef")


def test_retention_is_opt_in_and_scoped_to_job_and_period(spark, tmp_path):
    publish_note(
        OutputVersionStore(spark, str(tmp_path), PERIOD, job="view"), "other job"
    )
    publish_note(
        OutputVersionStore(spark, str(tmp_path), Period.quarter_of(date(2025, 1, 1))),
        "other period",
    )
    for text in "123":
        publish_note(OutputVersionStore(spark, str(tmp_path), PERIOD), text)
    assert read_notes(tmp_path)[:3] == ["1", "2", "3"]

    publish_note(OutputVersionStore(spark, str(tmp_path), PERIOD, keep=2), "4")
    assert read_notes(tmp_path) == ["3", "4", "other job", "other period"]
    with pytest.raises(OSError), OutputVersionStore(
        spark, str(tmp_path), PERIOD, keep=1
    ).publishing():
        INJECTED_FAILURE()
    assert read_notes(tmp_path)[:2] == ["3", "4"]
    with pytest.raises(ValueError, match="published edition"):
        OutputVersionStore(spark, str(tmp_path), PERIOD, keep=0)


def test_expired_versions_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch, capsys
):
    store = OutputVersionStore(spark, str(tmp_path), PERIOD, keep=1)
    publish_note(store, "earlier run")
    monkeypatch.setattr(storage, "_own_folders", {})
    publish_note(store, "replaced")
    publish_note(store, "published")
    assert read_notes(tmp_path) == ["earlier run", "published"]

    monkeypatch.setattr("rosterlens.cli.build_session", lambda: spark)
    main(["expired", "--output-dir", str(tmp_path)])
    assert [
        Path(line, "note").read_text() for line in capsys.readouterr().out.splitlines()
    ] == ["earlier run"]
    assert not storage.remove_managed_folder(str(tmp_path)) and tmp_path.exists()


def test_refresh_retains_latest_versions(spark, tmp_path):
    for snapshot_id in (1, 2, 3):
        append_file(tmp_path, "snapshot_sites", [make_site(snapshot_id=snapshot_id)])
        append_file(
            tmp_path,
            "snapshots",
            [{"snapshot_id": snapshot_id, "announced_at": at("2025-10-01")}],
        )
        report_df = named_queries()["refresh_on_snapshot"](
            spark, str(tmp_path), folder=str(tmp_path), keep=2
        )
    history = OutputVersionStore(spark, str(tmp_path), PERIOD, REFRESH).history()
    assert [
        version.snapshot_id
        for version in history
        if Path(version.outputs.folder).exists()
    ] == [3, 2]
    assert set(collect_sorted(report_df, "snapshot_id")) == {(3,)}


def test_watch_republishes_and_applies_retention_until_stopped(
    spark, tmp_path, monkeypatch
):
    def add_snapshot_and_wait(snapshot_id):
        append_file(tmp_path, "snapshot_sites", [make_site(snapshot_id=snapshot_id)])
        # Stage the file and hard-link it into place so the running stream never reads a partial file.
        append_file(
            tmp_path / "drafts",
            "snapshots",
            [{"snapshot_id": snapshot_id, "announced_at": at("2025-10-01")}],
        )
        relative_path = f"snapshots.parquet/part-{snapshot_id}.parquet"
        (tmp_path / relative_path).hardlink_to(tmp_path / "drafts" / relative_path)
        deadline = time.monotonic() + 120
        while store.is_behind(snapshot_id) or store.expired():
            assert time.monotonic() < deadline and not watch_future.done()
            time.sleep(0.2)

    monkeypatch.setattr("rosterlens.cli.build_session", lambda: spark)
    (tmp_path / "snapshots.parquet").mkdir()
    store = OutputVersionStore(spark, str(tmp_path), PERIOD, REFRESH, keep=1)
    options = {
        "data": tmp_path,
        "output-dir": tmp_path,
        "today": "2025-10-01",
        "every": "1 second",
        "keep": 1,
    }
    with ThreadPoolExecutor() as pool:
        watch_future = pool.submit(
            main,
            [
                "watch",
                "--array",
                *(f"--{name}={value}" for name, value in options.items()),
            ],
        )
        try:
            add_snapshot_and_wait(0)
            add_snapshot_and_wait(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert watch_future.result() is None
    [version_dir] = tmp_path.glob("editions/*")
    assert (version_dir / f"records_array/period={PERIOD.key}/records.json").is_file()
