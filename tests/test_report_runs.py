"""End-to-end tests of report runs through the library API and the CLI."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from rosterlens.cli import main
from rosterlens.period import Period
from rosterlens.reports.runs import run_report
from rosterlens.schema import SHEET_COLUMNS
from rosterlens.sinks.editions import OutputVersionStore, read_published
from tests.support.compare import collect_sorted
from tests.support.small_roster import PERIOD, SITES
from tests.support.tables import append_file, at, create_df, make_site
from tests.support.workbook_files import build_roster_workbook


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr("rosterlens.cli.build_session", lambda: spark)
    return lambda *args: main(list(map(str, args)))


def published(spark, output_dir: Path) -> Path:
    return Path(
        OutputVersionStore(spark, str(output_dir), PERIOD).published().outputs.folder
    )


def test_rerun_overwrites_only_target_period(spark, offices, tmp_path):
    previous_quarter = Period.quarter_of(date(2025, 4, 1))
    run = run_report(
        create_df(spark, SITES),
        offices,
        OutputVersionStore(spark, str(tmp_path), PERIOD),
    )
    assert (run.loaded_rows, run.active_rows) == (11, 9)
    run_report(
        create_df(spark, SITES),
        offices,
        OutputVersionStore(spark, str(tmp_path), previous_quarter),
    )
    run_report(
        create_df(spark, SITES[8:]),
        offices,
        OutputVersionStore(spark, str(tmp_path), PERIOD),
    )

    totals_df = read_published(spark, str(tmp_path), "summary").filter("is_total")
    assert collect_sorted(totals_df, "period", "total_participants") == [
        (previous_quarter.key, 122),
        (PERIOD.key, 7),
    ]
    assert set(
        collect_sorted(read_published(spark, str(tmp_path), "completed"), "period")
    ) == {(previous_quarter.key,)}
    [header_only_csv] = published(spark, tmp_path).glob(
        f"completed_csv/period={PERIOD.key}/*.csv"
    )
    assert len(header_only_csv.read_text().splitlines()) == 1


def test_dashboard_build_scans_input_three_times(spark, offices, tmp_path):
    sheet_df = create_df(spark, SITES)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    store = OutputVersionStore(spark, str(tmp_path), PERIOD)
    run_report(
        sheet_df.mapInArrow(count_rows, sheet_df.schema),
        offices,
        store,
        interactive=True,
    )
    assert rows_read.value == 3 * len(SITES)


def test_report_and_view_commands_with_workbook_input(spark, command, tmp_path, capsys):
    workbook_path = tmp_path / "roster.xlsx"
    output_dir = tmp_path / "out"
    workbook_path.write_bytes(build_roster_workbook(SITES))
    command(
        "report",
        "--input",
        workbook_path,
        "--output-dir",
        output_dir,
        "--today",
        "2025-12-31",
        "--interactive",
        "--array",
    )

    [json_path] = published(spark, output_dir).glob("records_array/*/*.json")
    assert [record["Office"] for record in json.loads(json_path.read_text())] == [
        row["office"] for row in SITES
    ]
    [csv_path] = published(spark, output_dir).glob(
        f"completed_csv/period={PERIOD.key}/*.csv"
    )
    assert csv_path.read_text().splitlines() == [
        "Office,Cohort Name,Coach,Actual End Date,Completed Program,Ready Recognition Status",
        'BTO,Alpha,Ana,2025-08-15,2,"2 High, 1 Low"',
        "SCEP,Delta,Di,2025-09-20,1,",
    ]
    [html_path] = published(spark, output_dir).glob("pages/*/*/*.htm")
    assert (
        "roster.xlsx: cohorts active between July 01, 2025 and September 30, 2025"
        in html_path.read_text()
    )
    assert ("FEMP", "#185E25") in collect_sorted(
        read_published(spark, str(output_dir), "office_choices"), "office", "color"
    )

    command("locate", "records", "--output-dir", output_dir, "--today", "2025-12-31")
    records_path = capsys.readouterr().out.strip()
    filters = [
        "--start",
        "2025-6-30",
        "--end",
        "2025-6-30",
        "--site-type",
        "yes",
        "--offices",
        "OTHER",
    ]
    command("view", "--input", records_path, "--output-dir", output_dir, *filters)
    assert collect_sorted(read_published(spark, str(output_dir), "count", "view")) == [
        ("20250630_to_20250630", 4)
    ]
    assert collect_sorted(
        read_published(spark, str(output_dir), "locations", "view"), "city"
    ) == [("Salem",)]


@pytest.mark.parametrize(
    ("data", "start", "message"),
    [
        (build_roster_workbook(SITES), "2025-13", "year-month-day"),
        (
            build_roster_workbook(SITES, SHEET_COLUMNS[1:]),
            "2025-07-01",
            "lacks required columns: Office",
        ),
        (b"", "2025-07-01", "not a readable workbook"),
    ],
    ids=["period", "column", "file"],
)
def test_rejects_invalid_input_before_writing_output(
    command, tmp_path, capsys, data, start, message
):
    (tmp_path / "roster.xlsx").write_bytes(data)
    with pytest.raises(SystemExit):
        command(
            "report",
            "--input",
            tmp_path / "roster.xlsx",
            "--output-dir",
            tmp_path / "out",
            "--start",
            start,
        )
    assert message in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_named_queries_accept_only_supported_options(spark, command, tmp_path, capsys):
    append_file(tmp_path, "sites", SITES)
    command(
        "query",
        "load_counts",
        "--data",
        tmp_path,
        "--start",
        "2026-01-01",
        "--result",
        tmp_path / "counts",
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "counts")), "active_rows"
    ) == [(1,)]
    with pytest.raises(SystemExit):
        command("query", "load_counts", "--data", tmp_path, "--site-type", "yes")
    assert "takes no site_type" in capsys.readouterr().err


def test_list_command_describes_every_named_query(command, capsys):
    command("list")
    assert all(len(line.split()) > 3 for line in capsys.readouterr().out.splitlines())


def test_named_queries_derive_default_period_from_run_date(spark, command, tmp_path):
    def run_query(name, *options):
        result_path = tmp_path / f"{name}{len(options)}"
        command("query", name, "--data", tmp_path, "--result", result_path, *options)
        return spark.read.parquet(str(result_path))

    closed_quarter = Period.latest_closed_quarter(date.today())
    end_dates = [
        at(str(closed_quarter.start)) + timedelta(days=offset) for offset in (-1, 0)
    ]
    append_file(
        tmp_path,
        "sites",
        [
            make_site(planned_end=end)
            for end in [*end_dates, at("2021-01-01"), at("2020-12-31")]
        ],
    )
    assert collect_sorted(run_query("load_counts"), "active_rows") == [(1,)]
    assert collect_sorted(
        run_query("load_counts", "--today", "2021-04-02"), "active_rows"
    ) == [(3,)]
    assert collect_sorted(
        run_query("running_by_quarter", "--today", "2021-04-02"), "reported_sites"
    ) == [(3,), (4,), (4,)]
