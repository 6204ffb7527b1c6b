import re
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock
from xml.etree import ElementTree

import pytest

from rosterlens.plans.catalog import named_queries
from rosterlens.plans.workbooks import (
    export_workbook_records,
    scan_workbooks,
    validate_workbooks,
    workbook_download_changes,
    workbook_report_pages,
    workbook_reports,
    write_workbook_csvs,
)
from rosterlens.schema import REQUIRED_COLUMNS, SHEET_COLUMNS, SHEET_HEADERS
from rosterlens.sources import xlsx
from rosterlens.sources.workbooks import (
    MISSING_MARKERS,
    parse_sheet_dates,
    decode_workbooks,
    sheet_rows,
)
from tests.support.compare import connect_duckdb, collect_by_position, collect_sorted
from tests.support.small_roster import PERIOD, SITES
from tests.support.tables import append_file, at, create_df, make_site
from tests.support.workbook_files import (
    RawCell,
    make_download_row,
    build_roster_workbook,
    build_workbook,
)

HEADERS = list(SHEET_HEADERS.values())


def read_sheet_rows(spark, *files):
    return sheet_rows(
        decode_workbooks(
            create_df(
                spark,
                [make_download_row(*entry) for entry in enumerate(files)],
                "workbooks",
            )
        )
    )


def test_text_cells_round_trip(spark, awkward_dir):
    columns = [name for name in reversed(SHEET_COLUMNS) if name != "participants"]
    sheet = [
        row.asDict()
        for row in spark.read.parquet(f"{awkward_dir}/sites_raw.parquet")
        .select(columns)
        .collect()
    ]
    expected = [
        (
            row_number,
            *[None if row[name] in MISSING_MARKERS else row[name] for name in columns],
        )
        for row_number, row in enumerate(sheet, start=2)
    ]
    assert (
        collect_sorted(
            read_sheet_rows(spark, build_roster_workbook(sheet, SHEET_COLUMNS[::-1])),
            "sheet_row",
            *columns,
        )
        == expected
    )


def test_decodes_all_cell_types(spark):
    expected_by_cell = {
        RawCell(
            't="inlineStr"',
            "<is><r><t>B</t></r><r><t>TO </t></r><rPh><t>sound</t></rPh></is>",
        ): "BTO ",
        RawCell('t="str"', '<f>TRIM("ITO")</f><v>ITO</v>'): "ITO",
        RawCell("", "<f>1+1</f><v>2.50</v>"): "2.50",
        RawCell('t="e"', "<v>#REF!</v>"): None,
        RawCell('t="b"', "<v>1</v>"): "TRUE",
        RawCell('t="d"', "<v>2025-07-01T09:59:59.7</v>"): "2025-07-01T10:00:00",
        RawCell('s="1"', "<v>45839.99999999</v>"): "2025-07-02T00:00:00",
        RawCell('s="1"', "<v>1e12</v>"): None,
        RawCell('s="2"', "<v>1</v>"): "1900-01-01T00:00:00",
        RawCell('s="3"', "<v>45839</v>"): "45839",
        "N/A": None,
        "N/A ": "N/A ",
    }
    rows = collect_sorted(
        read_sheet_rows(
            spark, build_workbook([HEADERS, *[[cell] for cell in expected_by_cell]])
        ),
        "sheet_row",
        "office",
    )
    assert rows == list(enumerate(expected_by_cell.values(), start=2))


@pytest.mark.parametrize("from_1904", [False, True])
def test_decodes_dates_and_participants(spark, from_1904):
    sites = [
        make_site(start_date=at("2025-09-07T00:30"), participants=2.5),
        make_site(start_date="1/5/2024", participants="3"),
    ]
    rows_df = read_sheet_rows(spark, build_roster_workbook(sites, from_1904=from_1904))
    assert collect_sorted(rows_df, "start_date", "participants") == [
        ("1/5/2024", None),
        ("2025-09-07T00:30:00", 2.5),
    ]


def test_reads_to_last_populated_row_and_uses_first_duplicate_header(spark):
    padding = [None] * 30
    rows = [
        [*HEADERS, *[None] * 10, "Office"],
        ["BTO"],
        [],
        [*padding, "ITO"],
        [RawCell('s="1"')],
    ]
    assert collect_sorted(
        read_sheet_rows(spark, build_workbook(rows)), "sheet_row", "office"
    ) == [(2, "BTO"), (3, None), (4, None)]


def test_invalid_files_are_reported_and_quarantined(spark, tmp_path):
    valid_file = build_roster_workbook(
        SITES, [*REQUIRED_COLUMNS, "actual_end", "last_contact_date", "site_name"]
    )
    bad_header_file = build_workbook(
        [["office", "Cohort Name ", *HEADERS[2:]], ["BTO"]]
    )
    # Synthetic downloads that are deliberately corrupt.
    corrupt_files = [
        None,
        b"",
        valid_file[:-30],
        b"<html>Sign in</html>",
        build_workbook([HEADERS, [RawCell("", "<v>")]]),
    ]
    files = [valid_file, build_roster_workbook([]), bad_header_file, *corrupt_files]
    append_file(
        tmp_path,
        "workbooks",
        [make_download_row(*entry) for entry in enumerate(files, start=1)],
    )

    validation_df = validate_workbooks(spark, str(tmp_path))
    assert collect_by_position(
        validation_df,
        "workbook_id",
        "status",
        "missing_required",
        "missing_optional",
        "data_rows",
    ) == [
        ("ok", [], ["Anticipated Recognition Date?", "Notes"], 11),
        ("ok", [], [], 0),
        ("missing_columns", ["Cohort Name", "Office"], [], 1),
        *[("unreadable", None, None, None)] * len(corrupt_files),
    ]
    assert (
        collect_sorted(
            scan_workbooks(spark, str(tmp_path), folder=str(tmp_path)), "workbook_id"
        )
        == [(1,)] * 11
    )
    assert spark.read.parquet(str(tmp_path / "rejected_workbooks")).count() == 1 + len(
        corrupt_files
    )


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if "workbook" in name]
)
def test_empty_input_returns_at_most_a_total_row(spark, empty_dir, name):
    rows = named_queries()[name](spark, empty_dir).collect()
    assert [row.office for row in rows] == (
        ["Total"] if name == "stream_workbook_summary" else []
    )


def test_reads_xlsx_files_from_directory(spark, tmp_path):
    files = {
        "a+b (révisé) 5%.xlsx": build_roster_workbook(SITES),
        "empty one.xlsx": b"",
        "notes.txt": b"x",
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    assert collect_sorted(
        validate_workbooks(spark, str(tmp_path)), "file_name", "status", "data_rows"
    ) == [
        ("a+b (révisé) 5%.xlsx", "ok", 11),
        ("empty one.xlsx", "unreadable", None),
    ]


def test_text_in_date_column_nulls_date_cells_in_that_workbook_only(spark, tmp_path):
    date_cell_site = make_site(participants=1)
    text_cell_site = make_site(participants=10, planned_end="12/1/2025")
    sheets = [
        [date_cell_site, make_site(planned_end="N/A")],
        [date_cell_site, text_cell_site],
        [make_site(planned_end="2025-12-01T00:00:00")],
        [],
    ]
    append_file(
        tmp_path,
        "workbooks",
        [
            make_download_row(n, build_roster_workbook(sheet))
            for n, sheet in enumerate(sheets, start=1)
        ],
    )
    totals_df = workbook_reports(spark, str(tmp_path)).filter("is_total")
    assert collect_by_position(totals_df, "workbook_id", "total_participants") == [
        (1,),
        (10,),
        (0,),
        (0,),
    ]


def test_downloads_are_diffed_against_previous_valid_version_of_same_file(
    spark, tmp_path, as_on_a_cluster
):
    rng, downloads, expected = Random(1), [], []
    for file_name in ("a.xlsx", "b.xlsx"):
        previous = Counter()
        for version_no, row_count in enumerate([6, 9, 0, 4, 4], start=1):
            current = Counter(rng.choices([None, "Ana", "Bo"], k=row_count))
            workbook_id = 100 - len(downloads)
            data = build_roster_workbook(
                [make_site(coach=coach) for coach in current.elements()]
            )
            downloads += [
                make_download_row(workbook_id, data, file_name, version_no),
                make_download_row(-workbook_id, b"", file_name, 2),
            ]
            diff_counts = [
                rows.total()
                for rows in (current & previous, current - previous, previous - current)
            ]
            expected.append((workbook_id, file_name, version_no, *diff_counts))
            previous = current
    append_file(tmp_path, "workbooks", downloads)
    assert collect_sorted(workbook_download_changes(spark, str(tmp_path))) == sorted(
        expected
    )


def test_renders_and_writes_html_report_pages(spark, tmp_path):
    # A synthetic name that would inject HTML if it were not escaped.
    unsafe_name = '</td><script>"a" & b\n'
    sheets = [
        SITES,
        [
            make_site(
                cohort_name=unsafe_name, latitude=999, planned_end=at("2099-12-31")
            )
        ],
        [],
    ]
    append_file(
        tmp_path,
        "workbooks",
        [
            make_download_row(n, build_roster_workbook(sheet))
            for n, sheet in enumerate(sheets, start=1)
        ],
    )
    html_rows = collect_by_position(
        workbook_report_pages(spark, str(tmp_path), folder=str(tmp_path)),
        "workbook_id",
        "html",
    )
    files = sorted(
        tmp_path.glob(f"editions/*/pages/period={PERIOD.key}/workbook_id=*/*.htm")
    )
    assert [(file.read_text(encoding="utf-8"),) for file in files] == html_rows

    pages = [ElementTree.parse(file) for file in files]
    assert [len(page.findall(".//circle")) for page in pages] == [5, 1, 0]
    assert [len(page.findall(".//div[@class='bar']")) for page in pages] == [4, 1, 0]

    def get_table_rows(page, table_id):
        return [
            [cell.text for cell in row]
            for row in page.findall(f".//table[@id='{table_id}']/tr")[1:]
        ]

    assert get_table_rows(pages[0], "summary")[-1] == [
        "Total",
        "3",
        "4",
        "1",
        "22",
        "4",
        "133%",
    ]
    assert [row[3] for row in get_table_rows(pages[0], "completed")] == [
        "2025-09-20",
        "2025-08-15",
    ]
    assert [year.text for year in pages[0].findall(".//div[@class='years']/b")] == [
        "2025",
        "2026",
    ]
    assert (
        pages[1].find(".//script") is None
        and pages[1].find(".//div[@title]/span").text == f"BTO: {unsafe_name}"
    )
    assert get_table_rows(pages[2], "summary") == [
        ["Total", "0", "0", "0", "0", "0", "nan%"]
    ]
    for circle in [*pages[0].iter("circle"), *pages[1].iter("circle")]:
        x, y, radius = (float(circle.get(attribute)) for attribute in ("cx", "cy", "r"))
        assert radius <= x <= 960 - radius and radius <= y <= 480 - radius


def test_page_renders_sizes_dates_and_coordinates_to_scale(spark, tmp_path):
    sheet = [make_site(latitude=90, planned_end=at("2032-01-01"))] * 31
    sheet += [
        make_site(latitude=-90, cohort_name="Beta", planned_end=at("2040-01-01"))
    ] * 400 + [make_site(latitude=-105)]
    append_file(
        tmp_path, "workbooks", [make_download_row(1, build_roster_workbook(sheet))]
    )
    page = ElementTree.fromstring(
        workbook_report_pages(spark, str(tmp_path)).first().html
    )

    large, medium, small = (
        [float(circle.get(name)) for name in ("r", "cy")]
        for circle in page.iter("circle")
    )
    assert (large[0], medium[0]) == pytest.approx((36, 36 * 36 / 405), rel=0.001)
    assert (small[1] - large[1]) / (large[1] - medium[1]) == pytest.approx(
        15 / 180, rel=0.01
    )
    widths = [
        float(re.search(r"width:([\d.]+)", bar.get("style"))[1])
        for bar in page.findall(".//div[@class='bar']")
    ]
    assert widths == pytest.approx([100 * 7 / 16, 100 * 15 / 16], abs=0.01)
    assert [year.text for year in page.findall(".//div[@class='years']/b")] == list(
        map(str, range(2025, 2041, 2))
    )


def test_memory_error_propagates_instead_of_marking_file_unreadable(monkeypatch):
    monkeypatch.setattr(xlsx, "ZipFile", Mock(side_effect=MemoryError))
    with pytest.raises(MemoryError):
        list(xlsx.all_columns(build_roster_workbook(SITES)))


def test_validation_emits_one_row_per_file_and_date_parsing_avoids_window_and_shuffle(
    spark, capsys
):
    downloads_df = create_df(
        spark, [make_download_row(1, build_roster_workbook(SITES))], "workbooks"
    )
    assert collect_sorted(
        decode_workbooks(downloads_df, columns=()), "sheet_row", "last_row"
    ) == [(1, 12)]
    parse_sheet_dates(decode_workbooks(downloads_df)).explain()
    assert not re.search("Window|hashpartitioning", capsys.readouterr().out)


def test_csv_output_is_partitioned_by_workbook(spark, tmp_path):
    timestamped_sites = [
        make_site(cohort_name=' a,"b"\n\\', actual_end=at("2025-08-01")),
        make_site(actual_end=at("2025-07-01T09:30")),
    ]
    files = [
        build_roster_workbook(SITES),
        build_roster_workbook(timestamped_sites),
        build_roster_workbook([]),
        b"",
    ]
    append_file(
        tmp_path,
        "workbooks",
        [make_download_row(*entry) for entry in enumerate(files, start=1)],
    )
    records_df = write_workbook_csvs(spark, str(tmp_path), folder=str(tmp_path))
    csv_records = defaultdict(list)
    for workbook_id, _, output, record_no, record in collect_sorted(records_df):
        assert record_no == len(csv_records[workbook_id, output])
        csv_records[workbook_id, output].append(record)

    assert (
        len(csv_records)
        == len(
            list(
                tmp_path.glob(
                    f"editions/*/*_csv/period={PERIOD.key}/workbook_id=*/*.csv"
                )
            )
        )
        == 6
    )
    assert csv_records[1, "summary"][-1] == "Total,3,4,1,22,4,133%"
    assert csv_records[1, "completed"][1:] == [
        'BTO,Alpha,Ana,2025-08-15,2,"2 High, 1 Low"',
        "SCEP,Delta,Di,2025-09-20,1,",
    ]
    assert csv_records[2, "completed"][1:] == [
        'BTO," a,""b""\n\\",Ana,2025-08-01 00:00:00,0,',
        "BTO,Alpha,Ana,2025-07-01 09:30:00,0,",
    ]
    assert csv_records[3, "summary"][1:] == ["Total,0,0,0,0,0,nan%"]
    header = "Office,Cohort Name,Coach,Actual End Date,Completed Program,Ready Recognition Status"
    assert csv_records[3, "completed"] == [header]


def test_export_preserves_all_columns(spark, tmp_path):
    timestamp = at("2025-07-01T10:00:00.250")
    true_cell = RawCell('t="b"', "<v>1</v>")
    rows = [
        ["Coach", "Start", None, "Coach", "Coach.1", "Start"],
        ["7", timestamp, true_cell, 0.1, "N/A", timestamp],
        [],
        [RawCell('t="e"', "<v>#REF!</v>"), "1/5/2024", None, None, None, None, 3],
    ]
    files = [build_workbook(rows), build_workbook(rows[:1]), build_workbook([]), b""]
    append_file(
        tmp_path,
        "workbooks",
        [make_download_row(*entry) for entry in enumerate(files, start=1)],
    )
    exported_fields = collect_sorted(
        export_workbook_records(spark, str(tmp_path), folder=str(tmp_path))
    )

    column_names = [
        "Coach",
        "Start",
        "Unnamed: 2",
        "Coach.2",
        "Coach.1",
        "Start.1",
        "Unnamed: 6",
    ]
    assert [row[:4] for row in exported_fields] == [
        (1, row, *column) for row in (2, 3, 4) for column in enumerate(column_names, 1)
    ]
    assert [row[3:] for row in exported_fields if row[4:] != (None, None)] == [
        ("Coach", "7", None),
        ("Start", "2025-07-01T10:00:00.250000", None),
        ("Unnamed: 2", "true", None),
        ("Coach.2", None, 0.1),
        ("Start.1", None, 1_751_364_000_250),
        ("Unnamed: 6", None, 3),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_workbooks")
    assert collect_sorted(quarantined_df, "workbook_id", "status") == [
        (4, "unreadable")
    ]
