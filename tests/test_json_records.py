import json
import math

import pytest

from rosterlens.plans.catalog import load_sql
from rosterlens.plans.exports import scan_json_records, write_json_records
from rosterlens.schema import COORDINATES, DATE_COLUMNS, SHEET_HEADERS
from rosterlens.sinks import json_records
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.json_records import read_dashboard_sites, read_exported_sites
from tests.support.compare import connect_duckdb, collect_sorted
from tests.support.small_roster import PERIOD, SITES
from tests.support.tables import append_file, create_df

# Synthetic records that are intentionally malformed.
MALFORMED_RECORDS = [
    None,
    "",
    "null",
    '[{"Office": "BTO"}]',
    '{"Office": "BTO"',
    '{"Office": "BTO"}}',
    '{"Office": "BTO"}]}',
    '{"Office": "BTO"}, {}]}',
    '{"Office": "BTO"}{"Office": "ITO"}',
    '{"Office": "BTO"}, "Coach": "Ana"',
    '{"Office": "BTO",}',
    '{"Office":"BTO"},{"_envelope_end":true}]}',
    '{"Office": 075}',
    '{75: "BTO"}',
    "75",
    "{'Office': 'BTO'}",
    '{"Participants": NaN}',
    '{"Office": "BTO\n, "Coach": "Ana"}',
    '{"Unknown": "bad \\x escape"}',
]


def test_accepts_only_a_single_valid_json_object(spark, tmp_path):
    valid_records = [
        " {} ",
        '{"Office": "BTO", "Office": "ITO"}',
        '{"Office": 75, "damaged": "x", "Start": {"a": 1}}',
    ]
    append_file(
        tmp_path,
        "site_records",
        [{"record_json": text} for text in [*valid_records, *MALFORMED_RECORDS]],
    )
    sites_df = scan_json_records(spark, str(tmp_path), folder=str(tmp_path))
    assert collect_sorted(sites_df, "row_id", "office") == [
        (1, None),
        (2, "ITO"),
        (3, "75"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_records"))
    assert collect_sorted(rejected_df, "row_id", "record_json") == list(
        enumerate(MALFORMED_RECORDS, start=4)
    )


def test_non_string_values_in_string_column_keep_raw_json_text(spark, tmp_path):
    json_literals = [
        "12345678.5",
        "0.0001",
        "75.50",
        "-0",
        "1e999",
        "0.12345678901234567890123",
    ]
    json_literals += ["true", '[1.50,{"a":1E2},"3"]']
    strings = ['1, 2] \\" 3}', "x" * 100_000 + '\\" 4,' * 20_000]
    texts = [*json_literals, *map(json.dumps, strings)]
    records = [
        f'{{"_envelope_end": "x", "Latitude": 1e1, "Office": {text} , "Participants": 1e999}}'
        for text in texts
    ]
    append_file(
        tmp_path, "site_records", [{"record_json": record} for record in records]
    )
    sites = collect_sorted(
        scan_json_records(spark, str(tmp_path)),
        "row_id",
        "office",
        "latitude",
        "participants",
    )
    assert sites == [
        (row_id, text, 10, None)
        for row_id, text in enumerate([*json_literals, *strings], start=1)
    ]


def test_exports_extra_columns_when_enabled(spark, tmp_path):
    sheet_df = create_df(spark, SITES[:1]).selectExpr("*", "7 AS `Coach.1`")
    path = json_records.write_json_records(
        sheet_df, PeriodOutputs(str(tmp_path), PERIOD), extra_columns=True
    )
    record = json.loads(spark.read.text(path).first().value)["record"]
    assert (
        list(record) == [*SHEET_HEADERS.values(), "Coach.1"] and record["Coach.1"] == 7
    )


def test_typed_sites_round_trip(spark, tmp_path):
    sites_df = create_df(spark, SITES)
    path = json_records.write_json_records(
        sites_df, PeriodOutputs(str(tmp_path), PERIOD)
    )
    assert collect_sorted(read_exported_sites(spark, path)) == collect_sorted(sites_df)


def test_json_array_and_parquet_table_load_same_records(spark, tmp_path):
    records = [
        {"Office": "BTO", "Latitude": 39.75},
        None,
        {"Office": "ITO", "Latitude": "TBD"},
    ]
    (tmp_path / "records.json").write_text(json.dumps(records, indent=2))
    append_file(
        tmp_path,
        "site_records",
        [{"record_json": json.dumps(record)} for record in records],
    )
    for name in ("records.json", "site_records.parquet"):
        sites_df = read_dashboard_sites(spark, str(tmp_path / name))
        assert collect_sorted(sites_df, "office", "latitude") == [
            ("BTO", 39.75),
            ("ITO", None),
        ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_raw_sheet_export_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records_by_id = {
        row.row_id: row for row in write_json_records(spark, data_dir).collect()
    }
    with connect_duckdb(data_dir) as connection:
        raw_cells = connection.sql(load_sql("raw_cells"))
        expected_rows = [
            dict(zip(raw_cells.columns, row)) for row in raw_cells.fetchall()
        ]
    assert len(records_by_id) == len(expected_rows)

    for row in expected_rows:
        row |= {
            name: row[name]["iso"] and row[name]["iso"].isoformat()
            for name in DATE_COLUMNS
        }
        row |= {
            name: row[name]["text" if row[name]["number"] is None else "number"]
            for name in COORDINATES
        }
        if math.isnan(row["participants"] or 0):
            row["participants"] = None
        record = records_by_id[row["row_id"]]
        assert json.loads(record.record_json) == {
            header: row[name] for name, header in SHEET_HEADERS.items()
        }
        assert all(record[name] == row[name] for name in DATE_COLUMNS)
        assert record.null_members == list(row.values()).count(None)
