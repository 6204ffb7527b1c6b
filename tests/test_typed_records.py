"""Parsed dashboard records are cached and only reparsed when their source files change."""

import json
import os
from unittest.mock import Mock

import pytest

from rosterlens.plans.reports import filtered_report
from rosterlens.reports.prepare import filter_active
from rosterlens.session import settings
from rosterlens.sources import typed_records
from rosterlens.sources.json_records import read_dashboard_sites
from rosterlens.sources.typed_records import read_typed_records
from tests.support.compare import assert_same_rows, collect_sorted
from tests.support.small_roster import PERIOD
from tests.support.tables import append_file


@pytest.fixture
def parse(monkeypatch):
    parse_spy = Mock(side_effect=read_dashboard_sites)
    monkeypatch.setattr(typed_records, "read_dashboard_sites", parse_spy)
    return parse_spy


def test_cache_is_reused_across_filters_and_matches_uncached_results(
    spark, awkward_dir, tmp_path, parse
):
    for filters in ({}, {"period": PERIOD, "site_type": "all", "chosen": None}):
        report_df = filtered_report(spark, awkward_dir, folder=str(tmp_path), **filters)
        assert_same_rows(
            report_df.collect(),
            filtered_report(spark, awkward_dir, **filters).collect(),
        )
    assert parse.call_count == 1


def test_period_filter_is_pushed_down_to_cache_scan(
    spark, awkward_dir, tmp_path, capsys
):
    sites_df = read_typed_records(
        spark, f"{awkward_dir}/site_records.parquet", str(tmp_path)
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filter_active(sites_df, PERIOD.start).explain()
    plan = capsys.readouterr().out
    assert (
        "GreaterThanOrEqual(planned_end_day,2025-07-01)" in plan
        and "from_json" not in plan
    )


def test_new_file_invalidates_cache(spark, tmp_path, parse):
    def read_offices():
        return collect_sorted(
            read_typed_records(
                spark, f"{tmp_path}/site_records.parquet", str(tmp_path)
            ),
            "office",
        )

    append_file(tmp_path, "site_records", [])
    assert read_offices() == read_offices() == []
    append_file(tmp_path, "site_records", [{"record_json": '{"Office": "BTO"}'}])
    assert read_offices() == read_offices() == [("BTO",)]
    assert parse.call_count == 2


def test_overwriting_export_invalidates_cache_even_during_parsing(
    spark, tmp_path, parse
):
    def write_export(*offices, mtime):
        export_path.write_text(json.dumps([{"Office": office} for office in offices]))
        os.utime(export_path, (0, mtime))

    def read_offices():
        return [
            office
            for [office] in collect_sorted(
                read_typed_records(spark, str(export_path), str(tmp_path)), "office"
            )
        ]

    def parse_and_overwrite_export(*args):
        sites_df = read_dashboard_sites(*args)
        write_export("ITO", mtime=2)
        return sites_df

    export_path = tmp_path / "records.json"
    write_export("BTO", mtime=1)
    parse.side_effect = parse_and_overwrite_export
    assert read_offices() == ["BTO"]
    parse.side_effect = read_dashboard_sites
    assert read_offices() == ["ITO"]
    write_export(mtime=3)
    assert read_offices() == []
    # An export restored from a backup has an old fingerprint, which must not match once its cached data is replaced.
    write_export("ITO", mtime=2)
    assert read_offices() == ["ITO"]
