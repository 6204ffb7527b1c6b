import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterlens.analytics.quality import quarantine_bad_rows
from rosterlens.analytics.raw_cells import audit_dropped_rows
from rosterlens.plans.catalog import named_queries
from rosterlens.schema import MissingColumnsError
from rosterlens.sinks import csv_files
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.sinks.working_table import replace_working_table
from rosterlens.sources.snapshots import Snapshots
from rosterlens.sources.tables import create_literal_df, read_roster
from tests.support.compare import collect_sorted
from tests.support.small_roster import PERIOD
from tests.support.tables import at, create_df, make_site


def test_failed_write_preserves_previous_output(spark, tmp_path):
    outputs = PeriodOutputs(str(tmp_path), PERIOD)
    outputs.write_table("numbers", spark.range(2))
    with pytest.raises(Exception, match="planned failure"):
        outputs.write_table(
            "numbers",
            spark.range(1).select(
                F.raise_error("planned failure").cast("long").alias("id")
            ),
        )
    assert collect_sorted(spark.read.parquet(outputs.path("numbers"))) == [(0,), (1,)]


def test_csv_rows_are_sorted_by_key_across_part_files(
    spark, tmp_path, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_FILE", 4)
    names = sorted(
        f"{prefix}{i}"
        for i in range(10)
        for prefix in ["#", " a ", 'b"\n', "c,\r", "\\", "é"]
    )
    schema = "office string, cohort_name string, coach string, actual_end timestamp_ntz"
    rows = [
        (name, "", name, at("2025-09-07T00:30:00.5"), 1, "") for name in reversed(names)
    ]
    completed_df = create_literal_df(
        spark, rows, f"{schema}, completed_count long, recognition_status string"
    )
    path = csv_files.write_completed_csv(
        completed_df, PeriodOutputs(str(tmp_path), PERIOD)
    )

    part_files = sorted(Path(path).glob("*.csv"))
    records = []
    for part_file in part_files:
        with part_file.open(newline="", encoding="utf-8") as f:
            header, *data_rows = csv.reader(f)
        assert header == list(csv_files.COMPLETED_HEADERS.values())
        records += data_rows
    assert len(part_files) >= 15
    assert records == [
        [name, "", name, "2025-09-07 00:30:00", "1", ""] for name in names
    ]
    record_numbers, raw_records = zip(
        *collect_sorted(csv_files.read_csv_records(spark, path))
    )
    assert record_numbers == tuple(range(len(names) + 1))
    assert list(csv.reader(raw_records))[1:] == records


def test_working_table_is_unaffected_by_invalid_and_incomplete_snapshots(
    spark, tmp_path
):
    snapshots_df = create_df(
        spark, [make_site(snapshot_id=i) for i in (1, 2, 3)], "snapshot_sites"
    )
    replace_working_table(Snapshots((1,), snapshots_df), str(tmp_path))
    with pytest.raises(MissingColumnsError):
        replace_working_table(
            Snapshots((1, 2), snapshots_df.drop("coach")), str(tmp_path)
        )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "working_sites")), "snapshot_id"
    ) == [(1,)]
    assert collect_sorted(
        replace_working_table(Snapshots((1, 2), snapshots_df), str(tmp_path)),
        "snapshot_id",
    ) == [(2,)]
    assert replace_working_table(
        Snapshots((1, 2, 4), snapshots_df), str(tmp_path)
    ).isEmpty()


def test_union_of_valid_and_quarantined_rows_equals_input(spark, sample_dir, tmp_path):
    sites_df = read_roster(spark, sample_dir)
    quarantined_df = quarantine_bad_rows(sites_df, str(tmp_path))
    union_df = spark.read.parquet(
        str(tmp_path / "sound_rows/copy=current")
    ).unionByName(quarantined_df.drop("reasons"))
    assert (
        union_df.count() == sites_df.count() and sites_df.exceptAll(union_df).isEmpty()
    )


def test_audit_counts_match_stored_dropped_rows(spark, awkward_dir, tmp_path):
    counts_df = audit_dropped_rows(
        read_roster(spark, awkward_dir, "sites_raw"), PERIOD.start, str(tmp_path)
    )
    dropped_groups = spark.read.parquet(str(tmp_path / "dropped_rows")).groupBy(
        "section", "reason"
    )
    assert collect_sorted(
        dropped_groups.agg(F.count("*"), F.min("row_id"))
    ) == collect_sorted(counts_df.filter("reason != 'kept'"))


def test_non_empty_partition_is_kept_when_file_listing_is_unchanged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "rosterlens.sinks.partitions.list_names", lambda *_: iter(["_MARKER"])
    )
    assert (
        PeriodOutputs(str(tmp_path), PERIOD)
        .write_table("numbers", spark.range(3))
        .count()
        == 3
    )


@pytest.mark.parametrize(
    "name",
    """export_points scan_json_records scan_workbooks map_tiles filter_measure_table quarantine_bad_rows
    dropped_row_audit clean_site_table training_hubs predict_dropout write_workbook_csvs export_workbook_records
    """.split(),
)
def test_rerun_in_same_directory_overwrites_only_job_outputs(
    spark, awkward_dir, empty_dir, tmp_path, name
):
    query = named_queries()[name]
    (tmp_path / "notes.txt").write_text("mine")
    assert not query(spark, awkward_dir, folder=str(tmp_path)).isEmpty()
    assert query(spark, empty_dir, folder=str(tmp_path)).isEmpty()
    assert (tmp_path / "notes.txt").read_text() == "mine"


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return VersionedTable(
            spark, str(tmp_path), "key string, value long", ["key"], max_changes=2
        )

    @staticmethod
    def upsert(table, version, *rows):
        table.upsert(create_literal_df(table.spark, rows, table.schema), version)

    def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(
        self, table, tmp_path
    ):
        assert table.read().isEmpty() and table.latest_version() is None
        self.upsert(table, 0, ("a", 0), ("a", 1), ("b", 0), (None, 0))
        for version in range(1, 6):
            self.upsert(table, version, (None, version))
        assert collect_sorted(table.read()) == [("a", 0), ("a", 1), ("b", 0), (None, 5)]
        self.upsert(table, 10, ("a", 10))
        assert collect_sorted(table.read()) == [("a", 10), ("b", 0), (None, 5)]
        assert (None, 1) in collect_sorted(table.read(before=2))
        assert (
            len({Path(file).parent for file in table.read().inputFiles()})
            <= table.max_changes + 1
        )

    def test_only_latest_version_can_be_rewritten(self, table):
        self.upsert(table, 1, ("a", 1))
        self.upsert(table, 1, ("a", 1))
        assert collect_sorted(table.read()) == [("a", 1)]
        with pytest.raises(ValueError, match="cannot go back"):
            self.upsert(table, 0, ("a", 0))

    def test_read_ignores_uncommitted_version(self, table, tmp_path):
        self.upsert(table, 0, ("a", 0))
        self.upsert(table, 1, ("a", 1))
        (tmp_path / "changes_1" / "_SUCCESS").unlink()
        assert collect_sorted(table.read()) == [("a", 0)]
