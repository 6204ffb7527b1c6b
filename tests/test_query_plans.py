"""Check physical plans for the properties that keep jobs fast and safe on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rosterlens.operators.joins import join_lookup
from rosterlens.operators.numbering import add_row_numbers
from rosterlens.plans import programme, reports, streams
from rosterlens.reports.prepare import filter_active
from rosterlens.session import settings
from rosterlens.sinks.versioned import VersionedTable
from rosterlens.sinks.working_table import replace_working_table, write_working_table
from rosterlens.sources.json_records import parse_records, records_to_sites
from rosterlens.sources.snapshots import read_snapshots
from rosterlens.sources.tables import read_roster, read_table
from rosterlens.storage import get_checkpoint_root
from tests.support.compare import collect_sorted
from tests.support.small_roster import PERIOD
from tests.support.tables import append_file, at, create_df, make_site


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_scanned_rows(df) -> int:
    """Run the query and sum the output rows of its scan nodes. Skipped Parquet pages are not counted."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(i) for i in range(leaves.size())]
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in nodes
        if "Scan" in node.nodeName()
    )


def test_summary_scans_five_columns_once(spark, sample_dir, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        plan_of(reports.office_summary_static(spark, sample_dir)),
    )
    columns = [field.partition(":")[0] for field in read_schema.split(",")]
    assert columns == [
        "office",
        "planned_end",
        "implementation",
        "participants",
        "recognition_date",
    ]


def test_prepare_sites_avoids_shuffles_and_python_udfs(spark, sample_dir, plan_of):
    assert not re.search(
        "Exchange|Python", plan_of(reports.prepare_sites(spark, sample_dir))
    )


def test_period_filter_is_pushed_down_to_working_table_scan(
    spark, sample_dir, tmp_path, plan_of
):
    working_df = replace_working_table(read_snapshots(spark, sample_dir), str(tmp_path))
    assert "GreaterThanOrEqual(planned_end_day,2025-07-01)" in plan_of(
        filter_active(working_df, PERIOD.start)
    )


def test_reports_need_only_subset_of_working_table_files(
    spark, sample_dir, tmp_path, as_on_a_cluster, plan_of
):
    working_df = write_working_table(read_roster(spark, sample_dir), str(tmp_path))
    n_matching_files = (
        filter_active(working_df, PERIOD.start)
        .select(F.input_file_name())
        .distinct()
        .count()
    )
    assert n_matching_files <= len(working_df.inputFiles()) / 2 + 1
    summary_df = reports.office_summary_static(spark, str(tmp_path))
    assert "GreaterThanOrEqual(planned_end_day,2025-07-01)" in plan_of(summary_df)
    assert collect_sorted(summary_df) == collect_sorted(
        reports.office_summary_static(spark, sample_dir)
    )


def test_working_table_reduces_rows_scanned_by_report(
    spark, sample_dir, tmp_path, as_on_a_cluster
):
    write_working_table(read_roster(spark, sample_dir), str(tmp_path))
    working_df, baseline_df = (
        reports.office_summary_static(spark, data_dir)
        for data_dir in (str(tmp_path), sample_dir)
    )
    assert 0 < count_scanned_rows(working_df) < 0.7 * count_scanned_rows(baseline_df)


def test_single_key_lookup_does_not_shuffle_versioned_table(spark, tmp_path, plan_of):
    table = VersionedTable(spark, str(tmp_path), "id long, value long", ["id"])
    table.replace(spark.range(100_000).withColumn("value", F.col("id")), 0)
    upserted_df = table.upsert(spark.range(1).withColumn("value", F.col("id") - 1), 1)
    result_df = table.read(only=upserted_df.select("id"))
    assert collect_sorted(result_df) == [(0, -1)]
    assert len(re.findall("BroadcastHashJoin .*LeftSemi", plan_of(result_df))) == 3


def test_single_cohort_batch_scans_small_fraction_of_stored_aggregates(
    spark, tmp_path, monkeypatch
):
    def run_stream():
        return streams.stream_completed_cohorts(
            spark, str(tmp_path), folder=str(tmp_path)
        )

    def spy_read(table, before=None, only=None):
        df = original_read(table, before, only)
        scanned_row_counts.extend([] if only is None else [count_scanned_rows(df)])
        return df

    completed_site = make_site(
        cohort_name="7", actual_end=at("2025-08-01"), likelihood="High"
    )
    cohort_names = F.explode(F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>"))
    cohorts_df = create_df(
        spark, [completed_site, completed_site | {"likelihood": "Low"}]
    ).withColumn("cohort_name", cohort_names)
    cohorts_df.write.parquet(f"{tmp_path}/sites.parquet")
    run_stream()

    original_read = VersionedTable.read
    scanned_row_counts = []
    monkeypatch.setattr(VersionedTable, "read", spy_read)
    append_file(tmp_path, "sites", [completed_site | {"likelihood": "Low"}])
    assert collect_sorted(
        run_stream().filter("cohort_name = '7'"), "recognition_status"
    ) == [("2 Low, 1 High",)]
    assert 0 < sum(scanned_row_counts) < 0.05 * 200_000


@pytest.mark.parametrize("n_keys, most_pages", [(0, 0), (1, 1), (40, 40), (1000, 300)])
def test_compacted_table_lookup_reads_at_most_one_page_per_key(
    spark, tmp_path, as_on_a_cluster, n_keys, most_pages
):
    df = spark.range(300_000).selectExpr("nullif(id, 0) AS id", "-id AS value")
    table = VersionedTable(spark, str(tmp_path), df.schema, ["id"], max_changes=0)
    table.upsert(df, 0)
    table.upsert(df.limit(0), 1)
    result_df = table.read(
        only=spark.range(n_keys).selectExpr("int(nullif(id, 0)) AS id")
    )
    assert collect_sorted(result_df, "value") == [
        (value,) for value in range(1 - n_keys, 1)
    ]
    assert count_scanned_rows(result_df) <= 1000 * most_pages


def test_filter_does_not_duplicate_json_parsing(spark, sample_dir, plan_of):
    sites_df = records_to_sites(
        parse_records(read_table(spark, sample_dir, "site_records"))
    )
    assert plan_of(filter_active(sites_df, PERIOD.start)).count("from_json(") == 1


def test_top_cohorts_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(programme.top_cohorts(spark, sample_dir))
    )


def test_lookup_join_splits_skewed_partition(spark, as_on_a_cluster, plan_of):
    skewed_df = spark.range(300_000, numPartitions=8).select(
        F.expr("if(id % 2 = 0, 0, id) AS key"), F.xxhash64("id")
    )
    joined_df = join_lookup(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in plan_of(joined_df)


def test_add_row_numbers_distributes_skewed_group_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = add_row_numbers(
            spark.range(8000).withColumn("group", F.lit(1)), ["id"], "place", ["group"]
        )
        partition_sizes = numbered_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 2000


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
