"""Tests for reading a single JSON array file in parallel and writing one in sheet order."""

import gzip
import json
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rosterlens import file_stretches
from rosterlens.plans.exports import json_array_round_trip
from rosterlens.schema import SHEET_COLUMNS, SHEET_HEADERS
from rosterlens.session import settings
from rosterlens.sinks.json_records import write_json_array, write_json_records
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.file_blocks import merge_fragments, read_fragments
from rosterlens.sources.json_arrays import read_array_elements
from rosterlens.sources.tables import read_roster
from rosterlens.storage import read_file, write_single_file
from tests.support.compare import collect_by_position, collect_sorted
from tests.support.file_systems import (
    hadoop_settings,
    file_split_conf,
    mount_hadoop_path,
)
from tests.support.small_roster import PERIOD, SITES
from tests.support.tables import create_df

# String contents that a parser could mistake for JSON syntax.
JSON_EDGE_CASE_STRINGS = [
    '"',
    "\\",
    "\\\\",
    "}",
    "{",
    "]",
    "[",
    ",",
    '"},{"',
    '\\"}',
    "\n",
    "é",
    "😀",
    " ",
]


def random_json_value(rng: Random, depth: int = 0):
    text = "".join(rng.choices(JSON_EDGE_CASE_STRINGS, k=rng.randint(0, 12)))
    if depth > 3 or rng.random() < 0.15 * (1 + depth):
        return rng.choice([text, text, None, True, -1.5, 7])
    values = [random_json_value(rng, depth + 1) for _ in range(rng.randint(0, 4))]
    return (
        values
        if rng.random() < 0.3
        else {f"{text}{index}": value for index, value in enumerate(values)}
    )


def load(spark, path, **options) -> list:
    elements_df = read_array_elements(spark, str(path), **options)
    return [
        json.loads(text)
        for [text] in collect_by_position(elements_df, "position", "text")
    ]


@pytest.mark.parametrize(
    "layout, n_ranges, block_bytes",
    [
        ({"separators": ",:"}, 80, 1),
        ({"indent": "\r\t", "ensure_ascii": False}, 15, 700),
        ({}, 1, 1 << 20),
    ],
)
def test_elements_and_order_match_json_loads(
    spark, tmp_path, layout, n_ranges, block_bytes
):
    rng = Random(n_ranges)
    file = tmp_path / "array.json"
    values = [random_json_value(rng) for _ in range(80)]
    values[40] = {"Notes": '"},{' * 2000}
    file.write_text(f" \n{json.dumps(values, **layout)}\n", encoding="utf-8")
    with settings(spark, file_split_conf(n_ranges)):
        assert load(spark, file, block_bytes=block_bytes) == json.loads(
            file.read_bytes()
        )


def test_split_can_start_at_any_byte_offset(spark, tmp_path):
    data = '}[{"a": "}}}", "é}": [{}, {"}": "😀\r\n"}]}, "}", {}]'.encode()
    (tmp_path / "file").write_bytes(data)
    with settings(spark, file_split_conf(len(data))):
        fragments = read_fragments(spark, str(tmp_path), b"}").toArrow()
    blocks = sorted(merge_fragments(fragments.to_batches(), block_bytes=100))
    assert b"".join(block.data for block in blocks) == data and len(
        blocks
    ) >= data.count(b"}")


def test_single_line_file_is_read_in_parallel_from_hadoop_file_system(spark, tmp_path):
    values = [{"Office": f"Office {index}"} for index in range(20_000)]
    (tmp_path / "array.json").write_text(json.dumps(values))
    path = f"{mount_hadoop_path(spark, tmp_path)}/array.json"
    with settings(spark, file_split_conf(6)):
        assert load(spark, path) == values
        partition_counts = (
            read_fragments(spark, path, b"}")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert max(count for _, count in partition_counts) < len(values) / 4


@pytest.mark.parametrize(
    "data", [b"[]", b" [\n] ", b"[{}]", b'\xef\xbb\xbf[1, "}"]', b"[[],[]]"]
)
def test_reads_minimal_arrays(spark, tmp_path, data):
    (tmp_path / "array.json").write_bytes(data)
    assert load(spark, tmp_path / "array.json") == json.loads(data)


def test_reads_gzipped_array(spark, tmp_path):
    (tmp_path / "array.json.gz").write_bytes(gzip.compress(b'[{"a": 1}, {"b": "}"}]'))
    assert load(spark, tmp_path / "array.json.gz") == [{"a": 1}, {"b": "}"}]


# Synthetic files that are intentionally malformed.
@pytest.mark.parametrize(
    "text, fault",
    [
        ("", "does not begin with an array"),
        ('{"records": [{}]}', "does not begin with an array"),
        ('[{"a": 1}, {"a": [2]', "is cut off"),
        ('[{"a": "1}]', "is cut off"),
        ("[{}] [{}]", "goes on after its array"),
        ("[{}]]", "goes on after its array"),
        ("[{}] x", "does not end with its array"),
        ("[{}]}", "does not end with its array"),
    ],
)
def test_rejects_input_that_is_not_a_single_complete_array(
    spark, tmp_path, text, fault
):
    (tmp_path / "array.json").write_text(text)
    with pytest.raises(ValueError, match=fault):
        read_array_elements(spark, str(tmp_path / "array.json"))


def test_non_object_elements_are_quarantined_without_renumbering(spark, tmp_path):
    (tmp_path / "array.json").write_text(
        '[{"Office": "BTO"}, 7,, {"Office": 1.50, "Start": "2025-07-01"}]'
    )
    sites_df = json_array_round_trip(
        spark, str(tmp_path / "array.json"), folder=str(tmp_path)
    )
    assert collect_sorted(sites_df, "record_no", "office") == [(1, "BTO"), (4, "1.50")]
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejected_elements"), "row_id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("can_chain_files", [False, True])
def test_json_array_matches_json_lines_export(
    spark, awkward_dir, tmp_path, as_on_a_cluster, can_chain_files
):
    sheet_df = read_roster(spark, awkward_dir, "sites_raw")
    outputs = PeriodOutputs(str(tmp_path), PERIOD)
    lines = [
        json.loads(line)
        for [line] in spark.read.text(write_json_records(sheet_df, outputs)).collect()
    ]
    concat_fs_conf = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with hadoop_settings(spark, concat_fs_conf if can_chain_files else {}):
        file = Path(write_json_array(sheet_df, outputs))

    records = json.loads(file.read_bytes())
    assert records == [
        line["record"] for line in sorted(lines, key=lambda line: line["row_id"])
    ]
    assert all(list(record) == list(SHEET_HEADERS.values()) for record in records)
    assert [path.name for path in file.parent.iterdir() if path.suffix != ".crc"] == [
        "records.json"
    ]


def test_rerun_overwrites_file_only_on_success(spark, tmp_path):
    sheet_df = create_df(spark, SITES)
    outputs = PeriodOutputs(mount_hadoop_path(spark, tmp_path), PERIOD)
    path = write_json_array(sheet_df, outputs)
    with pytest.raises(Exception, match="planned failure"):
        write_json_array(
            sheet_df.withColumn(
                "notes", F.raise_error("planned failure").cast("string")
            ),
            outputs,
        )
    assert collect_by_position(
        json_array_round_trip(spark, path), "record_no", *SHEET_COLUMNS
    ) == collect_by_position(sheet_df, "row_id", *SHEET_COLUMNS)
    assert write_json_array(sheet_df.limit(0), outputs) == path
    assert [json.loads(file.read_text()) for file in tmp_path.rglob("[!.]*.*")] == [[]]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_single_file_write_distributes_sort_across_tasks(
    spark, tmp_path, as_on_a_cluster, is_mounted
):
    partition_id_udf = F.udf(
        lambda: TaskContext.get().partitionId(), "int"
    ).asNondeterministic()
    sorted_df = spark.range(4000).orderBy(F.desc("id"))
    lines_df = sorted_df.select(
        F.concat_ws(" ", "id", partition_id_udf(), F.lit("é😀" * 500)).alias("line")
    )
    write_single_file(
        lines_df,
        f"{tmp_path if is_mounted else mount_hadoop_path(spark, tmp_path)}/a b%20/lines",
    )

    ids, partition_ids, texts = zip(
        *map(str.split, (tmp_path / "a b%20/lines").read_text("utf-8").splitlines())
    )
    assert list(map(int, ids)) == list(range(3999, -1, -1)) and set(texts) == {
        "é😀" * 500
    }
    assert max(map(partition_ids.count, set(partition_ids))) < len(ids) / 4


def test_shuffled_blocks_are_written_at_correct_offsets(spark, tmp_path):
    blocks_df = file_stretches.pack_lines(
        spark.range(0, 20, 1, 12).select(F.col("id").cast("string"))
    )
    assert file_stretches.write_blocks(
        blocks_df.repartition(3, "data"), str(tmp_path / "lines")
    )
    assert (tmp_path / "lines").read_text() == "".join(
        f"{number}\n" for number in range(20)
    )


def test_file_is_complete_when_mount_drops_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_stretches, "_write", lambda file, data: True)
    write_single_file(
        spark.range(3).select(F.col("id").cast("string")), str(tmp_path / "lines")
    )
    assert (tmp_path / "lines").read_text() == "0\n1\n2\n"


def test_overwrite_leaves_no_stale_checksum(spark, tmp_path):
    spark.createDataFrame([["earlier"]]).coalesce(1).write.text(str(tmp_path / "out"))
    [file] = (tmp_path / "out").glob("part-*")
    assert file.with_name(f".{file.name}.crc").exists()
    write_single_file(spark.range(3).select(F.col("id").cast("string")), str(file))
    assert read_file(spark, str(file)) == "0\n1\n2\n"


def test_rejects_duplicate_row_ids(spark, tmp_path):
    with pytest.raises(ValueError, match="row_id"):
        write_json_array(
            create_df(spark, SITES).withColumn("row_id", F.lit(1)),
            PeriodOutputs(str(tmp_path), PERIOD),
        )
