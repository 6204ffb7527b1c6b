import os
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rosterlens.llm.queries import read_corpus_table
from rosterlens.llm.secret_scan import find_secrets
from rosterlens.sources.tables import create_literal_df
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    collect_by_id,
    random_text,
    load_sample_texts,
)

SCHEMA = "doc_id long, text string, n_chars long"


def test_stages_filter_redact_and_pack_sample(spark, sample_dir, tmp_path):
    *stage_dfs, packed_df = corpus_pipeline.run_pipeline(
        spark, sample_dir, str(tmp_path)
    ).values()
    docs_df = read_corpus_table(spark, sample_dir)
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)

    original, filtered, deduplicated, decontaminated, redacted = (
        collect_by_id(df, "text") for df in (docs_df, *stage_dfs)
    )
    assert (
        original.items()
        > filtered.items()
        > deduplicated.items()
        > decontaminated.items()
    )
    assert len(set(deduplicated.values())) == len(deduplicated) and len(
        decontaminated
    ) > 0.6 * len(original)
    assert redacted != decontaminated and find_secrets(stage_dfs[-1]).isEmpty()
    assert (
        redacted.keys()
        == decontaminated.keys()
        == {piece.doc_id for piece in packed_df.select("doc_id").collect()}
    )


def test_stages_handle_known_positives_and_edge_case_rows(spark, sample_dir):
    passage = max(
        load_sample_texts(sample_dir, "benchmark", "item_id").values(), key=len
    )
    # The password is a fake test value.
    texts = {
        1: random_text(1, 5000),
        2: random_text(1, 5000) + " more",
        3: passage,
        4: "my password=made-up-1 ok",
        5: None,
        6: "",
    }
    rows = [(doc_id, text, None) for doc_id, text in texts.items()]
    docs_df = create_literal_df(spark, [*rows, *rows, (None, "no id", 5)], SCHEMA)
    docs_df = docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, F.lit("clash")))
    results = {
        name: stage(spark, docs_df, sample_dir)
        for name, stage in corpus_pipeline.STAGES
    }

    assert {
        piece.doc_id for piece in results.pop("best_fit_packing").collect()
    } == texts.keys()
    assert all(result.dtypes == docs_df.dtypes for result in results.values())
    assert collect_by_id(results["quality_classifier"], "text").items() <= texts.items()
    assert collect_by_id(results["simhash_near_dedup"], "text").keys() == {1, 3, 4, 5}
    assert collect_by_id(results["benchmark_decontamination"], "text").keys() == {
        1,
        2,
        4,
        5,
        6,
    }
    expected = {doc_id: (text, None, "clash") for doc_id, text in texts.items()}
    expected[4] = ("my password=<SECRET> ok", 23, "clash")
    assert collect_by_id(results["secret_scan"], "text", "n_chars", "row") == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, sample_dir, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, create_literal_df(spark, [], SCHEMA), sample_dir
        ).collect()
        == []
    )


def test_stages_process_long_texts_without_truncation(spark, sample_dir):
    passages = " ".join(load_sample_texts(sample_dir, "benchmark", "item_id").values())
    # The password is a fake test value.
    texts = {
        1: random_text(1, 200_000) + " password=made-up-1",
        2: random_text(1, 200_000),
        3: f"{random_text(3, 9000)} {passages * 10}",
    }
    docs_df = create_literal_df(spark, [(*entry, 0) for entry in texts.items()], SCHEMA)
    filtered_df, deduplicated_df, decontaminated_df, redacted_df, pieces_df = (
        stage(spark, docs_df, sample_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert collect_by_id(filtered_df, "text").items() <= texts.items()
    assert collect_by_id(deduplicated_df, "n_chars").keys() == {1, 3} and collect_by_id(
        decontaminated_df, "n_chars"
    ).keys() == {1, 2}
    assert collect_by_id(redacted_df, "text")[1] == texts[2] + " password=<SECRET>"
    assert pieces_df.filter("doc_id = 2").agg(F.sum("length")).first()[0] > 200_000


def test_rerun_resumes_after_failure_and_restarts_when_input_changes(
    spark, sample_dir, tmp_path, monkeypatch
):
    def fake_stage(stage_number, spark, docs_df, data_dir):
        started_stages.append(stage_number)
        true_or_raise = F.lit(stage_number not in failing_stages) | F.raise_error(
            "planned failure"
        ).cast("boolean")
        return docs_df.filter((F.col("doc_id") != stage_number) & true_or_raise)

    def run_and_count():
        started_stages.clear()
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count()

    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"stage{n}", partial(fake_stage, n)) for n in range(1, 6)],
    )
    started_stages = []
    failing_stages = [4]
    expected_count = read_corpus_table(spark, sample_dir).count() - 5
    with pytest.raises(Exception, match="planned failure"):
        run_and_count()
    failing_stages.clear()
    assert (run_and_count(), started_stages) == (expected_count, [4, 5])
    assert (run_and_count(), started_stages) == (expected_count, [])
    assert len(list(tmp_path.glob("out/*/*"))) == 5
    os.utime(tmp_path / "benchmark.parquet", (0, 0))
    assert (run_and_count(), started_stages) == (expected_count, [1, 2, 3, 4, 5])
