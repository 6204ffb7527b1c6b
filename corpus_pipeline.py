"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data folder. All but the last return documents
with the input schema. Rows with a null id are dropped, rows are deduplicated by id, null text is treated as empty but
stays null, long text is evaluated without truncation, and empty input produces empty output.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens import storage
from rosterlens.llm.corpus import deduplicate_by_key
from rosterlens.llm.decontamination import measure_contamination
from rosterlens.llm.packing import pack_pieces
from rosterlens.llm.queries import (
    predict_quality,
    read_corpus_table,
    tokenize_for_training,
)
from rosterlens.llm.secret_scan import redact_secrets
from rosterlens.llm.simhash import group_near_duplicates
from rosterlens.llm.staging import broadcast_if_small, keep
from rosterlens.sources.tables import table_path

_INPUTS = ("documents", "labels", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents in ``sf_dir``."""
    return _exclude_documents(
        docs, predict_quality(spark, docs, sf_dir).filter(F.col("predicted") == 0)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group (SimHash Hamming distance <= 4)."""
    return _exclude_documents(
        docs,
        group_near_duplicates(docs).filter(F.col("doc_id") != F.col("component_id")),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps with benchmark passages."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _exclude_documents(
        docs, measure_contamination(docs, benchmark_df).filter("contaminated")
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update ``n_chars`` for the modified documents."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 2048-token sequence."""
    packed_df = pack_pieces(tokenize_for_training(docs))
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final output. See :func:`run_pipeline`."""
    return run_pipeline(spark, sf_dir, folder)[STAGES[-1][0]]


def run_pipeline(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> dict[str, DataFrame]:
    """Run all stages and return their outputs by stage name.

    Each output is written under ``<folder>/<stage>`` and read back by the next stage. Rerunning with the same folder
    reuses stages that completed on the same input files, so the pipeline resumes after a failure. Use a new folder
    after changing a stage's code. If no folder is given, the tables only persist until the application ends.
    """
    folder = folder or storage.create_session_folder(spark, "corpus")
    df = read_corpus_table(spark, sf_dir)
    results = {}
    source = "".join(
        storage.fingerprint(spark, table_path(sf_dir, name)) for name in _INPUTS
    )
    for name, stage in STAGES:
        output_path = _find_completed_table(spark, f"{folder}/{name}", source)
        output_path = output_path or _write_stage(
            stage(spark, df, sf_dir), f"{folder}/{name}", source
        )
        df = results[name] = spark.read.parquet(output_path)
        source = posixpath.basename(output_path)
    return results


def _find_completed_table(spark: SparkSession, parent: str, source: str) -> str | None:
    paths = (f"{parent}/{name}" for name in sorted(storage.list_names(spark, parent)))
    return next(
        (path for path in paths if storage.exists(spark, f"{path}/_from_{source}")),
        None,
    )


def _write_stage(df: DataFrame, parent: str, source: str) -> str:
    """Write a new table and, only once that succeeds, add a completion marker identifying its source."""
    output_path = storage.create_managed_folder(df.sparkSession, "table", parent)
    try:
        df.write.parquet(output_path, mode="append")
    except BaseException:
        storage.remove_managed_folder(output_path)
        raise
    storage.create_file_if_absent(
        df.sparkSession, f"{output_path}/_from_{source}", source
    )
    return output_path


def _exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    excluded_ids_df = broadcast_if_small(
        keep(excluded_df.select("doc_id"), "dropped-ids"), 16
    )
    docs = deduplicate_by_key(docs)
    return docs.join(
        excluded_ids_df, docs["doc_id"] == excluded_ids_df["doc_id"], "anti"
    )
