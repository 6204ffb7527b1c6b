"""Queries that run each corpus operator with production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.backoff import score_documents
from rosterlens.llm.corpus import is_held_out, select_texts
from rosterlens.llm.decontamination import measure_contamination
from rosterlens.llm.language import fit_language_model, identify_languages
from rosterlens.llm.packing import SEQUENCE_CAPACITY, pack_pieces
from rosterlens.llm.quality import fit_quality_model, score_quality
from rosterlens.llm.repeats import remove_repeats
from rosterlens.llm.secret_scan import BASE_RULES, find_secrets
from rosterlens.llm.simhash import group_near_duplicates
from rosterlens.llm.tokens import tokenize
from rosterlens.llm.vector_dedup import group_similar_vectors
from rosterlens.sources.tables import table_path

END_OF_DOCUMENT_ID = 0
MIN_QUALITY_SCORE = 0.3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read one of the tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenize_for_training(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with its token ``ids`` and their checksum."""
    return tokenize(
        docs, end_id=END_OF_DOCUMENT_ID, max_length=SEQUENCE_CAPACITY
    ).withColumn("ids_crc32", F.crc32("ids"))


def predict_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` with a model fitted on the labelled documents in ``data_dir`` that are not held out.

    ``predicted`` is 1 where the score is at least ``MIN_QUALITY_SCORE``.
    """
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = score_quality(
        docs, fit_quality_model(read_corpus_table(spark, data_dir), labels)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece after packing into 2048-token sequences."""
    return pack_pieces(
        tokenize_for_training(read_corpus_table(spark, data_dir)).drop("ids")
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability under a leave-one-out trigram model of the corpus."""
    return score_documents(read_corpus_table(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches.

    A base rule's span covers its full match, so the span of an assignment starts at the keyword.
    """

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
        )

    docs = read_corpus_table(spark, data_dir)
    counts = {
        f"n_{rule.kind}": F.count_if(F.col("kind") == rule.kind) for rule in BASE_RULES
    }
    start = (
        F.when(F.col("rule") < len(BASE_RULES), F.col("match_start"))
        .otherwise(F.col("start"))
        .alias("start")
    )
    spans = F.sort_array(F.collect_list(F.struct(start, "rule", "kind", "end"))).alias(
        "spans"
    )
    findings = (
        find_secrets(docs)
        .groupBy("doc_id")
        .agg(spans, *[count.alias(name) for name, count in counts.items()])
    )
    digest = F.sha2(
        format_spans(F.filter("spans", lambda span: span["rule"] < len(BASE_RULES))),
        256,
    )
    report = (
        select_texts(docs).select("doc_id").join(findings, "doc_id", "left").fillna(0)
    )
    return report.select(
        "doc_id",
        *counts,
        digest.alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram word overlap with the benchmark, with a count and digest of the matching items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    overlap_df = measure_contamination(read_corpus_table(spark, data_dir), benchmark)
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(
        F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","), 256
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items,
        digest.alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag rejected predictions. Held-out documents are excluded from training."""
    docs = read_corpus_table(spark, data_dir)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("nearest")).alias("rejected"),
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier substrings of 100+ bytes, with a digest of the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings at a cosine similarity threshold of 0.98, marking each group's first as ``kept``."""
    groups = group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good."""
    return predict_quality(spark, read_corpus_table(spark, data_dir), data_dir)
