"""Similarity self-join for strings at Levenshtein distance 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.storage import checkpoint


def find_one_edit_pairs(
    df: DataFrame, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Find pairs of distinct texts in each group that differ by one inserted, deleted or substituted code point.

    Returns the group keys and the two rows as structs ``a`` and ``b``, where ``a`` has the text that sorts first.

    The join key is a hash of each single-character deletion variant. A substitution gives the same variant at the
    same position, and for an insertion the variant equals the shorter text. Each text therefore joins only to its near
    neighbours, regardless of group size or runs of repeated characters, and only a few numbers per character are
    shuffled.
    """
    record = F.struct(text_col, *df.drop(text_col, *within).columns)
    texts_df = checkpoint(df.withColumn("_id", F.monotonically_increasing_id()))

    position = F.col("_position")
    deletion_hash = F.xxhash64(*within, F.overlay(text_col, F.lit(""), position, 1))
    # Deleting any character of a run gives the same variant, so insertions only need the run's last position.
    is_run_end = F.substring(text_col, position, 1) != F.substring(
        text_col, position + 1, 1
    )
    deletions_df = texts_df.filter(F.col(text_col) != "").withColumn(
        "_position", F.explode(F.sequence(F.lit(1), F.length(text_col)))
    )
    text_hashes_df = texts_df.select(F.xxhash64(*within, text_col), "_id").toDF(
        "rest", "a_id"
    )

    # The planner's size estimate misses the explode to one row per character, so use merge hints to avoid a broadcast.
    left_df, right_df = (
        deletions_df.select(deletion_hash, position, "_id").toDF(
            "rest", "position", id_col
        )
        for id_col in ("a_id", "b_id")
    )
    substitutions_df = left_df.join(
        right_df.hint("merge"), ["rest", "position"]
    ).filter("a_id < b_id")
    insertions_df = text_hashes_df.join(
        deletions_df.filter(is_run_end)
        .select(deletion_hash, "_id")
        .toDF("rest", "b_id")
        .hint("merge"),
        "rest",
    )
    return (
        substitutions_df.select("a_id", "b_id")
        .unionByName(insertions_df.select("a_id", "b_id"))
        .distinct()
        .join(
            texts_df.select(*within, F.col("_id").alias("a_id"), record.alias("a")),
            "a_id",
        )
        .join(
            texts_df.select(*within, F.col("_id").alias("b_id"), record.alias("b")),
            [*within, "b_id"],
        )
        .filter(F.levenshtein(f"a.{text_col}", f"b.{text_col}", threshold=1) == 1)
        .select(*within, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
