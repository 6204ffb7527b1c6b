"""Input normalization and column expressions shared by all operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null key and keep the row with the greatest ``value`` for each key.

    The duplicate check shuffles only the keys, so a table without duplicates remains a plain scan.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return keyed_df
    struct_df = keyed_df.select(F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(f"row.{value}", F.to_json("row")))
    return struct_df.groupBy(f"row.{key}").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and any ``extra_cols``."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty("text"), *extra_cols)
    )


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string, preserving its name."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def is_held_out(key: str = "doc_id", folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold, which is excluded from training. Depends only on the key."""
    return F.crc32(F.col(key).cast("string")) % folds == 0


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which gives the same result and is much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
