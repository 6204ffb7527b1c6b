"""Standardization and deduplication of the raw sheet.

After cleaning, both reports have the same site and recognition counts for every office in the batch report. Totals
can still differ, since only the dashboard counts sites without an office, and offices without a known track.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.analytics.spellings import LABEL_COLUMNS, spelling_variants
from rosterlens.functions.dates import parse_any_date
from rosterlens.functions.hashing import row_hash
from rosterlens.functions.text import lower_case, normalize_whitespace
from rosterlens.reports.prepare import coerce_numbers, parse_dates
from rosterlens.schema import DATE_COLUMNS, SHEET_COLUMNS, TRACKS
from rosterlens.storage import measured


def clean_sites(sheet_df: DataFrame, offices: DataFrame) -> DataFrame:
    """Return a typed site table with both date formats parsed, spellings standardized and duplicates removed.

    Deduplication runs after the other steps, compares row hashes only, and keeps the lowest ``row_id``.
    """
    standardized_df = _apply_canonical_spellings(
        standardize_spellings(sheet_df), offices
    )
    hash_cols = row_hash(SHEET_COLUMNS)
    typed_df = coerce_numbers(
        parse_dates(standardized_df, DATE_COLUMNS, parse_any_date)
    ).withColumns(hash_cols)
    hash_counts_df = typed_df.groupBy(*hash_cols).agg(
        F.min("row_id").alias("topmost"), F.count("*").alias("copies")
    )
    joined_df = typed_df.join(
        measured(hash_counts_df.filter(F.col("copies") > 1)), list(hash_cols), "left"
    )
    return joined_df.filter(F.col("row_id") == F.coalesce("topmost", "row_id")).select(
        "row_id", *SHEET_COLUMNS
    )


def standardize_spellings(sheet_df: DataFrame) -> DataFrame:
    """Replace each key or label with its most frequent variant in case, whitespace and accent encoding."""
    variants_df = spelling_variants(sheet_df).filter(
        F.col("spelling") != F.col("preferred")
    )
    corrections_df = measured(
        variants_df.select("column_name", "spelling", "preferred")
    )
    for name in LABEL_COLUMNS:
        lookup_df = corrections_df.filter(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "preferred"
        )
        sheet_df = (
            sheet_df.join(lookup_df, name, "left")
            .withColumn(name, F.coalesce("preferred", name))
            .drop("preferred")
        )
    return sheet_df


def _apply_canonical_spellings(sheet_df: DataFrame, offices: DataFrame) -> DataFrame:
    """Map status values and office names to their canonical spelling.

    Reports match these values exactly, so the canonical spelling is used even if it is less frequent.
    """

    def normalize(name: str) -> Column:
        return normalize_whitespace(lower_case(F.col(name)))

    status_cols = {
        name: F.coalesce(
            *[F.when(normalize(name) == status.lower(), status) for status in TRACKS],
            name,
        )
        for name in ("implementation", "completed")
    }
    lookup_df = offices.groupBy(normalize("office").alias("folded_office")).agg(
        F.min("office").alias("proper_office")
    )
    joined_df = sheet_df.join(
        lookup_df, normalize("office") == F.col("folded_office"), "left"
    )
    return joined_df.withColumns(
        {**status_cols, "office": F.coalesce("proper_office", "office")}
    ).drop(*lookup_df.columns)
