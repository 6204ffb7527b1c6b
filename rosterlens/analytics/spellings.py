"""Detect spelling variants that split a single report group into several."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.text import is_non_empty, lower_case, normalize_whitespace
from rosterlens.operators.edit_pairs import find_one_edit_pairs
from rosterlens.operators.frequencies import count_values, most_frequent
from rosterlens.operators.joins import join_lookup
from rosterlens.schema import COHORT_KEYS, PLACE_KEYS
from rosterlens.session import register_pickle_by_value
from rosterlens.storage import checkpoint

register_pickle_by_value(__name__)

LABEL_COLUMNS = (*COHORT_KEYS, *PLACE_KEYS, "implementation", "completed", "likelihood")


def spelling_variants(sites: DataFrame) -> DataFrame:
    """Find values in a column that differ only in case, whitespace or Unicode form, with the most frequent variant."""
    values = sites.unpivot([], list(LABEL_COLUMNS), "column_name", "spelling").dropna(
        subset="spelling"
    )
    nfc_spelling = F.pandas_udf(_normalize_nfc, "string")("spelling")
    spellings = count_values(values, "column_name", "spelling")
    spellings = checkpoint(
        spellings.withColumn("folded", normalize_whitespace(lower_case(nfc_spelling)))
    )

    group_keys = ["column_name", "folded"]
    spelling_groups = spellings.groupBy(*group_keys).agg(
        F.count("*").alias("spellings"),
        most_frequent("spelling")["spelling"].alias("preferred"),
    )
    variants = join_lookup(
        spellings, spelling_groups.where(F.col("spellings") > 1), group_keys
    )
    return variants.select(
        "column_name", "spelling", "folded", "row_count", "preferred"
    )


def similar_city_names(sites: DataFrame) -> DataFrame:
    """Find likely typos: pairs of city names in the same state at edit distance 1, with their row counts."""
    cities = count_values(
        sites.where(is_non_empty("state") & is_non_empty("city")), "state", "city"
    )
    return find_one_edit_pairs(cities, "city", within=["state"]).select(
        "state",
        F.col("a.city").alias("city_a"),
        F.col("b.city").alias("city_b"),
        F.col("a.row_count").alias("rows_a"),
        F.col("b.row_count").alias("rows_b"),
    )


def _normalize_nfc(texts: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, which Spark lacks. Runs once per distinct value, not per site."""
    return texts.str.normalize("NFC")
