"""Data quality checks for invalid, duplicate and conflicting rows and cohorts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geo import has_usable_coordinates
from rosterlens.functions.numbers import nan_to_null
from rosterlens.functions.text import is_non_empty
from rosterlens.operators.frequencies import count_values
from rosterlens.period import Period
from rosterlens.reports.measures import has_known_track
from rosterlens.reports.prepare import coerce_numbers, is_active
from rosterlens.schema import SHEET_COLUMNS, SITE_KEYS
from rosterlens.session import run_concurrently
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.storage import measured


def rule_violation_conditions() -> dict[str, Column]:
    """Map each validation rule's name, in reporting order, to the condition under which a site row violates it."""
    participants = nan_to_null("participants")
    return {
        "missing_key": ~(
            is_non_empty("office") & is_non_empty("cohort_name") & is_non_empty("coach")
        ),
        "missing_planned_end": F.col("planned_end").isNull(),
        "end_before_start": F.least("planned_end", "actual_end") < F.col("start_date"),
        "unknown_track": ~has_known_track(),
        "bad_coordinates": ~has_usable_coordinates(),
        "bad_participants": (participants < 0) | (participants != F.rint(participants)),
    }


def quarantine_bad_rows(sites: DataFrame, folder: str) -> DataFrame:
    """Write valid rows to ``<folder>/sound_rows`` and invalid rows to ``<folder>/quarantine``, and return the latter.

    Rows are written unchanged, except that quarantined rows gain a ``reasons`` column listing every violated rule.
    """
    reasons = [
        F.when(is_violated, name)
        for name, is_violated in rule_violation_conditions().items()
    ]
    is_valid = F.coalesce(*reasons).isNull()
    invalid_rows = sites.filter(~is_valid).withColumn(
        "reasons", F.array_compact(F.array(*reasons))
    )
    quarantine, _ = run_concurrently(
        lambda: overwrite_table(invalid_rows, f"{folder}/quarantine"),
        lambda: overwrite_table(sites.filter(is_valid), f"{folder}/sound_rows"),
    )
    return quarantine


def find_duplicate_rows(sites: DataFrame, period: Period) -> DataFrame:
    """Return each group of rows identical except for ``row_id``, with the participants overcounted as a result.

    Duplicates are rare, so row hashes are counted first and only rows with a repeated hash are shuffled in full.
    """
    hashed = coerce_numbers(sites).withColumn("row_hash", F.xxhash64(*SHEET_COLUMNS))
    duplicate_hashes = (
        count_values(hashed, "row_hash")
        .filter(F.col("row_count") > 1)
        .select("row_hash")
    )
    candidate_groups = (
        hashed.join(measured(duplicate_hashes), "row_hash", "left_semi")
        .groupBy(*SHEET_COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
        )
    )
    return candidate_groups.filter(F.col("copies") > 1).select(
        "first_row_id",
        "last_row_id",
        "copies",
        "office",
        "cohort_name",
        "site_name",
        is_active(period.start).eqNullSafe(True).alias("is_active"),
        ((F.col("copies") - 1) * F.coalesce("participants", F.lit(0.0))).alias(
            "extra_participants"
        ),
    )


def find_conflicting_rows(sites: DataFrame) -> DataFrame:
    """Return duplicate site keys with conflicting values (e.g. an edited copy of a row) and the differing columns.

    Values are compared by 64-bit hash to avoid shuffling long free-text notes.
    """
    non_key_columns = sorted(set(SHEET_COLUMNS) - set(SITE_KEYS))
    differing_columns = [
        F.when(F.min(F.xxhash64(name)) != F.max(F.xxhash64(name)), name)
        for name in non_key_columns
    ]
    return (
        coerce_numbers(sites.dropna(subset=SITE_KEYS))
        .groupBy(*SITE_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.array_compact(F.array(*differing_columns)).alias("differing_columns"),
        )
        .filter(F.size("differing_columns") > 0)
    )


def find_cohort_conflicts(active_sites: DataFrame) -> DataFrame:
    """Return cohort names whose sites have conflicting coaches or actual end dates, with the mode of each."""
    keys = ["office", "cohort_name"]
    pair_counts = count_values(
        active_sites.dropna(subset=keys), *keys, "coach", "actual_end"
    )
    # The grouping sets yield one row per coach and one per actual end, so every site is counted twice.
    counts = pair_counts.groupingSets(
        [[*keys, "coach"], [*keys, "actual_end"]], *keys, "coach", "actual_end"
    ).agg(F.sum("row_count").alias("row_count"))

    def weighted_mode(column: str) -> Column:
        return F.min(
            F.when(F.col(column).isNotNull(), F.struct(-F.col("row_count"), column))
        )[column]

    cohorts = counts.groupBy(*keys).agg(
        (F.sum("row_count") / 2).cast("long").alias("site_count"),
        F.count("coach").alias("coach_count"),
        F.count("actual_end").alias("end_count"),
        weighted_mode("coach").alias("main_coach"),
        weighted_mode("actual_end").alias("main_end"),
    )
    return cohorts.filter(F.greatest("coach_count", "end_count") > 1)
