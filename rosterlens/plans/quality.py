"""Data quality checks and cleaning for the manually edited sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlens.analytics import cleaning, places, quality, raw_cells, spellings
from rosterlens.period import Period
from rosterlens.plans.inputs import PERIOD, read_active_sites
from rosterlens.sinks.working_table import write_working_table
from rosterlens.sources.offices import read_offices
from rosterlens.sources.tables import read_roster
from rosterlens.storage import new_temp_path


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all dates in the raw sheet, whether stored as free text or as native date cells."""
    return raw_cells.normalize_dates(read_roster(spark, data_dir, "sites_raw"))


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value types in the raw sheet's date and coordinate columns."""
    return raw_cells.cell_quality_profile(read_roster(spark, data_dir, "sites_raw"))


def summary_reconciliation(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Reconcile the batch report's and the dashboard's counts of the raw sheet, per office."""
    return raw_cells.summary_reconciliation(
        read_roster(spark, data_dir, "sites_raw"), period.start
    )


def dropped_row_audit(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD, folder: str = ""
) -> DataFrame:
    """List the raw rows dropped from each batch report table and count them by reason."""
    raw_df = read_roster(spark, data_dir, "sites_raw")
    return raw_cells.audit_dropped_rows(
        raw_df, period.start, folder or new_temp_path(spark, "audit")
    )


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Split the sites into valid and quarantined rows, and return the rules each quarantined row violates."""
    quarantined_df = quality.quarantine_bad_rows(
        read_roster(spark, data_dir), folder or new_temp_path(spark, "quarantine")
    )
    return quarantined_df.select("row_id", "office", "cohort_name", "reasons")


def repeated_site_rows(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Find duplicate site rows."""
    return quality.find_duplicate_rows(read_roster(spark, data_dir), period)


def conflicting_site_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites that appear more than once with conflicting values."""
    return quality.find_conflicting_rows(read_roster(spark, data_dir))


def cohort_conflicts(
    spark: SparkSession, data_dir: str, *, period: Period = PERIOD
) -> DataFrame:
    """Find active cohorts whose sites have conflicting coaches or actual end dates."""
    return quality.find_cohort_conflicts(read_active_sites(spark, data_dir, period))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that differ only in case, whitespace or Unicode normalization, with their canonical spelling."""
    return spellings.spelling_variants(read_roster(spark, data_dir))


def similar_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names in the same state with an edit distance of one."""
    return spellings.similar_city_names(read_roster(spark, data_dir))


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates from other sites in the same place."""
    return places.fill_missing_coordinates(read_roster(spark, data_dir))


def repair_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites located far from their listed place and correct swapped or sign-flipped coordinates."""
    return places.repair_coordinates(read_roster(spark, data_dir))


def merge_place_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each place name variant to its canonical spelling."""
    return places.merge_place_variants(read_roster(spark, data_dir))


def clean_site_table(
    spark: SparkSession, data_dir: str, *, folder: str = ""
) -> DataFrame:
    """Normalize the raw sheet's dates and spellings, deduplicate it, and write it as the working table."""
    cleaned_df = cleaning.clean_sites(
        read_roster(spark, data_dir, "sites_raw"), read_offices(spark, data_dir)
    )
    return write_working_table(
        cleaned_df, folder or new_temp_path(spark, "cleaned")
    ).drop("planned_end_day")
