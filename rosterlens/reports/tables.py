"""Build the four tables of a report together."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import format_iso_day, start_of_day
from rosterlens.operators.joins import union_all
from rosterlens.reports.completed import interactive_completed
from rosterlens.reports.locations import interactive_locations
from rosterlens.reports.measures import aggregate_measures
from rosterlens.reports.prepare import (
    REPORT_COLUMNS,
    filter_active,
    filter_site_type,
    is_active,
)
from rosterlens.reports.summary import interactive_summary
from rosterlens.reports.timeline import interactive_timeline
from rosterlens.session import run_concurrently
from rosterlens.storage import checkpoint

SECTIONS = ("locations", "timeline", "summary", "completed")

# Schema of all batch report sections unioned into one table. The dashboard's schema differs only in
# allowing fractional participants.
STATIC_REPORT_SCHEMA = """
    section string, display_order long, office string, is_total boolean, cohort_name string, coach string,
    city string, state string, country string, latitude double, longitude double, site_count long,
    color string, start_date timestamp_ntz, planned_end timestamp_ntz, actual_end timestamp_ntz,
    implementation_sites long, training_sites long, dropout_sites long, total_participants long,
    recognized_sites long, pct_recognized string, completed_count long, recognition_status string
"""
STACKED_COLUMNS = tuple(field.split()[0] for field in STATIC_REPORT_SCHEMA.split(","))


def dashboard_view(
    sites: DataFrame,
    offices: DataFrame,
    start: date,
    site_type: str = "all",
    chosen: Collection[str] | None = None,
) -> dict[str, DataFrame]:
    """Return the dashboard's four tables and record count for the given filters.

    The office selection in ``chosen`` filters only the map. The filtered rows are checkpointed so that
    their source, usually JSON, is parsed once rather than five times.
    """
    filtered_df = checkpoint(
        filter_site_type(filter_active(sites, start), site_type).select(*REPORT_COLUMNS)
    )
    timeline_df, completed_df = run_concurrently(
        lambda: interactive_timeline(filtered_df),
        lambda: interactive_completed(filtered_df),
    )
    return {
        "locations": interactive_locations(filtered_df, offices, chosen),
        "timeline": timeline_df,
        "summary": interactive_summary(filtered_df),
        "completed": completed_df,
        "count": aggregate_measures(filtered_df, [], ["site_count"]),
    }


def load_counts(sites: DataFrame, start: date) -> DataFrame:
    """Return one row of load metrics: rows loaded, rows passing each filter, and the earliest start date."""
    return sum_load_counts(load_counts_by_group(sites, [], start), start)


def load_counts_by_group(
    sites: DataFrame, keys: Sequence[str], start: date
) -> DataFrame:
    """Compute the load metrics per group, to be totaled by :func:`sum_load_counts`."""
    active = is_active(start)
    track = F.col("implementation")
    return sites.groupBy(*keys).agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(active).alias("active_rows"),
        F.count_if(active & (track == "Yes")).alias("implementation_rows"),
        F.count_if(active & (track == "No")).alias("training_rows"),
        F.min("start_date").alias("start_date"),
    )


def sum_load_counts(counts_df: DataFrame, start: date) -> DataFrame:
    """Total the load metrics across groups. The earliest start defaults to ``start`` if no group has one."""
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts_df.columns
        if name.endswith("_rows")
    ]
    earliest_start = format_iso_day(
        F.coalesce(F.min("start_date"), start_of_day(start))
    )
    return counts_df.agg(*totals, earliest_start.alias("earliest_start"))


def union_sections(
    sections: Mapping[str, DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Union named DataFrames, storing each name in ``section`` and filling missing columns with null."""
    unioned_df = union_all(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    existing_columns = set(unioned_df.columns)
    return unioned_df.select(
        *keys, *[name for name in STACKED_COLUMNS if name in existing_columns]
    )
