"""Profile a raw sheet's mixed-type cells and reconcile how each report parses them.

The batch report parses only hand-typed dates and the dashboard only native date cells, and both
silently drop rows. These jobs show where their results diverge.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import (
    start_of_day,
    parse_any_date,
    parse_iso_date,
    parse_us_date,
)
from rosterlens.functions.geo import has_coordinates
from rosterlens.functions.numbers import parse_number
from rosterlens.operators.frequencies import count_values, most_frequent
from rosterlens.reports.measures import has_known_track, is_recognized
from rosterlens.reports.prepare import clean_sheet, filter_active, is_active
from rosterlens.schema import COORDINATES, DATE_COLUMNS
from rosterlens.sinks.partitions import overwrite_table
from rosterlens.storage import measured


def normalize_dates(sheet: DataFrame) -> DataFrame:
    """Parse each row's six dates, hand-typed or native, and count the non-null cells that fail to parse."""
    non_null_count = F.size(F.array_compact(F.array(*DATE_COLUMNS)))
    dates = [parse_any_date(F.col(name)).alias(name) for name in DATE_COLUMNS]
    parsed = sheet.select("row_id", *dates, non_null_count.alias("cells"))
    return parsed.withColumn("unread_cells", F.col("cells") - non_null_count).drop(
        "cells"
    )


def cell_quality_profile(sheet: DataFrame) -> DataFrame:
    """Return the cell count, distinct count and most frequent value per date or coordinate column and content type."""
    cells = sheet.unpivot([], [*COORDINATES, *DATE_COLUMNS], "column_name", "text")
    text = F.col("text")
    kind_conditions = {
        "null": text.isNull(),
        "typed_date": parse_us_date(text).isNotNull(),
        "iso_date": parse_iso_date(text).isNotNull(),
        "number": parse_number(text).isNotNull(),
    }
    return (
        count_values(cells, "column_name", "text")
        .groupBy(
            "column_name", _first_matching_label(kind_conditions, "other").alias("kind")
        )
        .agg(
            F.sum("row_count").alias("cell_count"),
            F.count("text").alias("distinct_values"),
            most_frequent("text")["text"].alias("top_value"),
        )
    )


def summary_reconciliation(sheet: DataFrame, start: date) -> DataFrame:
    """Count active and recognized sites per office using batch report, dashboard and combined date parsing."""
    planned_end = F.col("planned_end")
    recognition_date = F.col("recognition_date")
    is_static = F.col("is_static")
    is_interactive = F.col("is_interactive")
    active_flags = {
        "is_static": parse_us_date(planned_end) >= start_of_day(start),
        "is_interactive": parse_iso_date(planned_end) >= start_of_day(start),
    }
    active_sites = sheet.withColumns(active_flags).filter(is_static | is_interactive)
    return active_sites.groupBy("office").agg(
        F.count_if(is_static).alias("static_sites"),
        F.count_if(is_interactive).alias("interactive_sites"),
        F.count("*").alias("full_sites"),
        F.count_if(is_static & is_recognized(sheet)).alias("static_recognized"),
        F.count_if(is_interactive & parse_iso_date(recognition_date).isNotNull()).alias(
            "interactive_recognized"
        ),
        F.count(parse_any_date(recognition_date)).alias("full_recognized"),
        (
            F.count_if(is_static & has_known_track() & F.col("office").isNotNull()) > 0
        ).alias("in_static_summary"),
    )


def classify_drop_reasons(sheet: DataFrame, start: date) -> DataFrame:
    """Return the first matching drop ``reason``, or ``kept``, for each ``row_id`` and batch report ``section``."""
    rows = clean_sheet(
        sheet.withColumn("has_end_cell", F.col("planned_end").isNotNull())
    )
    listed_offices = (
        filter_active(rows, start)
        .filter(has_known_track())
        .select("office", F.lit(True).alias("is_listed"))
    )

    def is_null(name: str) -> Column:
        return F.col(name).isNull()

    common_rules = {
        "no_planned_end": ~F.col("has_end_cell"),
        "unread_planned_end": is_null("planned_end"),
        "ended_before_period": ~is_active(start),
        "no_office": is_null("office"),
    }
    cohort_key_rules = {
        "no_cohort_name": is_null("cohort_name"),
        "no_coach": is_null("coach"),
    }
    section_rules = {
        "locations": {
            "no_country": is_null("country"),
            "no_coordinates": ~has_coordinates(),
        },
        "timeline": cohort_key_rules,
        "summary": {"office_without_track": is_null("is_listed")},
        "completed": {"no_actual_end": is_null("actual_end"), **cohort_key_rules},
    }
    reasons = [
        _first_matching_label(common_rules | rules, "kept").alias(name)
        for name, rules in section_rules.items()
    ]
    classified = rows.join(
        measured(listed_offices.distinct()), "office", "left"
    ).select("row_id", *reasons)
    return classified.unpivot("row_id", list(section_rules), "section", "reason")


def audit_dropped_rows(sheet: DataFrame, start: date, folder: str) -> DataFrame:
    """Write dropped rows from :func:`classify_drop_reasons` to ``<folder>/dropped_rows``; count all rows by reason."""
    classified = classify_drop_reasons(sheet, start)
    overwrite_table(
        classified.filter(F.col("reason") != "kept"), f"{folder}/dropped_rows"
    )
    return classified.groupBy("section", "reason").agg(
        F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id")
    )


def _first_matching_label(conditions: Mapping[str, Column], default: str) -> Column:
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()],
        F.lit(default),
    )
