"""Build the timeline: one bar per cohort, from its earliest start to its latest planned end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import format_iso_day, span_duration
from rosterlens.functions.text import format_labelled_lines
from rosterlens.operators.numbering import add_display_order, paginate_into_arrays
from rosterlens.reports.offices import lookup_office_style
from rosterlens.schema import COHORT_KEYS

SPAN_COLUMNS = ("start_date", "planned_end")
_TEXT_COLUMNS = ("label", "start_str", "end_str", "description")

# Labels and source columns for the last lines of a bar's description, shared by the batch report and dashboard.
_DESCRIPTION_FOOTER_FIELDS = {"Coach": "coach", "Start": "start_str", "End": "end_str"}


def cohort_spans(sites_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the date range and site count per cohort, dropping rows with null cohort keys. Supports streaming."""
    valid_df = sites_df.dropna(subset=COHORT_KEYS)
    return valid_df.groupBy(*by, *COHORT_KEYS).agg(
        *_span_aggregates(), F.count("*").alias("site_count")
    )


def cohort_label() -> Column:
    """Build the ``<office>: <cohort>`` label. Cohorts that differ only by coach share a label."""
    return F.format_string("%s: %s", "office", "cohort_name")


def static_timeline(active: DataFrame, sheet: Sequence[str] = ()) -> DataFrame:
    """Build the batch report's bars, ordered by office and start date. Null start dates are kept and sort last."""
    sort_columns = ["office", F.asc_nulls_last("start_date"), "cohort_name", "coach"]
    bars_df = add_display_order(
        cohort_spans(active, sheet).drop("site_count"), sort_columns, sheet
    )
    description = format_labelled_lines(
        {"Office": "office", "Cohort Name": "cohort_name", **_DESCRIPTION_FOOTER_FIELDS}
    )
    return _add_text_columns(bars_df, description).select(
        *sheet, "display_order", *COHORT_KEYS, *SPAN_COLUMNS, *_TEXT_COLUMNS
    )


def interactive_timeline(active: DataFrame) -> DataFrame:
    """Build the dashboard's bars, ordered by office (Unicode collation: a, b, B, Z), start date and sheet row."""
    office_order = F.collate("office", "UNICODE").asc_nulls_last()
    bars_df = add_display_order(
        _interactive_spans(active), [office_order, "office", "start_date", "first_row"]
    )
    return _describe_interactive(bars_df).select(
        "display_order", *COHORT_KEYS, *SPAN_COLUMNS, "duration_ms", *_TEXT_COLUMNS
    )


def timeline_series(
    active: DataFrame, offices: DataFrame, page_size: int = 200
) -> DataFrame:
    """Paginate each office's dashboard bars into parallel arrays, ordered by start date."""
    array_columns = {
        "starts": "start_date",
        "durations_ms": "duration_ms",
        "labels": "label",
        "descriptions": "description",
    }
    bars_df = _describe_interactive(_interactive_spans(active)).select(
        "office", "first_row", *array_columns.values()
    )
    pages_df = paginate_into_arrays(
        bars_df, ["office"], ["start_date", "first_row"], array_columns, page_size
    )
    return lookup_office_style(pages_df, offices, default=None).select(
        "office", "page_no", "color", *array_columns
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("start_date").alias("start_date"),
        F.max("planned_end").alias("planned_end"),
    ]


def _interactive_spans(active: DataFrame) -> DataFrame:
    """Aggregate date ranges per cohort, keeping null keys. Cohorts missing either date can't be drawn and are dropped."""
    spans_df = active.groupBy(*COHORT_KEYS).agg(
        *_span_aggregates(), F.min("row_id").alias("first_row")
    )
    return spans_df.dropna(subset=SPAN_COLUMNS)


def _describe_interactive(spans_df: DataFrame) -> DataFrame:
    description = F.format_string(
        "%s\n%s",
        "cohort_name",
        format_labelled_lines({"Office": "office", **_DESCRIPTION_FOOTER_FIELDS}),
    )
    duration = span_duration(F.col("start_date"), F.col("planned_end"))
    return _add_text_columns(spans_df, description).withColumn("duration_ms", duration)


def _add_text_columns(spans_df: DataFrame, description: Column) -> DataFrame:
    formatted_dates = {
        "start_str": format_iso_day("start_date"),
        "end_str": format_iso_day("planned_end"),
    }
    return spans_df.withColumns(formatted_dates).withColumns(
        {"label": cohort_label(), "description": description}
    )
