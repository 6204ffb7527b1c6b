"""The office summary: sites by track, participants and recognition rate per office, with a Total row.

The rate divides recognitions on any track by implementation sites, so it can exceed 100%.

Sites are first aggregated to one row of measures per office; map-side aggregation handles this even when
offices are skewed. The ``format_*_summary`` functions turn those rows into the final table, so streaming jobs
and backfills with precomputed measures can reuse them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.functions.numbers import percent_interactive, percent_static
from rosterlens.reports.measures import (
    SUMMARY_MEASURES,
    TRACK_MEASURES,
    aggregate_measures,
)

TOTAL_LABEL = "Total"

# Site columns used by the summary and its period filter.
SUMMARY_COLUMNS = (
    "office",
    "planned_end",
    "implementation",
    "participants",
    "recognition_date",
)

INTERACTIVE_SCHEMA = """
    display_order long, office string, is_total boolean, implementation_sites long, training_sites long,
    dropout_sites long, total_participants double, recognized_sites long, pct_recognized string
"""
STATIC_SCHEMA = INTERACTIVE_SCHEMA.replace(
    "total_participants double", "total_participants long"
)


def office_measures(sites: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Aggregate the five summary measures by office and any extra keys in ``by``."""
    return aggregate_measures(sites, [*by, "office"], SUMMARY_MEASURES)


def static_summary(active: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """Build the batch report's summary of the active sites; see :func:`format_static_summary`."""
    return format_static_summary(
        office_measures(active, () if reports is None else reports.columns), reports
    )


def interactive_summary(active: DataFrame) -> DataFrame:
    """Build the dashboard's summary of the active sites; see :func:`format_interactive_summary`."""
    return format_interactive_summary(office_measures(active))


def format_static_summary(
    measures: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """Summarise only non-null offices that have a site on a known track, casting participants to integers.

    ``reports`` holds one row of key columns per requested summary; by default there is a single summary.
    """
    filtered_df = measures.filter(
        F.col("office").isNotNull() & (F.greatest(*TRACK_MEASURES) > 0)
    )
    summary_df = _format_summary(filtered_df, reports, percent_static)
    return summary_df.withColumn(
        "total_participants", F.col("total_participants").try_cast("long")
    )


def format_interactive_summary(
    measures: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """Summarise every office, sorting the null office last and keeping fractional participant counts."""
    return _format_summary(measures, reports, percent_interactive)


def _format_summary(
    offices: DataFrame,
    reports: DataFrame | None,
    format_percent: Callable[[Column, Column], Column],
) -> DataFrame:
    """Append a Total row to each report, even an empty one, then number the rows and add the recognition rate.

    The row is flagged with ``is_total`` because an office can also be named Total. It sorts last, so its running
    sums equal the totals. The window processes one row per office rather than one per site.
    """
    if reports is None:
        reports = offices.sparkSession.range(1, numPartitions=1).select()
    key_cols = reports.columns
    total_rows = reports.withColumns(
        {"office": F.lit(TOTAL_LABEL), **dict.fromkeys(SUMMARY_MEASURES, F.lit(0))}
    )
    summary_df = offices.select(*total_rows.columns).withColumn(
        "is_total", F.lit(False)
    )
    summary_df = summary_df.unionByName(total_rows.withColumn("is_total", F.lit(True)))

    report_window = Window.partitionBy(*key_cols).orderBy(
        "is_total", F.asc_nulls_last("office")
    )
    is_total = F.col("is_total")
    return summary_df.select(
        *key_cols,
        F.row_number().over(report_window).cast("long").alias("display_order"),
        "office",
        "is_total",
        *[
            F.when(is_total, F.sum(name).over(report_window))
            .otherwise(F.col(name))
            .alias(name)
            for name in SUMMARY_MEASURES
        ],
    ).withColumn(
        "pct_recognized",
        format_percent(F.col("recognized_sites"), F.col("implementation_sites")),
    )
