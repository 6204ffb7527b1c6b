"""Clean a sheet and filter it to the rows that a report covers. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.dates import start_of_day, parse_us_date
from rosterlens.functions.numbers import nan_to_null, parse_number
from rosterlens.functions.text import is_non_empty
from rosterlens.schema import (
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    SCHEDULE_COLUMNS,
    SHEET_COLUMNS,
    SITE_TYPES,
    UNKNOWN_PLACE,
    conform_schema,
    is_string_column,
)

# Input columns used by the four report tables.
REPORT_COLUMNS = (
    "row_id",
    *(name for name in SHEET_COLUMNS if name in (*REQUIRED_COLUMNS, "actual_end")),
)


def parse_dates(
    df: DataFrame, columns: Sequence[str], parser: Callable[[Column], Column]
) -> DataFrame:
    """Convert the given columns to timestamps, parsing string columns with ``parser`` and casting the rest."""
    return df.withColumns(
        {
            name: (
                parser(F.col(name))
                if is_string_column(df, name)
                else F.col(name).cast("timestamp_ntz")
            )
            for name in columns
        }
    )


def coerce_numbers(df: DataFrame, columns: Sequence[str] = NUMBER_COLUMNS) -> DataFrame:
    """Convert the given columns to doubles, replacing NaN and non-numeric strings with null."""
    return df.withColumns(
        {
            name: (
                parse_number(F.col(name))
                if is_string_column(df, name)
                else nan_to_null(F.col(name).cast("double"))
            )
            for name in columns
        }
    )


def fill_missing_places(sites: DataFrame) -> DataFrame:
    """Fill a null city or state with its placeholder. A null country stays null."""
    return sites.fillna(UNKNOWN_PLACE)


def is_active(period_start: date) -> Column:
    """Return whether a site's planned end is on or after ``period_start``, or null if it has no planned end."""
    return F.col("planned_end") >= start_of_day(period_start)


def filter_active(sites: DataFrame, period_start: date) -> DataFrame:
    """Filter to the sites that are active at ``period_start``.

    Parquet predicate pushdown skips row groups for dates but not for ``timestamp_ntz``, so the working table's
    ``planned_end_day`` column is used when available.
    """
    if "planned_end_day" in sites.columns:
        return sites.filter(
            F.col("planned_end_day") >= F.to_date(start_of_day(period_start))
        )
    return sites.filter(is_active(period_start))


def is_site_type(site_type: str) -> Column:
    """Return a predicate matching implementation sites (``yes``), training-only sites (``no``) or any (``all``)."""
    if site_type not in SITE_TYPES:
        raise ValueError(
            f"site type must be one of {', '.join(SITE_TYPES)}, got {site_type!r}"
        )
    expected_value = SITE_TYPES[site_type]
    return (
        F.lit(True)
        if expected_value is None
        else F.col("implementation") == expected_value
    )


def filter_site_type(sites: DataFrame, site_type: str) -> DataFrame:
    """Filter to sites of the given type."""
    return sites.filter(is_site_type(site_type))


def filter_offices(
    sites: DataFrame, selected_offices: Collection[str] | None = None
) -> DataFrame:
    """Filter to the selected offices. ``None`` matches any non-empty office; an empty collection matches none."""
    sites_with_office = sites.filter(is_non_empty("office"))
    return (
        sites_with_office
        if selected_offices is None
        else sites_with_office.filter(F.col("office").isin(list(selected_offices)))
    )


def clean_sheet(df: DataFrame) -> DataFrame:
    """Apply the batch report's cleaning: parse hand-entered schedule dates, coerce numbers and fill missing places.

    ``recognition_date`` is not parsed, since the report counts any non-empty value, even ``Pending``.
    """
    return fill_missing_places(
        coerce_numbers(parse_dates(conform_schema(df), SCHEDULE_COLUMNS, parse_us_date))
    )


def prepare_sites(
    df: DataFrame, period_start: date, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the batch report's input: cleaned, active rows with the report columns plus those in ``keep``."""
    return filter_active(clean_sheet(df), period_start).select(*keep, *REPORT_COLUMNS)
