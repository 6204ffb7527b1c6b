"""Date parsing, formatting and arithmetic.

Roster timestamps have no time zone, so they are ``timestamp_ntz``. ``to_timestamp``, ``date_format`` and
``timestamp_diff`` convert such values through the session time zone and shift those in a daylight-saving
gap; casts and interval arithmetic don't, which is why they are used here.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.text import matches_fully
from rosterlens.period import DATE_ARGUMENT_PATTERN

# Sheets contain two date formats: manually entered month/day/year, and native date cells read as ISO strings.
_US_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
_ISO_DATE_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?"
)


def parse_us_date(text: Column) -> Column:
    """Parse ``M/d/yyyy``, with optional zero padding, to a timestamp at midnight; null if invalid."""
    month_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    reordered = F.concat_ws("-", F.substring_index(text, "/", -1), month_day)
    return F.when(matches_fully(text, _US_DATE_PATTERN), reordered).try_cast(
        "timestamp_ntz"
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd[THH:mm:ss[.SSSSSS]]`` to a timestamp; null if invalid. A bare cast would accept ``2025``."""
    return F.when(matches_fully(text, _ISO_DATE_PATTERN), text).try_cast(
        "timestamp_ntz"
    )


def parse_any_date(text: Column) -> Column:
    """Parse an ISO or US date string to a timestamp; null if invalid."""
    return F.coalesce(parse_iso_date(text), parse_us_date(text))


def parse_day_argument(text: Column) -> Column:
    """The date in a year-month-day argument; else null."""
    return F.when(matches_fully(text, DATE_ARGUMENT_PATTERN), text).try_cast("date")


def start_of_day(day: date) -> Column:
    """Return midnight of the given date as a timestamp literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from start to end, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def span_duration(start: Column, end: Column) -> Column:
    """Return the milliseconds from start to end, truncated toward zero."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MILLISECOND"))


def quarter_start(moment: Column | str) -> Column:
    """Return the first day of the calendar quarter containing the timestamp."""
    return F.trunc(F.to_date(moment), "quarter")


def quarter_end(first_day: Column | str) -> Column:
    """Return the last day of the quarter that begins on ``first_day``."""
    return F.date_sub(F.add_months(first_day, 3), 1)


def quarters_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar quarters from the quarter of ``start`` to the quarter of ``end``."""
    return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)


def latest_closed_quarter(moment: Column | str) -> tuple[Column, Column]:
    """Return the first and last day of the calendar quarter before the one containing the timestamp."""
    current_start = quarter_start(moment)
    return F.add_months(current_start, -3), F.date_sub(current_start, 1)


def format_iso_day(moment: Column | str) -> Column:
    """Format as ``2025-07-01``."""
    return F.to_date(moment).cast("string")


def format_long_date(day: Column | str, padded: bool) -> Column:
    """Format as ``July 01, 2025`` if padded, else ``July 1, 2025``."""
    return F.date_format(day, "MMMM dd, yyyy" if padded else "MMMM d, yyyy")


def format_seconds(moment: Column) -> Column:
    """Format as ``2025-07-01 09:30:00``, dropping fractional seconds."""
    return F.substring(moment.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss"))


def format_iso_timestamp(moment: Column) -> Column:
    """``2025-07-01T09:30:00``, followed by six decimals only if the fraction is not zero."""
    text = F.translate(moment.cast("string"), " ", "T")
    return F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def period_key(start: Column | str, end: Column | str) -> Column:
    """``20250701_to_20250930``, as :attr:`rosterlens.period.Period.key` gives it."""
    return F.concat(
        F.date_format(start, "yyyyMMdd"), F.lit("_to_"), F.date_format(end, "yyyyMMdd")
    )
