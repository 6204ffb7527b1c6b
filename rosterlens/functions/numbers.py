"""Number parsing and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterlens.functions.text import matches_fully

# Optional sign, digits with an optional decimal point, optional exponent. A bare cast would also accept "1d" and "NaN".
_NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def parse_number(text: Column) -> Column:
    """Parse a string to a double; null if invalid or not finite."""
    number = text.try_cast("double")
    return F.when(
        matches_fully(text, _NUMBER_PATTERN) & (F.abs(number) < float("inf")), number
    )


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null. Spreadsheet exports use NaN for missing numbers, but Spark treats it as a value."""
    return F.nanvl(number, F.lit(None))


def clamp(number: Column, low: int, high: int) -> Column:
    """Clamp a number to the range from ``low`` to ``high``. Null becomes ``low``."""
    return F.least(F.greatest(number, F.lit(low)), F.lit(high))


def percent_static(part: Column, whole: Column) -> Column:
    """Format as ``133%``, rounding half to even. A zero denominator gives ``inf%``, or ``nan%`` for 0/0."""
    fallback = F.when(part > 0, "inf%").otherwise("nan%")
    return F.coalesce(_format_percent(F.rint(_percentage(part, whole))), fallback)


def percent_interactive(part: Column, whole: Column) -> Column:
    """Format as ``133%``, rounding half up. A zero denominator gives ``0%``."""
    return F.coalesce(_format_percent(F.round(_percentage(part, whole))), F.lit("0%"))


def _percentage(part: Column, whole: Column) -> Column:
    # Operation order matters in floating point: 23 of 40 rounds to 57 when dividing first, 58 when multiplying first.
    return F.try_divide(part, whole) * 100


def _format_percent(percentage: Column) -> Column:
    return F.concat(percentage.cast("long").cast("string"), F.lit("%"))


def plain_decimal(number: Column) -> Column:
    """Format as the shortest decimal that round-trips, without scientific notation: ``-105.0``, ``0.00001``."""
    text = number.cast("string")
    candidates = F.array(
        *[
            F.format_string(f"%.{precision}e", F.abs(number))
            for precision in (0, 14, 15, 16)
        ]
    )
    lossless = F.filter(
        candidates, lambda candidate: candidate.cast("double") == F.abs(number)
    )
    sign = F.when(number < 0, "-").otherwise("")
    return F.when(
        text.contains("E"),
        F.concat(sign, F.transform(lossless, _scientific_to_decimal)[0]),
    ).otherwise(text)


def _scientific_to_decimal(scientific: Column) -> Column:
    """Rewrite ``1.50e-05`` as ``0.000015``."""
    digits = F.translate(F.substring_index(scientific, "e", 1), ".", "")
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    zero = F.lit("0")
    padded = F.concat(F.repeat(zero, -exponent), digits, F.repeat(zero, exponent + 1))
    decimal_text = F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    return F.regexp_replace(decimal_text, r"(?<=[0-9])0+$", "")
