"""Shared definitions of the programme's measures. All are additive, so subtotals can be re-aggregated."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.numbers import nan_to_null
from rosterlens.functions.text import is_non_empty
from rosterlens.schema import TRACKS, is_string_column

# Maps each track measure to the implementation value that it counts.
TRACK_MEASURES = {
    "implementation_sites": "Yes",
    "training_sites": "No",
    "dropout_sites": "Dropout",
}
SUMMARY_MEASURES = (*TRACK_MEASURES, "total_participants", "recognized_sites")


def has_known_track() -> Column:
    """Return whether ``implementation`` exactly matches a known value. Never null."""
    return F.col("implementation").isin(*TRACKS).eqNullSafe(True)


def categorize_implementation() -> Column:
    """Map ``implementation`` to its track name, or null if unknown. Matching is case- and whitespace-sensitive."""
    return F.coalesce(
        *[
            F.when(F.col("implementation") == value, track)
            for value, track in TRACKS.items()
        ]
    )


def is_recognized(sites: DataFrame) -> Column:
    """Return whether a site has a recognition date. In a string column, any non-empty value counts."""
    if is_string_column(sites, "recognition_date"):
        return is_non_empty("recognition_date")
    return F.col("recognition_date").isNotNull()


def is_completed() -> Column:
    """Return whether a site completed the programme."""
    return F.col("completed") == "Yes"


def aggregate_measures(
    sites: DataFrame, keys: Iterable[Column | str], measure_names: Iterable[str]
) -> DataFrame:
    """Group sites by ``keys`` and compute the given measures in one pass."""
    return sites.groupBy(*keys).agg(
        *[_measure_expr(sites, name).alias(name) for name in measure_names]
    )


def sums(measure_names: Iterable[str]) -> list[Column]:
    """Return a sum expression for each measure, aliased to the same name and defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measure_names]


def _measure_expr(sites: DataFrame, name: str) -> Column:
    match name:
        case "site_count":
            return F.count("*")
        case "total_participants":
            return F.coalesce(F.sum(nan_to_null("participants")), F.lit(0.0))
        case "recognized_sites":
            return F.count_if(is_recognized(sites))
        case "completed_sites":
            return F.count_if(is_completed())
        case _:
            return F.count_if(F.col("implementation") == TRACK_MEASURES[name])
