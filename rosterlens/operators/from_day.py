"""Reverse cumulative totals (all rows on or after a date), for any number of start dates at once.

Instead of scanning once per requested date, rows are aggregated by day once, accumulated in descending
date order, and looked up with an as-of join. Each window holds one row per calendar day, regardless of data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterlens.functions.numbers import clamp

# Dates outside this year range are clamped to the nearest month bucket. The range does not affect results.
_FIRST_YEAR, _YEARS = 2000, 50


def reverse_cumulative_totals(
    daily_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure over the current and all later days, given one row per key and ``from_day``."""
    total_cols = [
        F.sum(name).over(_latest_first_window(keys)).alias(name) for name in measures
    ]
    return daily_df.select(*keys, "from_day", *total_cols)


def index_totals_by_month(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode each totals row into every month bucket containing a lookup date that could match it."""
    intervals_df = totals_df.withColumn(
        "_after_day", F.lead("from_day").over(_latest_first_window(keys))
    )
    return intervals_df.withColumn(
        "_month",
        F.explode(F.sequence(_month_bucket("_after_day"), _month_bucket("from_day"))),
    )


def join_totals_as_of(
    df: DataFrame,
    index_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    how: str = "left",
) -> DataFrame:
    """As-of join each row to the totals from its date onwards, using the output of :func:`index_totals_by_month`.

    The month bucket makes this an equi-join with at most 31 candidates per input row and key. ``on`` may be
    a subset of the index keys, yielding one row per value of the remaining keys. ``df`` may be a stream.
    """
    key_aliases = {key: f"_index_{key}" for key in on}
    join_conditions = [
        *[F.col(key) == F.col(alias) for key, alias in key_aliases.items()],
        _month_bucket(date_col) == F.col("_month"),
        F.col(date_col) <= F.col("from_day"),
        F.col("_after_day").isNull() | (F.col(date_col) > F.col("_after_day")),
    ]
    joined_df = df.join(index_df.withColumnsRenamed(key_aliases), join_conditions, how)
    return joined_df.drop(*key_aliases.values(), "_month", "_after_day", "from_day")


def _latest_first_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(F.desc("from_day"))


def _month_bucket(date_col: str) -> Column:
    """Return a month bucket number that is non-decreasing in the date. Null maps to the lowest bucket."""
    months = (F.year(date_col) - _FIRST_YEAR) * 12 + F.month(date_col)
    return clamp(months, 0, _YEARS * 12)
