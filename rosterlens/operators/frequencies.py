"""Modes, ranks and exact percentiles computed from value counts, so no step materializes a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_values(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ``row_count`` for each distinct combination of the given columns."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def most_frequent(*value_cols: str, count: str = "row_count") -> Column:
    """Return an aggregate expression for the most frequent values, as a struct. Ties go to the lowest values."""
    return F.min(F.struct(-F.col(count), *value_cols))


def cumulative_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``row_count``, inclusive running total ``rows_up_to`` and key total ``all_rows`` per key and value.

    Intended for low-cardinality values, such as whole days, because a task holds one row per distinct value.
    """
    key_window = Window.partitionBy(*keys)
    windows = {"rows_up_to": key_window.orderBy(value_col), "all_rows": key_window}
    counts_df = count_values(df, *keys, value_col)
    return counts_df.withColumns(
        {name: F.sum("row_count").over(window) for name, window in windows.items()}
    )


def percentile(value_col: str, pct: int) -> Column:
    """Return an aggregate expression for the nearest-rank ``pct`` percentile over :func:`cumulative_counts`."""
    return F.min(
        F.when(F.col("rows_up_to") * 100 >= F.col("all_rows") * pct, F.col(value_col))
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add a descending rank within each key: 1 plus the number of rows with a higher value, so ties share a rank."""
    rank = F.col("all_rows") - F.col("rows_up_to") + 1
    return df.join(
        cumulative_counts(df, keys, value_col).select(
            *keys, value_col, rank.alias(output_col)
        ),
        [*keys, value_col],
    )
