"""Joins on skewed or nullable keys, and unions of DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of unknown size that was aggregated by the join keys.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits skewed
    partitions. Splitting requires both sides to come directly from a shuffle. An aggregate on the
    join keys needs no further shuffle, so the rebalance hint forces one.
    """
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
