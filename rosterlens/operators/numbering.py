"""Distributed row numbering for tables and groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.operators.joins import join_null_safe
from rosterlens.storage import checkpoint, measured


def add_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, restarting in each ``within`` group.

    Equivalent to ``row_number`` without shuffling a whole group to one task. Range partitioning spreads
    each group over as many partitions as needed; a row's number is then its position in its partition
    plus the group's row count in earlier partitions. The sort is checkpointed because range boundaries
    are sampled, so recomputation could partition the rows differently.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    sorted_df = checkpoint(df.orderBy(*within, *order).withColumns(position_cols))
    if sorted_df.rdd.getNumPartitions() <= 1:
        # The data fits in a single partition, so no cross-partition offsets are needed.
        first_position = (
            F.min("_position").over(Window.partitionBy(*within)) if within else 0
        )
        return sorted_df.withColumn(
            output_col, F.col("_position") - first_position + 1
        ).drop(*position_cols)

    offset_keys = [*within, "_range"]
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_range"))
    offsets_df = (
        sorted_df.groupBy(*offset_keys)
        .agg(F.count("*").alias("_rows"), F.max("_position").alias("_last"))
        .select(*offset_keys, (running_count - F.col("_last")).alias("_shift"))
    )
    # Without groups there is one offset per partition, so broadcasting is safe. With groups, measure the size first.
    offsets_df = measured(offsets_df) if within else F.broadcast(offsets_df)
    return (
        join_null_safe(sorted_df, offsets_df, offset_keys)
        .withColumn(output_col, F.col("_position") + F.col("_shift"))
        .drop(*position_cols, "_shift")
    )


def add_display_order(
    df: DataFrame, order: Sequence[Column | str], sheet_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``display_order`` row number, either globally or within each workbook sheet.

    The file format limits a sheet to about a million rows, so a window function is safe per sheet.
    """
    if not sheet_keys:
        return add_row_numbers(df, order, "display_order")
    row_number = F.row_number().over(Window.partitionBy(*sheet_keys).orderBy(*order))
    return df.withColumn("display_order", row_number.cast("long"))


def paginate_into_arrays(
    df: DataFrame,
    series_keys: Sequence[str],
    order: Sequence[Column | str],
    array_cols: dict[str, str],
    page_size: int,
) -> DataFrame:
    """Split each series into numbered pages of ``page_size`` rows and collect each page into parallel arrays.

    ``array_cols`` maps each output array name to its source column. No aggregation group exceeds one page.
    """
    page_no = F.ceil(F.col("_place") / page_size).alias("page_no")
    return (
        add_row_numbers(df, order, "_place", within=series_keys)
        .groupBy(*series_keys, page_no)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("_place", *array_cols.values()))
            ).alias("_page")
        )
        .select(
            *series_keys,
            "page_no",
            *[
                F.col(f"_page.{column}").alias(name)
                for name, column in array_cols.items()
            ],
        )
    )
