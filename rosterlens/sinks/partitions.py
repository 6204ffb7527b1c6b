"""Helpers for overwriting partitions of a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.storage import list_names


def overwrite_partitions(
    df: DataFrame,
    table_path: str,
    partition_column: str,
    file_format: str = "parquet",
    **options,
) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Spark stages the new files and swaps them in at commit, so a failed job leaves the old ones in place.
    """
    writer = df.write.format(file_format).options(
        partitionOverwriteMode="dynamic", **options
    )
    writer.save(table_path, mode="overwrite", partitionBy=partition_column)


def overwrite_partition(
    df: DataFrame,
    table_path: str,
    partition_column: str,
    value: str | int,
    file_format: str = "parquet",
    **options,
) -> str:
    """Overwrite one partition with ``df``, even if it is empty. Returns the partition path."""
    spark = df.sparkSession
    partition_path = f"{table_path}/{partition_column}={value}"
    previous_files = set(list_names(spark, partition_path))
    overwrite_partitions(
        df.withColumn(partition_column, F.lit(value)),
        table_path,
        partition_column,
        file_format,
        **options,
    )
    # Dynamic overwrite skips a partition that gets no rows. The file listing only decides whether to run isEmpty().
    if set(list_names(spark, partition_path)) == previous_files and df.isEmpty():
        df.limit(0).write.format(file_format).options(**options).save(
            partition_path, mode="overwrite"
        )
    return partition_path


def overwrite_and_read_partition(
    df: DataFrame, table_path: str, partition_column: str, value: str | int
) -> DataFrame:
    """Overwrite one partition of a Parquet table and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(
        overwrite_partition(df, table_path, partition_column, value)
    )


def overwrite_table(
    df: DataFrame, table_path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``<table_path>/copy=current`` with ``df`` and read it back.

    Nothing else in the folder is modified. With ``partition_by``, the existing data is deleted first so that no
    stale partitions remain; otherwise it is replaced only after the new data is fully written.
    """
    if partition_by is None:
        return overwrite_and_read_partition(df, table_path, "copy", "current")
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        current_table_path(table_path), mode="overwrite", partitionBy=partition_by
    )
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(current_table_path(table_path))
        .select(*df.columns)
    )


def current_table_path(table_path: str) -> str:
    """Return the directory that :func:`overwrite_table` writes to."""
    return f"{table_path}/copy=current"
