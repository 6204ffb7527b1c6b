"""Report outputs partitioned by period: ``<folder>/<output>/period=<key>/``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.period import Period
from rosterlens.sinks.partitions import (
    overwrite_and_read_partition,
    overwrite_partition,
)


@dataclass(frozen=True)
class PeriodOutputs:
    """Paths and writers for one period's outputs. Rewriting an output overwrites only this period's partition."""

    folder: str
    period: Period

    def path(self, output: str) -> str:
        """Return this period's partition directory for an output."""
        return f"{self.folder}/{output}/period={self.period.key}"

    def write_table(self, output: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        return overwrite_and_read_partition(
            df, f"{self.folder}/{output}", "period", self.period.key
        )

    def write_files(
        self, output: str, df: DataFrame, file_format: str, **options
    ) -> str:
        """Write ``df`` in the given file format and return the output directory."""
        table_path = f"{self.folder}/{output}"
        return overwrite_partition(
            df, table_path, "period", self.period.key, file_format, **options
        )

    def write_file_per_workbook(
        self,
        output: str,
        df: DataFrame,
        order: Sequence[Column | str],
        fields: Sequence[Column | str],
        **options,
    ) -> str:
        """Write one sorted CSV file per workbook under ``workbook_id=<id>``. Returns the output directory.

        This many files can't be replaced atomically, so the path must not exist yet, as in a new output version.
        """
        # File count drives the cost, so set the partition count explicitly to stop AQE coalescing small partitions.
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sorted_df = df.repartition(num_partitions, "workbook_id").sortWithinPartitions(
            "workbook_id", *order
        )
        writer = sorted_df.select("workbook_id", *fields).write.partitionBy(
            "workbook_id"
        )
        writer.options(maxRecordsPerFile=0, **options).csv(
            self.path(output), mode="errorifexists"
        )
        return self.path(output)


def read_file_per_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read each workbook's file as one row, with its ``workbook_id`` and its full text in ``value``."""
    workbook_id = F.regexp_extract(
        "_metadata.file_path", r"workbook_id=(-?\d+)/[^/]+$", 1
    ).cast("long")
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(workbook_id.alias("workbook_id"), "value")


def read_all_periods(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Read a Parquet output across all stored periods, with the period key in ``period``."""
    df = spark.read.parquet(f"{folder}/{output}")
    return df.select("period", *df.drop("period").columns)
