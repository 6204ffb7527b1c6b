"""Read tables from a data directory, where each is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlens.schema import TABLE_SCHEMAS, conform_schema
from rosterlens.sinks.partitions import current_table_path
from rosterlens.storage import exists

WORKING_TABLE = "working_sites"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_roster(spark: SparkSession, data_dir: str, name: str = "sites") -> DataFrame:
    """Read a table with one row per site, raising if a required column is missing.

    Sheets are edited by hand, so the schema is inferred: a declared schema would fill missing columns with nulls.
    Falls back to the working table if the directory has no ``sites`` table.
    """
    path = table_path(data_dir, name)
    working_path = current_table_path(f"{data_dir}/{WORKING_TABLE}")
    if name == "sites" and exists(spark, working_path) and not exists(spark, path):
        path = working_path
    return conform_schema(spark.read.parquet(path))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_files: int = 2000
) -> DataFrame:
    """Read a table as a file stream, with at most ``batch_files`` files per micro-batch."""
    # Override maxFileAge: by default, the file source skips new files more than a week older than the latest one.
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(
        maxFilesPerTrigger=batch_files, maxFileAge="36500d"
    )
    # The file source treats a plain path as a directory. Use a glob so that single-file tables work too.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small constant DataFrame. Using Arrow embeds the rows in the plan and avoids Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small scan so that expensive parsing uses every core. Large scans and streams are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism)
    )
