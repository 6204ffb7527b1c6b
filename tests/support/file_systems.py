"""Helpers that simulate a cluster's file systems using local paths and Hadoop settings."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def mount_hadoop_path(spark: SparkSession, local_dir: Path) -> str:
    """Mount a local directory in ViewFS and return a URI that only resolves through Spark's Hadoop configuration."""
    mount_table = f"t{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./data", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/data"


def file_split_conf(count: int) -> dict[str, str]:
    """Return session settings that divide a file scan into roughly ``count`` splits across six tasks."""
    limits = {"minPartitionNum": count, "maxPartitionNum": 6, "openCostInBytes": 1}
    return {f"spark.sql.files.{name}": str(value) for name, value in limits.items()}


@contextmanager
def hadoop_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Hadoop options. They are unset on exit, so they must have no previous value."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in values.items():
        hadoop_conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            hadoop_conf.unset(name)
