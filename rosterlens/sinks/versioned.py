"""Merge-on-read upserts into plain Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlens.operators.joins import join_null_safe, union_all
from rosterlens.storage import exists, list_names

# Parquet skips pages using their min/max statistics, so this is roughly how many rows a lookup reads per file.
_PAGE_ROWS = 1000

# Lookups of more keys than this use a full table scan instead of predicate pushdown.
_MAX_FILTER_KEYS = 256


class _TableVersion(NamedTuple):
    version: int
    kind: str

    @property
    def name(self) -> str:
        return f"{self.kind}_{self.version}"


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as one directory per version: ``full_<n>`` holds all rows, ``changes_<n>`` holds a delta.

    A version becomes visible once Spark has committed its directory, so readers never see a partial write, and
    rewriting the latest version, as a restarted stream does, is idempotent. An upsert's cost is proportional to
    its changes; after ``max_changes`` deltas, the table is compacted into a full version to keep reads fast.
    Directories older than the latest full version are no longer read and can be left to a retention policy.

    Files are sorted by a hash bucket of the ``lookup_keys`` (all keys by default), so that looking up a few keys
    reads only the pages that hold their buckets.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str] = ()
    max_changes: int = 16
    lookup_keys: Sequence[str] = ()

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if there is none."""
        live_versions = self._live_parts()
        return live_versions[-1].version if live_versions else None

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state just before version ``before``.

        ``only`` holds key values to filter on. Each version is filtered before merging, so a small lookup avoids
        shuffling the table. ``only`` is evaluated more than once, so it should be materialized.
        """
        if not (live_versions := self._live_parts(before)):
            return self._scan()
        if only is None:
            return self._resolve(
                [self._scan(table_version) for table_version in live_versions]
            )
        bucket_filter = self._in_buckets_of(only)
        version_dfs = [
            self._scan(table_version, condition=bucket_filter)
            for table_version in live_versions
        ]
        return self._resolve(
            [join_null_safe(df, only, only.columns, "left_semi") for df in version_dfs]
        )

    def read_or(self, default: DataFrame) -> DataFrame:
        """Read the current table, or return ``default`` if no version has been committed."""
        return default if self.latest_version() is None else self.read()

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by writing ``df`` as a full version."""
        self._write(df, _TableVersion(version, "full"))

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with a matching key. Returns the upserted rows as stored."""
        if len(self._live_parts(before=version)) > self.max_changes:
            self._compact(before=version)
        delta_version = _TableVersion(version, "changes")
        self._write(df, delta_version)
        return self._scan(delta_version)

    def _compact(self, before: int) -> None:
        # Range-partition by bucket so that a lookup skips all files but one.
        compacted_df = self.read(before).repartitionByRange(self._bucket(), *self.keys)
        self._save(
            compacted_df, _TableVersion(self._live_parts(before)[-1].version, "full")
        )

    def _bucket(self) -> Column:
        schema = self._fields()
        return F.hash(
            *[
                F.col(key).cast(schema[key].dataType)
                for key in self.lookup_keys or self.keys
            ]
        )

    def _in_buckets_of(self, only: DataFrame) -> str:
        """Build a predicate for the keys' buckets. Uses OR, as Parquet would treat an IN list as a min/max range."""
        if not self.keys or not set(self.lookup_keys or self.keys) <= set(only.columns):
            return "true"
        buckets = only.select(self._bucket()).distinct().take(_MAX_FILTER_KEYS + 1)
        if len(buckets) > _MAX_FILTER_KEYS:
            return "true"
        return " OR ".join(
            ["_bucket IS NULL", *(f"_bucket = {bucket}" for [bucket] in buckets)]
        )

    def _resolve(self, version_dfs: list[DataFrame]) -> DataFrame:
        """Keep each key's rows from the latest version that has it. A small set of changed keys is broadcast."""
        if len(version_dfs) == 1:
            return version_dfs[0]
        base_df, *delta_dfs = (
            df.withColumn("_layer", F.lit(index))
            for index, df in enumerate(version_dfs)
        )
        changes_df = union_all(delta_dfs)
        latest_df = changes_df.groupBy(*self.keys).agg(F.max("_layer").alias("_latest"))
        joined_df = join_null_safe(
            base_df.unionByName(changes_df), latest_df, self.keys, "left"
        )
        return joined_df.filter(
            F.col("_layer") == F.coalesce("_latest", F.lit(0))
        ).drop("_layer", "_latest")

    def _live_parts(self, before: int | None = None) -> list[_TableVersion]:
        """Return the latest committed full version and the committed deltas after it, oldest first."""
        matches = (
            re.fullmatch(r"(full|changes)_(-?\d+)", name)
            for name in list_names(self.spark, self.path)
        )
        live_versions = []
        for table_version in sorted(
            (_TableVersion(int(match[2]), match[1]) for match in matches if match),
            reverse=True,
        ):
            if (
                before is None or table_version.version < before
            ) and self._is_committed(table_version):
                live_versions.insert(0, table_version)
                if table_version.kind == "full":
                    break
        return live_versions

    def _is_committed(self, table_version: _TableVersion) -> bool:
        return exists(self.spark, f"{self.path}/{table_version.name}/_SUCCESS")

    def _fields(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def _scan(
        self, *table_versions: _TableVersion, condition: str = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(
            StructType([*self._fields()]).add("_bucket", "integer")
        )
        return (
            reader.parquet(*[f"{self.path}/{v.name}" for v in table_versions])
            .filter(condition)
            .drop("_bucket")
        )

    def _write(self, df: DataFrame, table_version: _TableVersion) -> None:
        latest = self.latest_version()
        if latest is not None and table_version.version < latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot go back to {table_version.version}"
            )
        self._save(df, table_version)

    def _save(self, df: DataFrame, table_version: _TableVersion) -> None:
        if self.keys:
            df = df.withColumn("_bucket", self._bucket()).sortWithinPartitions(
                "_bucket"
            )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(
            f"{self.path}/{table_version.name}", mode="overwrite"
        )
