"""Read successive full snapshots of a sheet.

A snapshot is complete only once it is listed in the manifest (the ``snapshots`` table). An interrupted download
leaves rows but no manifest entry. A listed snapshot with no rows represents an empty sheet.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.sources.tables import read_roster, read_table

# Some aggregations hold one value per snapshot, so they process long histories in batches of this size.
COPIES_PER_PASS = 16


@dataclass(frozen=True)
class Snapshots:
    """The complete snapshots of a sheet: their ids, oldest first, and the table of all downloaded rows."""

    ids: tuple[int, ...]
    downloads: DataFrame

    @classmethod
    def announced(cls, manifest: DataFrame, downloads: DataFrame) -> Snapshots:
        """Collect the manifest's ids so that they can prune scans. There is one per download, whatever its size."""
        ids = [
            row.snapshot_id
            for row in manifest.select("snapshot_id").distinct().collect()
        ]
        return cls(tuple(sorted(ids)), downloads)

    @property
    def rows(self) -> DataFrame:
        """The rows of the complete snapshots, each with its ``snapshot_id``."""
        return self.downloads.filter(F.col("snapshot_id").isin(list(self.ids)))

    def only(self, ids: Iterable[int]) -> Snapshots:
        """Filter to the given ids, ignoring any that are not complete snapshots."""
        return Snapshots(tuple(sorted(set(ids) & set(self.ids))), self.downloads)

    def newest(self) -> Snapshots:
        """Return only the latest snapshot (highest id), if there is one."""
        return self.only(self.ids[-1:])

    def before_newest(self) -> Snapshots:
        """Return all snapshots except the latest."""
        return self.only(self.ids[:-1])

    def following(self, snapshot_id: Column | str = "snapshot_id") -> Column:
        """Return the id of the next complete snapshot, or null for the latest."""
        current_ids, next_ids = (
            F.lit(list(ids)).cast("array<long>")
            for ids in (self.ids[:-1], self.ids[1:])
        )
        return F.try_element_at(F.map_from_arrays(current_ids, next_ids), snapshot_id)


def read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    """Read the complete snapshots from a data directory's ``snapshots`` and ``snapshot_sites`` tables."""
    downloads = read_roster(spark, data_dir, "snapshot_sites")
    return Snapshots.announced(read_table(spark, data_dir, "snapshots"), downloads)
