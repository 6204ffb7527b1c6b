"""Audit log of the outcome of every announced sheet snapshot, for diagnosing stale reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rosterlens.reports.prepare import clean_sheet
from rosterlens.reports.tables import load_counts_by_group
from rosterlens.sinks.editions import OutputVersionStore
from rosterlens.sinks.partitions import overwrite_partition
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.sources.tables import create_literal_df
from rosterlens.storage import exists
from rosterlens.streaming.journal import append_entry, explain, read_entries

_ANNOUNCED_SNAPSHOT_SCHEMA = (
    "snapshot_id long, announcements long, announced_at timestamp_ntz"
)
_COUNT_COLUMNS = ("loaded_rows", "active_rows")


def collect_announced_snapshots(announcements_df: DataFrame, *keys: str) -> list[Row]:
    """Collect one row per snapshot: grouping keys, snapshot id, announcement count and first announcement time."""
    return (
        announcements_df.groupBy(*keys, "snapshot_id")
        .agg(F.count("*"), F.min("announced_at"))
        .collect()
    )


@dataclass(frozen=True)
class RefreshLog:
    """Refreshes a job's versioned outputs for one period and logs each attempt.

    Publication status is read from the version store itself, so the log stays consistent with it no matter where a
    run is interrupted.
    """

    editions: OutputVersionStore

    def refresh(
        self,
        snapshots: Sequence[Sequence],
        read_downloads: Callable[[], DataFrame],
        write_outputs: Callable[[DataFrame, PeriodOutputs], object],
        batch_id: int,
    ) -> None:
        """Log a batch's snapshots with row counts, and publish the highest id if it is newer than the published one.

        Errors are logged and re-raised, so the query stops and replays the batch on restart.
        """
        spark = self.editions.spark
        snapshot_ids = [snapshot[0] for snapshot in snapshots]
        try:
            downloads_df = read_downloads().filter(
                F.col("snapshot_id").isin(snapshot_ids)
            )
            counts_df = load_counts_by_group(
                clean_sheet(downloads_df), ["snapshot_id"], self.editions.period.start
            )
            announced_df = create_literal_df(
                spark, snapshots, _ANNOUNCED_SNAPSHOT_SCHEMA
            )
            entries_df = (
                announced_df.join(counts_df, "snapshot_id", "left")
                .select(*announced_df.columns, *_COUNT_COLUMNS)
                .fillna(0)
            )
            overwrite_partition(entries_df, self._table("offers"), "batch", batch_id)
            if self.editions.is_behind(max(snapshot_ids)):
                with self.editions.publishing(max(snapshot_ids)) as outputs:
                    write_outputs(
                        downloads_df.filter(F.col("snapshot_id") == max(snapshot_ids)),
                        outputs,
                    )
        except Exception as error:
            failure = {
                "snapshot_id": max(snapshot_ids),
                "error": type(error).__name__,
                "message": explain(error),
            }
            append_entry(spark, self._table("failures"), **failure)
            raise

    def read(self) -> DataFrame:
        """Return one row per snapshot with its row counts, number of failed attempts and latest error.

        ``outcome`` is ``published`` for the current snapshot and ``superseded`` for older ones. Newer snapshots
        are either ``failed`` or ``waiting``.
        """
        spark = self.editions.spark
        published_version = self.editions.published()
        paths = [self._table("offers")] if exists(spark, self._table("offers")) else []
        entries_df = spark.read.schema(
            f"{_ANNOUNCED_SNAPSHOT_SCHEMA}, loaded_rows long, active_rows long, batch long"
        ).parquet(*paths)
        snapshots_df = entries_df.groupBy("snapshot_id").agg(
            F.sum("announcements").alias("announcements"),
            F.min("announced_at").alias("announced_at"),
            *[F.max_by(name, "batch").alias(name) for name in _COUNT_COLUMNS],
        )
        failures_df = read_entries(
            spark,
            self._table("failures"),
            "snapshot_id long, error string, message string",
        )
        failures_df = failures_df.groupBy("snapshot_id").agg(
            F.count("*").alias("failed_attempts"),
            *[F.max_by(name, "logged_at").alias(name) for name in ("error", "message")],
        )
        published_id = F.lit(published_version and published_version.snapshot_id).cast(
            "long"
        )
        outcome = (
            F.when(F.col("snapshot_id") == published_id, "published")
            .when(F.col("snapshot_id") < published_id, "superseded")
            .when(F.col("failed_attempts") > 0, "failed")
            .otherwise("waiting")
        )
        log_df = snapshots_df.join(failures_df, "snapshot_id", "full").fillna(
            0, "failed_attempts"
        )
        period = F.lit(self.editions.period.key).alias("period")
        return log_df.select(
            period, "snapshot_id", outcome.alias("outcome"), *log_df.columns[1:]
        )

    def _table(self, name: str) -> str:
        return f"{self.editions.folder}/log/{self.editions.job}/{name}/{self.editions.period.key}"
