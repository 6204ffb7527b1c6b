"""Publish all outputs of a run atomically as a new version.

A run stages its outputs in a new folder under ``<folder>/editions``, then publishes them by writing a small commit
record, the next ``<number>.json`` in ``<folder>/published/<job>/period=<key>``. Readers therefore switch to all outputs
at once, including on reruns, and a run that fails at any point leaves the previous report intact.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.operators.joins import union_all
from rosterlens.period import Period
from rosterlens.sinks.periods import PeriodOutputs
from rosterlens.storage import (
    create_file_if_absent,
    exists,
    list_names,
    create_managed_folder,
    read_file,
    remove_managed_folder,
)


class OutputVersion(NamedTuple):
    """One run's published outputs, with the ID of the source snapshot if the run specified one."""

    number: int
    snapshot_id: int | None
    published_at: str
    outputs: PeriodOutputs


@dataclass(frozen=True)
class OutputVersionStore:
    """Manages the output versions of one job and period. Other jobs and periods in the folder are not affected.

    If ``keep`` is set, publishing deletes versions older than the latest ``keep``, which always include the current
    one. Only versions written by this application are deleted. Versions from earlier runs may still have unknown
    readers, so they are left in place and listed by :meth:`expired` for external cleanup.
    """

    spark: SparkSession
    folder: str
    period: Period
    job: str = "report"
    keep: int | None = None

    def __post_init__(self) -> None:
        if self.keep is not None and self.keep < 1:
            raise ValueError("at least the published edition has to be kept")

    def published(self) -> OutputVersion | None:
        """Return the latest published version, or None if there is none yet."""
        return next(self.history(), None)

    def history(self) -> Iterator[OutputVersion]:
        """Yield every published version, newest first, including those whose files have been deleted."""
        matches = (
            re.fullmatch(r"(\d+)\.json", name)
            for name in list_names(self.spark, self._records)
        )
        for number in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            commit_record = json.loads(
                read_file(self.spark, f"{self._records}/{number}.json")
            )
            outputs = PeriodOutputs(
                f"{self.folder}/editions/{commit_record['edition']}", self.period
            )
            yield OutputVersion(
                number,
                commit_record["snapshot_id"],
                commit_record["published_at"],
                outputs,
            )

    def expired(self) -> list[OutputVersion]:
        """Return the versions older than the latest ``keep`` whose files still exist."""
        return [
            version
            for version in self._before_kept()
            if exists(self.spark, version.outputs.folder)
        ]

    def is_behind(self, snapshot_id: int) -> bool:
        """Whether the published edition, if any, comes from an older copy of the sheet than this one."""
        current_version = self.published()
        return (
            current_version is None
            or current_version.snapshot_id is None
            or current_version.snapshot_id < snapshot_id
        )

    @contextmanager
    def publishing(self, snapshot_id: int | None = None) -> Iterator[PeriodOutputs]:
        """Yield a staging location for a new version's outputs, and publish them when the block exits.

        The outputs are discarded if the block raises, or if a snapshot newer than ``snapshot_id`` is published by then.
        """
        staging_dir = create_managed_folder(
            self.spark, self.job, f"{self.folder}/editions"
        )
        try:
            yield PeriodOutputs(staging_dir, self.period)
        except BaseException:
            remove_managed_folder(staging_dir)
            raise
        if not self._commit(staging_dir, snapshot_id):
            remove_managed_folder(staging_dir)
        for version in self._before_kept():
            if not remove_managed_folder(version.outputs.folder):
                break

    @property
    def _records(self) -> str:
        return f"{self.folder}/published/{self.job}/period={self.period.key}"

    def _before_kept(self) -> Iterator[OutputVersion]:
        return (
            iter(()) if self.keep is None else islice(self.history(), self.keep, None)
        )

    def _commit(self, staging_dir: str, snapshot_id: int | None) -> bool:
        """Commit the next version number, retrying on conflict. Returns False if a newer snapshot is published."""
        while True:
            latest_number, published_snapshot_id, *_ = self.published() or (0, None)
            if (
                None not in (published_snapshot_id, snapshot_id)
                and published_snapshot_id > snapshot_id
            ):
                return False
            now = datetime.now(UTC).isoformat(timespec="seconds")
            commit_record = {
                "edition": posixpath.basename(staging_dir),
                "snapshot_id": snapshot_id,
                "published_at": now,
            }
            if create_file_if_absent(
                self.spark,
                f"{self._records}/{latest_number + 1}.json",
                json.dumps(commit_record),
            ):
                return True


def list_version_stores(
    spark: SparkSession, folder: str, job: str = "report", keep: int | None = None
) -> list[OutputVersionStore]:
    """Return a version store for each period that the job has published, oldest period first."""
    period_keys = sorted(
        name.removeprefix("period=")
        for name in list_names(spark, f"{folder}/published/{job}")
    )
    stores = [
        OutputVersionStore(spark, folder, Period.from_key(key), job, keep)
        for key in period_keys
    ]
    return [store for store in stores if store.published()]


def read_published(
    spark: SparkSession, folder: str, output: str, job: str = "report"
) -> DataFrame:
    """Read a job's published Parquet output across all periods, with the period key in ``period``."""
    published_outputs = [
        store.published().outputs for store in list_version_stores(spark, folder, job)
    ]
    period_dfs = [
        spark.read.parquet(outputs.path(output)).select(
            F.lit(outputs.period.key).alias("period"), "*"
        )
        for outputs in published_outputs
        if exists(spark, outputs.path(output))
    ]
    if not period_dfs:
        raise ValueError(f"{job} has published no {output} in {folder}")
    return union_all(period_dfs)
